"""Round-trip tests for CSV parsing against Python's CSV writer. Malformed lines are synthetic."""

import csv
import io
import json
import random

from pyspark.sql import functions as F

from tests.support.building import evaluate
from tillhouse.functions.delimited import cells_as_json, split_cells


def test_csv_cells_round_trip(spark):
    rng, expected = random.Random(0), {}
    for _ in range(500):
        cells = ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
        expected[buffer.getvalue()] = cells
    assert evaluate(spark, split_cells, expected) == expected


def test_long_quoted_cell_is_not_truncated(spark):
    line = '"' + 'x""' * 50_000 + '",end'
    assert evaluate(spark, split_cells, [line])[line] == ['x"' * 50_000, "end"]


def test_balanced_quotes_in_unquoted_cell_are_literal(spark):
    expected = {'the "best" tea, "x",': ['the "best" tea', ' "x"', ""]}
    assert evaluate(spark, split_cells, expected) == expected


def test_malformed_quoting_returns_null(spark):
    expected = dict.fromkeys(['"a,b', 'a,"', '"a"b,c', 'a"b,c'])
    assert evaluate(spark, split_cells, expected) == expected


def test_cells_as_json_omits_empty_cells_and_allows_duplicate_column_names(spark):
    header = F.lit(["id", "tier", "id"])
    actual = evaluate(
        spark, lambda line: cells_as_json(header, split_cells(line)), ["1,,2", ", ,2"]
    )
    assert json.loads(actual["1,,2"]) == {"id": "1"}
    assert json.loads(actual[", ,2"]) == {"tier": " ", "id": "2"}
