"""CSV parsing with the header supplied as a column.

Spark's CSV reader applies one schema to all files, so an export with different columns would be
loaded under the wrong names. Here each line is parsed with the header of its own file. The dialect
is RFC 4180 with one record per line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_UNQUOTED_CELL = r'(?!")(?:[^",]++|"[^",]*+")*+'
_CELL = f"{_QUOTED_CELL}|{_UNQUOTED_CELL}"


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte-order mark that some exporters prepend to a file's first line."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into untrimmed cells; null on an unclosed quote or text after a quoted cell."""
    terminated_line = F.concat(line, F.lit(","))
    cells = F.regexp_extract_all(terminated_line, F.lit(f"({_CELL}),"), 1)
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_CELL}),)++\z")
    parsed_cells = F.when(is_well_formed, F.transform(cells, _unquote))
    return F.when(line.contains('"'), parsed_cells).otherwise(F.split(line, ",", -1))


def cells_as_json(header: Column, cells: Column) -> Column:
    """Build a JSON object of non-empty cells keyed by header, keeping the first value per name."""
    pairs = F.zip_with(
        header, cells, lambda name, cell: F.struct(name.alias("k"), cell.alias("v"))
    )
    non_empty = F.filter(pairs, lambda pair: pair["v"] != "")
    deduped = F.filter(
        non_empty, lambda pair, i: F.array_position(non_empty["k"], pair["k"]) == i + 1
    )
    has_unique_names = F.size(F.array_distinct(header)) == F.size(header)
    return F.to_json(
        F.map_from_entries(F.when(has_unique_names, non_empty).otherwise(deduped))
    )
