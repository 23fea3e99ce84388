"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(coalesce_empty(text), F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_order(id_column: Column | str) -> Column:
    """Return the corpus sort key for an integer id, with nulls last."""
    return F.coalesce(id_column, F.lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def wrap_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased)


def unwrap_columns(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unnest the ``row`` struct and add ``results``, replacing any columns with the same name."""
    original = {
        name: F.col(f"row.{_quote_identifier(name)}")
        for name in rows.schema["row"].dataType.names
    }
    named_columns = [*original.items(), *(results or {}).items()]
    columns = {name.lower(): value.alias(name) for name, value in named_columns}
    return rows.select(*columns.values())
