"""Small synthetic test corpora, including edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.building import make_df

Doc = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "part",
    "key",
    "place",
    "text_hash",
    "removed",
    "seed",
    "col",
    "a.`b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Different seeds almost never produce the same text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeéilnorst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def make_edge_case_docs(first_id: int = 900) -> list[Doc]:
    """Return documents with nulls, empty and blank text, duplicate rows and IDs, extreme IDs and multibyte characters."""
    duplicate_text = random_text(901, 70)
    shared_text = random_text(902, 70)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\r\n"),
        (first_id + 3, duplicate_text),
        (first_id + 3, duplicate_text),
        (first_id + 3, random_text(903, 60)),
        (first_id + 4, "ÄB\x00c 日本語\u00a0😀 ▁x\x0bİ\u2028y"),
        (None, shared_text),
        (None, None),
        (-(2**63), shared_text + " first"),
        (2**62, "last " + shared_text),
    ]


def make_documents(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a DataFrame of document IDs and text, plus the conflicting columns."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", docs))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column, using its name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    """Assert that the conflicting columns still hold their original values."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def place(doc_id: int | None) -> float:
    """Return the sort key for a document ID, ordering nulls last."""
    return float("inf") if doc_id is None else doc_id


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts keyed by column name."""
    return df.toArrow().to_pylist()
