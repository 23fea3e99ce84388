"""Dataset fixtures for the table-level query and corpus pipeline tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "pages", "embeddings")


def _rewrite_sample(sample: str, output_dir, transform) -> str:
    for name in TABLES:
        pq.write_table(
            transform(pq.read_table(f"{sample}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory) -> str:
    """Path to copies of the sample tables with nulls injected into every column except the ID."""

    def inject_nulls(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        columns = table.column_names[1:]
        for i, row in enumerate(rows[::23]):
            row[columns[i % len(columns)]] = None
        return pa.Table.from_pylist(rows, table.schema)

    return _rewrite_sample(sample, tmp_path_factory.mktemp("corpus"), inject_nulls)


@pytest.fixture(scope="session")
def no_corpus(sample, tmp_path_factory) -> str:
    """Path to empty tables with the same schemas as ``corpus``."""
    return _rewrite_sample(
        sample, tmp_path_factory.mktemp("no_corpus"), lambda table: table.slice(0, 0)
    )
