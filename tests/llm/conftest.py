"""Sample corpus fixtures for Spark and DuckDB."""

from collections.abc import Callable, Iterator

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hayloft.llm.corpus import SCHEMAS, read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> DataFrame:
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture
def sample_sql(sample_dir) -> Iterator[Callable[[str], pa.Table]]:
    """Yield a function that runs a DuckDB statement against the smallest corpus."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield lambda statement: connection.sql(statement).to_arrow_table()
