from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickpath.llm import jobs
from clickpath.llm.encoding import resolve_tokenizer_path
from clickpath.sources.inputs import input_path


@pytest.fixture(scope="session")
def byte_vocabulary():
    return resolve_tokenizer_path(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary():
    return resolve_tokenizer_path(jobs.PACKING_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids(byte_vocabulary, word_vocabulary):
    """Provide a function that returns reference token IDs for a full text using ``tokenizers``."""
    tokenizers = {
        path: Tokenizer.from_file(path) for path in (byte_vocabulary, word_vocabulary)
    }
    return (
        lambda path, text: tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture(scope="session")
def sample(small_data):
    """Provide a function that reads a sample table as a list of dictionaries."""
    return lambda table: pq.read_table(input_path(small_data, table)).to_pylist()


@pytest.fixture
def corpus(tmp_path):
    """Provide a function that writes tables to a temporary directory and returns its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            pq.write_table(df.toArrow(), input_path(str(tmp_path), name))
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def stated():
    """Provide a function that runs a DuckDB reference query on a directory's documents table."""

    def run_query(query: str, data_dir: str) -> list[tuple]:
        connection = duckdb.connect()
        connection.read_parquet(input_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(query).fetchall()

    return run_query


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small inputs still run as many tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
