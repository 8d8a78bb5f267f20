"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from stampbook.definitions import load_sql_definition
from tests.comparison import assert_same_rows, get_query_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
CORPUS_TABLES = ("documents", "benchmark", "embeddings")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "count",
        "size",
        "chunk",
        "words",
        "start",
        "hash",
        "spans",
        "score",
        "label",
    ),
    *(
        "id",
        "node",
        "part",
        "blob",
        "path",
        "rank",
        "copies",
        "shard",
        "_salt",
        "with.dot",
    ),
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(arrow_table).coalesce(2).select("*", *extra_columns)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    def id_to_word(word_id: int) -> str:
        return "".join("aébcdfgßjk"[int(digit)] for digit in str(word_id))

    return [id_to_word(rng.randrange(vocab_size)) for _ in range(count)]


def generate_text(rng: random.Random, count: int, vocab_size: int = 100_000) -> str:
    return " ".join(generate_words(rng, count, vocab_size))


def assert_matches_definition(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(load_sql_definition(query))
        columns = expected.columns
        rows = expected.fetchall()
    assert rows
    assert_same_rows(query(spark, data_dir).select(columns), rows)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_query_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
