"""Helpers for building small synthetic corpora and running reference SQL over the corpus tables."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coursepulse.definitions import load_sql

_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    columns = [[row[0] for row in rows], [row[1] for row in rows]]
    return spark.createDataFrame(pa.table(columns, schema=_TEXT_SCHEMA))


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghié"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with random word insertions, deletions or substitutions."""
    words = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_deleted] = random_words(rng, num_inserted)
    return words


def run_reference_sql(name: str, table: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        source = f"read_parquet('{data_dir}/{table}.parquet')"
        connection.execute(f"CREATE VIEW {table} AS FROM {source}")
        return pa.table(connection.sql(load_sql(name)))


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
