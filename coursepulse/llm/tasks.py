"""Helpers for reading corpus tables and passing rows to Arrow tasks in size-bounded batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.llm.arrays import run_offsets, batch_slices
from coursepulse.operators.joins import broadcast_if_small
from coursepulse.session import apply_defaults
from coursepulse.sources.folders import Folder, checkpoint_to_shared_storage

MEGABYTE = 1 << 20

# Session defaults, applied only to keys that the user has not set.
WORKER_DEFAULTS = {
    # Small batches keep worker memory low and let the output fit in the socket buffer.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * MEGABYTE,
    # A socket that is full in both directions can deadlock. Time out so that Spark retries the task.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": 90,
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Also applies the package's default settings to the session."""
    apply_defaults(spark)
    for key, value in WORKER_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").literal)


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = MEGABYTE
) -> Iterator[pa.Array]:
    """Yield whole texts in batches of about `batch_bytes` to keep temporary arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[batch_slice] for batch_slice in batch_slices(sizes, batch_bytes))


def make_text_udf(
    compute_fields: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    batch_bytes: int = MEGABYTE,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps text to a struct. `compute_fields` returns one array per field."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(compute_fields, iter_text_batches(texts, batch_bytes))
        batches = [pa.record_batch(columns, schema=schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(process_batch, to_spark_schema(schema))


def estimate_group_count(df: DataFrame, row_bytes: Column, group_bytes: int) -> int:
    """Estimate the number of hash groups needed for each to hold about `group_bytes`."""
    row_overhead = 64
    total_bytes = df.agg(
        F.sum(F.coalesce(row_bytes, F.lit(0)).cast("long") + row_overhead)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / group_bytes))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `keys` into tables of about `batch_bytes`, never splitting a key.

    This avoids the overhead of one call per group when there are many small groups.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        key_offsets = run_offsets(*[table[key].to_numpy() for key in keys])
        rows_per_table = math.ceil(batch_bytes * len(table) / table.nbytes)
        slices = batch_slices(key_offsets[1:] - key_offsets[:-1], rows_per_table)
        *complete, pending = [
            table[key_offsets[key_slice.start] : key_offsets[key_slice.stop]]
            for key_slice in slices
        ]
        yield from complete
    if pending:
        yield pending


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded`, broadcasting small id sets to avoid a shuffle."""
    ids = checkpoint_to_shared_storage(excluded.select("doc_id"))
    return docs.join(broadcast_if_small(ids, ids.count()), "doc_id", "anti").to(
        docs.schema
    )
