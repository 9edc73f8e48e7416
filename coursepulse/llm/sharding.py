"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only DataFrame functions.

A shard is the set of rows that share a hash prefix. Only buckets over the byte limit are split, on
their next bit, so most shards stay stable as the corpus grows. A shard's id is a leading 1 bit
followed by its prefix: shard n splits into 2n and 2n + 1.

The directory is indexed by the leading bits of the hash. When a few large rows need far more bits
than the rest, they get an extra directory page, which avoids doubling the whole directory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.tasks import MEGABYTE, read_table
from coursepulse.operators.groups import with_group_aggregates
from coursepulse.operators.joins import broadcast_if_small
from coursepulse.sources.folders import (
    Folder,
    checkpoint_to_shared_storage,
    create_scratch_folder,
)

SHARD_BYTES = 16 * MEGABYTE
HASH_BITS = 62

# Extra prefix bits for a directory page, beyond what uniformly distributed data would need.
_SPARE_BITS = 4


def key_hash(key_cols: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 64 - HASH_BITS)


def assign_shards(
    df: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
    row_bytes: Column | None = None,
) -> DataFrame:
    """Add a `shard` column, replacing any existing one.

    `row_bytes` defaults to the byte length of `text`; null counts as 0. Rows with equal keys,
    including null keys, share a shard. A shard exceeds `max_bytes` only if it holds a single key.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    row_bytes = F.octet_length("text") if row_bytes is None else row_bytes
    unassigned = df.select(
        key_hash(key_cols).alias("hash"),
        F.coalesce(row_bytes, F.lit(0)).cast("long").alias("bytes"),
    )
    joined, shard_cols, bits = df, [], -1
    overflow_bytes = unassigned.agg(F.sum("bytes")).first()[0] or 0
    while overflow_bytes is not None:
        required_bits = math.ceil(math.log2(max(overflow_bytes / max_bytes, 1)))
        prev_bits = bits
        bits = min(bits + required_bits + _SPARE_BITS * 2 ** len(shard_cols), HASH_BITS)
        slots = checkpoint_to_shared_storage(
            _compute_slots(unassigned, prev_bits, bits, max_bytes)
        )
        max_unassigned_bytes = F.max(F.when(F.isnull("shard"), F.col("bytes")))
        max_depth, overflow_bytes = slots.agg(
            F.max("depth"), max_unassigned_bytes
        ).first()

        # The directory page only needs as many bits as its deepest shard.
        page_bits = max_depth or 0
        entries = slots.select(
            F.shiftright("slot", bits - page_bits).alias("entry"), "shard"
        )
        page = checkpoint_to_shared_storage(entries.dropna().distinct())
        page = broadcast_if_small(page, page.count())
        joined = joined.join(
            page, _prefix(key_hash(key_cols), page_bits) == page["entry"], "left"
        )
        shard_cols.append(page["shard"])

        overflow_slots = slots.where("shard is null").select(
            F.col("slot").alias("crowded")
        )
        unassigned = unassigned.join(
            overflow_slots, _prefix(F.col("hash"), bits) == F.col("crowded"), "semi"
        )
    passthrough_cols = [
        df[f"`{name}`"] for name in df.columns if name.lower() != "shard"
    ]
    return joined.select(*passthrough_cols, F.coalesce(*shard_cols).alias("shard"))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new table with one Parquet file per shard, then read it back."""
    writer = sharded.repartition("shard").write.option("compression", "zstd")
    writer.partitionBy("shard").parquet(path)
    spark = sharded.sparkSession
    return spark.read.schema(sharded.schema).parquet(Folder(spark, path).literal)


def document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each written document's shard and hash prefix."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    written = write_shards(
        sharded, target or create_scratch_folder(spark, "shards").path
    )
    return written.select(
        "doc_id",
        "shard",
        F.substring(F.bin("shard"), 2, HASH_BITS).alias("hash_prefix"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def _prefix(hashes: Column, bits: int) -> Column:
    return F.shiftright(hashes, HASH_BITS - bits)


def _compute_slots(
    df: DataFrame, prev_bits: int, bits: int, max_bytes: int
) -> DataFrame:
    """Return each non-empty `slot` of `bits` bits with its `bytes`, `shard` and shard `depth`.

    `shard` and `depth` are null if the slot must be split further. Prefixes of up to `prev_bits`
    bits are already known to overflow.
    """
    slots = checkpoint_to_shared_storage(
        df.groupBy(_prefix(F.col("hash"), bits).alias("slot")).agg(
            F.sum("bytes").alias("bytes"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    depths = F.explode(F.sequence(F.lit(prev_bits + 1), F.lit(bits)))
    ancestors = slots.withColumn("depth", depths).withColumn(
        "shard", F.expr(f"shiftright(slot + {1 << bits}L, {bits} - depth)")
    )
    needs_no_split = (F.sum("bytes") <= max_bytes) | (F.min("low") == F.max("high"))
    buckets = with_group_aggregates(ancestors, ["shard"], is_settled=needs_no_split)
    shallowest_shard_aggs = [
        F.expr(f"min(if(is_settled, {x}, null)) as {x}") for x in ("shard", "depth")
    ]
    return buckets.groupBy("slot", "bytes").agg(*shallowest_shard_aggs)
