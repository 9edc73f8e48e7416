"""Joins that avoid a full or skewed shuffle of the large side.

This module has the library's only broadcast hints. All other joins rely on Spark's size estimates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB at two 8-byte values per row.
MAX_BROADCAST_ROWS = 2_000_000

_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_BITS_PER_KEY = 3

# The platform uses 0 as the sentinel for a missing course or user.
_NO_ID = 0


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is small enough. Assumes one or two numeric columns.

    Without a size estimate, Spark starts shuffling the other side before it finds it can broadcast.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def bloom_prefilter(rows: DataFrame, others: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `others`, plus some false positives, without shuffling `rows`.

    Join keys must have the same types on both sides. They are hashed into a Bloom filter of at
    most 2**21 words, which gives a false positive rate of about 1% for ten million keys.
    """
    key_hash = F.xxhash64(*by)
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    # No mask is needed: shiftleft uses only the low six bits of the shift amount.
    shifts = [
        F.shiftright(key_hash, 40 + 6 * i) for i in range(_BLOOM_FILTER_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
        for shift in shifts
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = others.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "semi")


def anti_join_distinct(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows not in `existing_df`, which is prefiltered to avoid a full shuffle."""
    return rows.distinct().join(
        bloom_prefilter(existing_df, rows, rows.columns), rows.columns, "anti"
    )


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `lookup` on `key`, salting the hot keys null and 0 across all partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = F.coalesce(key, F.lit(_NO_ID)) == _NO_ID
    # Every salt matches the same lookup row. Timestamps vary by row and hash the same on retry.
    salt_cols = [
        name for name, dtype in rows.dtypes if dtype in ("bigint", "timestamp")
    ]
    salt = F.when(
        is_hot_key, F.pmod(F.hash(*salt_cols), F.lit(num_partitions))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_partitions - 1).otherwise(0))
    )
    salted_df = rows.withColumn("_salt", salt)
    replicated_df = lookup.withColumn("_salt", all_salts)
    lookup_cols = [name for name in lookup.columns if name != key]
    return salted_df.join(replicated_df, [key, "_salt"], "left").select(
        *rows.columns, *lookup_cols
    )
