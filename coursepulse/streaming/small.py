"""Micro-batch operations that run in a single task when their inputs are small.

Every shuffle or broadcast is a separate job, and the overhead of dozens of them exceeds the cost
of processing a few thousand rows. A single partition needs neither. Input sizes are re-estimated
on every trigger, so a backlog, large state or a large lookup table is distributed as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators import joins

MAX_BYTES = 8 << 20


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the source files and cached data fit in `MAX_BYTES`. Unknown sizes count as large."""
    total_bytes = 0
    for df in dfs:
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        total_bytes += sum(
            leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
        )
    return total_bytes <= MAX_BYTES


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    return rows.coalesce(1) if is_small(rows) else rows


def join_by_size(
    rows: DataFrame, others: DataFrame, by: list[str], how: str = "inner"
) -> DataFrame:
    if is_small(rows, others):
        return _join_in_single_partition(rows, others, by, how)
    return rows.join(others, by, how)


def narrowed_to(rows: DataFrame, others: DataFrame, by: list[str]) -> DataFrame:
    """Prefilter `rows` to the join keys in `others`. The result may include false positives."""
    if is_small(rows, others):
        # Use an inner join: Spark would push a semi join below the coalesce and add a shuffle.
        keys_df = others.select(by).coalesce(1).distinct()
        return (
            _join_in_single_partition(rows, keys_df, by, "inner")
            .select(rows.columns)
            .coalesce(1)
        )
    return joins.bloom_prefilter(rows, others, by)


def except_distinct(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `existing_df`. Neither input may contain nulls."""
    if not is_small(rows, existing_df):
        return joins.anti_join_distinct(rows, existing_df)
    union_df = rows.selectExpr("*", "true as _new").unionByName(
        existing_df.selectExpr("*", "false as _new")
    )
    flagged_df = (
        union_df.coalesce(1).groupBy(rows.columns).agg(F.expr("every(_new) as _new"))
    )
    return flagged_df.where("_new").drop("_new")


def _join_in_single_partition(
    rows: DataFrame, others: DataFrame, by: list[str], how: str
) -> DataFrame:
    return rows.coalesce(1).join(others.coalesce(1).hint("shuffle_hash"), by, how)
