"""Per-group operators that never shuffle an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_REPEATS_PER_CHUNK = 10_000


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit map-side, so each task shuffles at most `limit` rows per
    group.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    ranked_df = rows.withColumn("place", F.row_number().over(window))
    return ranked_df.where(F.col("place") <= limit).withColumn(
        "place", F.col("place").cast("long")
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(rows, by, order_by, 1).drop("place")


def aggregate_by_group(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row of aggregates per group, suitable for joining to skewed data.

    Adaptive query execution (AQE) can only measure, broadcast or split a join side that comes
    directly from a shuffle. Returning the keys as aggregates hides the output partitioning from
    the planner, which forces a separate shuffle of the result.
    """
    grouped = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in by])
    agg_exprs = {key: F.first(key) for key in by} | aggregates
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()]).select(
        *agg_exprs
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Rows with a null key get null aggregates."""
    return rows.join(aggregate_by_group(rows, by, **aggregates), list(by), "left")


def with_keys_of(rows: DataFrame, others: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in `others`, using a semi join that tolerates skew on both sides."""
    return rows.join(aggregate_by_group(others, by), list(by), "semi")


def with_rank(rows: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the rank as `place`: 1 plus the number of rows in the group with a greater count.

    Only the distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values.
    """
    ties_df = rows.groupBy(*by, count_col).agg(F.count("*").alias("_tied"))
    window = Window.partitionBy(*by).orderBy(F.desc(count_col))
    rank = F.sum("_tied").over(window) - F.col("_tied") + 1
    return rows.join(
        ties_df.select(*by, count_col, rank.alias("place")), [*by, count_col]
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Large repeat counts are split into chunks that are exploded in different tasks.
    """
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_REPEATS_PER_CHUNK))
    chunks_df = rows.where(F.col(count_col) > 0).withColumn(
        "_first", F.explode(chunk_starts)
    )
    # An explicit partition count stops AQE from coalescing the chunks, which are tiny until exploded.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_end = F.least(F.col("_first") + (_REPEATS_PER_CHUNK - 1), F.col(count_col))
    repartitioned_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    return repartitioned_df.withColumn(
        index_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")
