"""Window functions that scale to groups of any size.

A plain window sorts each group in a single task. These operators take rows already split into
ordered slices by `slice_by_time` or `sliced_by_range`. They evaluate the window within each slice,
then handle slice boundaries using one or two rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.times import period, add_seconds
from coursepulse.sources.folders import checkpoint_to_shared_storage

_SLICE_COL = "_slice"
_GAPS_PER_SLICE = 12


def slice_by_time(df: DataFrame, time_col: Column | str, seconds: int) -> DataFrame:
    """Assign fixed-duration slices without a shuffle. Suits rows that are distinct per timestamp."""
    return df.withColumn(_SLICE_COL, period(time_col, seconds))


def sliced_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign slices of at most 65,536 rows despite skew. `order_by` must start with the group keys."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_id = F.shiftright(F.monotonically_increasing_id(), 16)
    # Range boundaries are sampled, so checkpoint to keep them stable across reads.
    return checkpoint_to_shared_storage(sorted_df.withColumn(_SLICE_COL, slice_id))


def with_previous(
    sliced_df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, the preceding row's `order_by` columns, or null for a group's first row.

    The `order_by` columns must uniquely identify a row within its group.
    """
    lagged = F.lag(F.struct(*order_by))
    slice_window = Window.partitionBy(*by, _SLICE_COL).orderBy(*order_by)
    lagged_df = sliced_df.withColumns(
        {
            "previous": lagged.over(slice_window),
            "_followed": F.lead(_SLICE_COL).over(slice_window),
        }
    )
    # In the second window, interior rows stay partitioned by slice, while the first and last rows
    # of all the group's slices share a null partition key.
    interior_slice = F.when(F.col("previous").isNotNull(), F.col("_followed"))
    boundary_lag = lagged.over(
        Window.partitionBy(*by, interior_slice).orderBy(*order_by)
    )
    return lagged_df.withColumn("previous", F.coalesce("previous", boundary_lag)).drop(
        _SLICE_COL, "_followed"
    )


def filter_within_gap(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], within_s: int
) -> DataFrame:
    """Keep rows that are at most `within_s` seconds after their `previous` row.

    `order_by` must start with a timestamp. A single window suffices because rows at the end of a
    slice are replicated into the next one.
    """
    time_col = order_by[0]
    slice_seconds = within_s * _GAPS_PER_SLICE
    row_slice = period(time_col, slice_seconds)
    last_slice = period(add_seconds(time_col, within_s), slice_seconds)
    slice_window = Window.partitionBy(*by, _SLICE_COL).orderBy(*order_by)
    return (
        df.withColumn(_SLICE_COL, F.explode(F.sequence(row_slice, last_slice)))
        .withColumn("previous", F.lag(F.struct(*order_by)).over(slice_window))
        .where(
            (F.col(_SLICE_COL) == row_slice)
            & (F.col(time_col) <= add_seconds(f"previous.{time_col}", within_s))
        )
        .drop(_SLICE_COL)
    )


def with_running_sums(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add each expression's inclusive running sum, and its group total as `<name>_total`.

    Keys and expressions must be non-null.
    """
    keys = [*by, _SLICE_COL]
    group_window = Window.partitionBy(*by)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_sums_df = sliced_df.groupBy(*keys).agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    carry_cols, running_sums = {}, {}
    for name, expr in exprs.items():
        carry_cols[f"_{name}"] = F.sum(name).over(
            group_window.orderBy(_SLICE_COL)
        ) - F.col(name)
        carry_cols[f"{name}_total"] = F.sum(name).over(group_window)
        running_sums[name] = F.sum(expr).over(running_window) + F.col(f"_{name}")
    joined_df = _join_slice_values(
        sliced_df, slice_sums_df.withColumns(carry_cols).drop(*exprs), keys
    )
    return joined_df.withColumns(running_sums).drop(
        _SLICE_COL, *[f"_{name}" for name in exprs]
    )


def with_preceding_max(
    sliced_df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over all rows with a strictly earlier `time_col`."""
    frame = (Window.unboundedPreceding, -1)
    slice_max_df = sliced_df.groupBy(_SLICE_COL).agg(F.max(value_col).alias(value_col))
    carried_max = (
        F.max(value_col)
        .over(Window.orderBy(_SLICE_COL).rowsBetween(*frame))
        .alias("_carried")
    )
    slice_window = (
        Window.partitionBy(_SLICE_COL)
        .orderBy(F.unix_micros(time_col))
        .rangeBetween(*frame)
    )
    joined_df = _join_slice_values(
        sliced_df, slice_max_df.select(_SLICE_COL, carried_max), [_SLICE_COL]
    )
    preceding_max = F.greatest(F.max(value_col).over(slice_window), "_carried")
    return joined_df.withColumn(output_col, preceding_max).drop(_SLICE_COL, "_carried")


def _join_slice_values(
    sliced_df: DataFrame, slice_values_df: DataFrame, keys: list[str]
) -> DataFrame:
    # An inner join would push a null filter down to one side only, which would prevent the two
    # sides from reusing their upstream shuffles.
    return sliced_df.join(slice_values_df, keys, "left")
