"""Time ranges covered by a batch, used to prune scans of a stored log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import MINUTE

# An inclusive (start, end) time range in epoch seconds.
Span = tuple[int, int]

MAX_SPANS = 16

_BUCKET_S = 10 * MINUTE
_NUM_BUCKETS = 1 << 16


def spans_of(rows: DataFrame, second: str = "second") -> list[Span]:
    """Return up to `MAX_SPANS` sorted time ranges that cover all rows, split at the largest gaps.

    Collects one row per time bucket. Bucket IDs wrap around to bound the row count, so buckets
    more than a year apart may be merged.
    """
    bucket = F.pmod(F.floor(F.col(second) / _BUCKET_S), F.lit(_NUM_BUCKETS))
    ranges_df = rows.groupBy(bucket).agg(F.min(second), F.max(second))
    bucket_ranges = sorted(row[1:] for row in ranges_df.collect())
    if not bucket_ranges:
        return []
    gaps, (start, max_end) = [], bucket_ranges[0]
    for bucket_start, bucket_end in bucket_ranges:
        if bucket_start > max_end:
            gaps.append((max_end, bucket_start))
        max_end = max(max_end, bucket_end)
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
    bounds = [start, *[bound for gap in sorted(largest_gaps) for bound in gap], max_end]
    return list(zip(bounds[::2], bounds[1::2]))


def within_spans(
    spans: list[Span], margin_s: int = 0, second: str = "second"
) -> Column:
    """Build a predicate that lets scans of time-ordered files skip row groups outside the spans."""
    predicates = [
        f"{second} between {start - margin_s}L and {end + margin_s}L"
        for start, end in spans
    ]
    return F.expr(" or ".join(predicates) or "false")
