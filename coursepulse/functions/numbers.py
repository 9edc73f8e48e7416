"""Strict parsers for numeric strings. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type for running sums in streaming jobs. With 64 bits, one extreme amount would overflow the sum
# and fail the same micro-batch on every restart.
WIDE_SUM_TYPE = "decimal(38,0)"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PRICE_PATTERN = r"\A *([0-9]{1,15}(?:\.[0-9]{1,2})?) *\z"


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits, allowing a sign and surrounding spaces, as a bigint; null on overflow."""
    return F.when(
        F.rlike(text, F.lit(_INTEGER_PATTERN)), F.trim(text).try_cast("bigint")
    )


def price_in_cents(text: Column | str) -> Column:
    """Parse a price in currency units, e.g. '19.99', as an exact number of cents."""
    return (
        F.regexp_extract(text, _PRICE_PATTERN, 1).try_cast("decimal(17,2)") * 100
    ).cast("bigint")
