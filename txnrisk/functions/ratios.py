"""Safe division helpers that do not raise on a zero denominator.

Each ratio uses a single division to avoid intermediate rounding error. Exact ties in a ratio of counts are therefore
preserved, and `round` (half up) or `bround` (half to even) handles them correctly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import as_column


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`, or null if the denominator is zero."""
    return ratio(as_column(numerator).cast("double") * 100, denominator)


def at_least_one(denominator: Column | str) -> Column:
    """Clamp a denominator to a minimum of 1, for metrics where an empty class should score 0 rather than null."""
    return F.greatest(as_column(denominator), F.lit(1))


def feature_ratio(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Compute a per-row ratio feature, treating a zero denominator as 1 and rounding half to even.

    Applying `rint` to the scaled quotient avoids the per-row decimal conversion cost of `bround`.
    """
    scale = 10.0**decimal_places
    safe_denominator = F.when(as_column(denominator) == 0, 1).otherwise(
        as_column(denominator)
    )
    return F.rint(as_column(numerator) * scale / safe_denominator) / scale
