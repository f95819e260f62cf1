"""Column helpers for flags, threshold-based labels and missing values."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def label_by_threshold(
    column: Column | str, thresholds: Mapping[object, float], default: object
) -> Column:
    """Return the label of the highest threshold met, or `default` if the value is null or below all thresholds."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        [(as_column(column) >= thresholds[label], label) for label in sorted_labels],
        default,
    )


def nan_to_null(column: Column | str) -> Column:
    """Cast to double and replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


def explode_literals(values: Iterable[object]) -> Column:
    """Explode literal values into one row each."""
    return F.explode(F.lit(list(values)))


def bin_number(
    value: Column,
    min_value: Column,
    bin_width: Column,
    n_bins: Column,
    lower_edge: Callable[[Column], Column],
) -> Column:
    """Return the 1-based index of the last equal-width bin for which `value >= lower_edge(bin)`.

    Division alone can be off by one for a value on a bin edge, so the estimate is checked against the edges.
    """
    estimate = F.least(F.floor(F.try_divide(value - min_value, bin_width)) + 1, n_bins)
    offset = F.when(value < lower_edge(estimate), -1).when(
        (estimate < n_bins) & (value >= lower_edge(estimate + 1)), 1
    )
    return (estimate + offset.otherwise(0)).cast("int")
