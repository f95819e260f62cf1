"""Data skipping helpers: pushdown predicates and sorted writes that let Parquet scans skip pages.

A predicate may match a superset of the target rows, so follow it with an exact join where false positives matter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LISTED_VALUES = 1_000

# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_LIST = 10
_ROWS_PER_PAGE = 1_000


def write_sorted(
    df: DataFrame,
    path: str,
    sort_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write sorted Parquet files with small pages so that filters on the sort columns can skip most pages."""
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def build_range_filter(keys_df: DataFrame, column: str = "transaction_id") -> Column:
    """Build a min/max range filter from `keys_df`. IDs are roughly time-ordered, so this skips most files of a feed."""
    min_value, max_value = keys_df.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))


def build_values_filter(keys_df: DataFrame, column: str = "transaction_id") -> Column:
    """Build an IN filter from `keys_df`, falling back to a range filter above `MAX_LISTED_VALUES` distinct values."""
    values = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(MAX_LISTED_VALUES + 1)
        .toArrow()[column]
        .to_pylist()
    )
    if len(values) > MAX_LISTED_VALUES:
        return build_range_filter(keys_df, column)
    chunk_starts = range(0, len(values), _VALUES_PER_LIST)
    return any_of(
        [
            F.col(column).isin(values[start : start + _VALUES_PER_LIST])
            for start in chunk_starts
        ]
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree; a chain of hundreds would overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
