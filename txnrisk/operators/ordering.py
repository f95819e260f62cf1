"""Ranks, running totals and exact quantiles over groups of any size.

A window over a whole group would sort it in a single task, so these operators range-partition the rows instead. They
compute a subtotal per range, then offset each range by the cumulative sum of the preceding subtotals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.skew import broadcast_if_small
from txnrisk.sources.storage import checkpoint

# The offsets table has one narrow row per range and group, so it fits even with very many shuffle partitions.
_MAX_BROADCAST_RANGES = 500_000


def with_range_partition_id(partitioned: DataFrame) -> DataFrame:
    """Add the range partition ID as `_range`. Range bounds are sampled, so checkpoint to keep them stable."""
    return checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>`, which includes the current row, and the group's `total_<column>`.

    Rows that tie on `order_by` land in the same partition, so pre-aggregate large sets of ties to one row.
    """
    partitioned = with_range_partition_id(df.repartitionByRange(*group_by, *order_by))
    # The window requires partitioning by `_range`. Using the ID rather than its hash gives each range its own task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_range_offsets(partitioned, group_by, columns)
        .repartitionById(num_partitions, "_range")
        .withColumns(
            {
                f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(window)
                for name in columns
            }
        )
        .drop("_range")
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`, in one shuffle.

    Ties are broken by source partition ID, so a large set of ties can still span several range partitions.
    """
    keys = [*group_by, *order_by, "_origin"]
    ordered = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    # monotonically_increasing_id() is consecutive within a partition.
    partitioned = with_range_partition_id(
        ordered.withColumns(
            {"_number": F.monotonically_increasing_id(), "_one": F.lit(1)}
        )
    )
    with_offsets = _with_range_offsets(
        partitioned, group_by, ["_one"], F.min("_number").alias("_first")
    )
    position = F.col("running__one") + F.col("_number") - F.col("_first")
    return with_offsets.select(
        *df.columns, position.alias("position"), F.col("total__one").alias("group_size")
    )


def ntile_from_position(position: Column, group_size: Column, num_tiles: int) -> Column:
    """Return the one-based NTILE for a position. Tiles are near-equal in size, with the larger ones first."""
    base_size = F.floor(group_size / num_tiles)
    num_larger_tiles = group_size % num_tiles
    in_larger_tile = position < num_larger_tiles * (base_size + 1)
    tile = F.when(in_larger_tile, position / (base_size + 1)).otherwise(
        (position - num_larger_tiles) / base_size
    )
    return tile.cast("int") + 1


def compute_cumulative_value_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute `rows`, `running_rows` and `total_rows` per group and distinct non-null value, as input to `quantile`."""
    counts = (
        df.groupBy(*group_by, value_column)
        .agg(F.count("*").alias("rows"))
        .filter(F.col(value_column).isNotNull())
    )
    return with_running_totals(counts, group_by, [value_column], ["rows"])


def quantile(step: int, num_steps: int, value_column: str = "value") -> Column:
    """Aggregate cumulative value counts into the exact `step / num_steps` quantile, using linear interpolation."""
    scaled_position = (F.col("total_rows") - 1) * step
    lower_index = F.call_function("div", scaled_position, F.lit(num_steps))
    low = F.min(F.when(F.col("running_rows") > lower_index, F.col(value_column)))
    high = F.coalesce(
        F.min(F.when(F.col("running_rows") > lower_index + 1, F.col(value_column))), low
    )
    return low + (high - low) * F.max(scaled_position % num_steps) / num_steps


def _with_range_offsets(
    partitioned: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    *range_aggs: Column,
) -> DataFrame:
    """Add `running_<column>` (the sum over preceding ranges), `total_<column>` and any per-range aggregates."""
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*group_by, "_range").agg(
        *(F.sum(name).alias(name) for name in columns), *range_aggs
    )
    offsets = subtotals.select(
        F.struct(*group_by, "_range").alias("_part"),
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in columns),
        *subtotals.drop(*group_by, "_range", *columns).columns,
    )
    keyed = partitioned.withColumn("_part", F.struct(*group_by, "_range"))
    return keyed.join(broadcast_if_small(offsets, _MAX_BROADCAST_RANGES), "_part").drop(
        "_part"
    )
