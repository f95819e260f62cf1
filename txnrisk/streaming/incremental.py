"""Incremental view maintenance for late, out-of-order and duplicate events.

A watermark bounds streaming state by dropping late data, but card transactions can arrive weeks late. Events are
therefore stored in a table rather than in the state store. Each batch recomputes only the affected time ranges for
the affected accounts or devices, and writes only the result rows that changed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.times import to_time_units, truncate_to_month
from txnrisk.operators.skew import find_hot_keys, salted_join
from txnrisk.operators.timeline import TIMESTAMP_COLUMN, in_padded_time_range
from txnrisk.session import create_small_dataframe
from txnrisk.sources.batch_folders import BatchFolders
from txnrisk.sources.merge_table import REMOVED, MergeTable
from txnrisk.sources.skipping import build_values_filter, any_of, write_sorted
from txnrisk.sources.storage import checkpoint, glob_paths


@dataclass(frozen=True)
class Footprint:
    """The entities and time ranges in a batch, used for predicate pushdown. A late row adds only its own day."""

    entities: Column
    spans: Sequence[tuple[datetime, datetime]]

    @classmethod
    def of(cls, events: DataFrame, entity_column: str) -> "Footprint":
        daily_ranges = (
            events.groupBy(F.col(TIMESTAMP_COLUMN).cast("date"))
            .agg(F.min(TIMESTAMP_COLUMN), F.max(TIMESTAMP_COLUMN))
            .collect()
        )  # One row per day.
        return cls(
            build_values_filter(events, entity_column),
            [row[1:] for row in daily_ranges],
        )

    def near(
        self, before: timedelta, after: timedelta, time_column: str = TIMESTAMP_COLUMN
    ) -> Column:
        """Build a filter on the entities and padded time ranges, merging overlaps to avoid one predicate per day."""
        merged_ranges: list[tuple[datetime, datetime]] = []
        for start, end in sorted(self.spans):
            overlaps = merged_ranges and start - merged_ranges[-1][1] <= before + after
            merged_ranges.append((merged_ranges.pop()[0] if overlaps else start, end))
        return self.entities & any_of(
            [
                in_padded_time_range(time_range, before, after, time_column)
                for time_range in merged_ranges
            ]
        )

    def reaches(self, month: date, padding: timedelta) -> bool:
        padded_ranges = (
            ((start - padding).date(), (end + padding).date())
            for start, end in self.spans
        )
        return any(start.replace(day=1) <= month <= end for start, end in padded_ranges)


class EventHistory:
    """Stores all received events, partitioned by month and sorted by day and entity within each file."""

    def __init__(self, spark: SparkSession, path: str, entity_column: str):
        self.batches = BatchFolders(spark, path)
        self.order = [F.col(TIMESTAMP_COLUMN).cast("date"), entity_column]

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored events, so downstream steps do not have to reread the source."""

        def write_batch(df: DataFrame, folder: str) -> None:
            write_sorted(
                df.withColumn("month", truncate_to_month(TIMESTAMP_COLUMN)),
                folder,
                self.order,
                ["month"],
            )

        def compact_batches(folders: Sequence[str]) -> DataFrame:
            return self._read(
                folders, events.schema, lambda month: True
            ).repartitionByRange(*self.order)

        spark = self.batches.spark
        folder = self.batches.add(batch_id, events, write_batch, compact_batches)
        # When a batch is replayed after a restart, its folder may already have been compacted and deleted.
        if not glob_paths(spark, f"{folder}/_SUCCESS"):
            return events
        return spark.read.schema(events.schema).parquet(folder).select(events.columns)

    def near(
        self, footprint: Footprint, padding: timedelta, schema: StructType
    ) -> DataFrame:
        """Read events within `padding` of a batch, pruning other months and skipping Parquet pages for other days."""
        events = self._read(
            self.batches.current(),
            schema,
            lambda month: footprint.reaches(month, padding),
        )
        return events.filter(footprint.near(padding, padding))

    def _read(
        self,
        folders: Sequence[str],
        schema: StructType,
        month_filter: Callable[[date], bool],
    ) -> DataFrame:
        spark = self.batches.spark
        partition_paths = (
            path
            for folder in folders
            for path in glob_paths(spark, f"{folder}/month=*")
        )
        selected_paths = [
            path
            for path in partition_paths
            if month_filter(date.fromisoformat(path.rpartition("=")[2]))
        ]
        return (
            spark.read.schema(schema).parquet(*selected_paths)
            if selected_paths
            else create_small_dataframe(spark, [], schema.toDDL())
        )


@dataclass(frozen=True)
class ViewDefinition:
    """Defines a view in which each row depends only on its `entity`'s events from `anchor - reach` to `anchor`.

    `compute` builds the view from any set of events and must deduplicate them. The row key consists of `entity`,
    `anchor` and any additional columns in `told_apart_by` needed to make it unique.
    """

    compute: Callable[[DataFrame], DataFrame]
    entity: str
    anchor: str
    reach: timedelta
    told_apart_by: Sequence[str] = ()

    @property
    def key(self) -> list[str]:
        return [self.entity, self.anchor, *self.told_apart_by]


class MaterializedView:
    """Incrementally maintains a `ViewDefinition`, matching a full recomputation after any sequence of batches."""

    def __init__(self, spark: SparkSession, folder: str, view: ViewDefinition):
        self.view = view
        self.history = EventHistory(spark, f"{folder}/history", view.entity)
        self.table = MergeTable(spark, f"{folder}/table", view.key)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        if self.table.batches.has(batch_id):
            return
        events = self.history.append(events, batch_id)
        is_first_batch = self.table.batches.count() == 0
        self.table.merge(
            self.view.compute(events) if is_first_batch else self._changes(events),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _changes(self, events: DataFrame) -> DataFrame:
        view = self.view
        footprint = Footprint.of(events, view.entity)
        is_affected = footprint.near(timedelta(0), view.reach, view.anchor)
        stored = self.table.read(is_affected)
        if not footprint.spans:
            return stored

        # With time buckets of length `view.reach`, an event affects rows in its own bucket and the next.
        # Recomputing those rows also requires events from the previous bucket.
        buckets = checkpoint(
            events.select(
                view.entity, to_time_units(TIMESTAMP_COLUMN, view.reach).alias("_slot")
            ).distinct()
        )
        nearby_events = self.history.near(footprint, view.reach, events.schema)
        hot_keys = find_hot_keys(nearby_events, view.entity)

        def filter_to_buckets(
            df: DataFrame, time_column: str, start_offset: int
        ) -> DataFrame:
            target_buckets = buckets.withColumn(
                "_slot",
                F.explode(
                    F.sequence(F.col("_slot") + start_offset, F.col("_slot") + 1)
                ),
            )
            bucketed = df.withColumn("_slot", to_time_units(time_column, view.reach))
            return salted_join(
                bucketed,
                target_buckets,
                hot_keys,
                "left_semi",
                ["_slot"],
                spread_by=time_column,
            ).select(df.columns)

        recomputed = view.compute(
            checkpoint(filter_to_buckets(nearby_events, TIMESTAMP_COLUMN, -1))
        ).filter(is_affected)
        return compute_changes(
            filter_to_buckets(stored, view.anchor, 0),
            filter_to_buckets(recomputed, view.anchor, 0),
            view.key,
        )


def compute_changes(
    stored: DataFrame, recomputed: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return new and updated rows, plus tombstones for stored rows that are missing from `recomputed`."""
    old, new = F.col("_old"), F.col("_new")
    before = stored.select(*key_columns, F.struct(recomputed.columns).alias("_old"))
    after = recomputed.select(*key_columns, F.struct(recomputed.columns).alias("_new"))
    changed = before.join(after, key_columns, "full").filter(~old.eqNullSafe(new))
    return changed.select(
        F.coalesce(new, old).alias("_row"), new.isNull().alias(REMOVED)
    ).select("_row.*", REMOVED)
