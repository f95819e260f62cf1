"""Jobs that populate and refresh the feature store."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.signals import booked_between, is_settled
from txnrisk.functions.times import DAY, timestamp_ntz_literal
from txnrisk.operators import feeds, rule_history, velocity, warehouse_features
from txnrisk.operators.skew import get_shuffle_partitions_override, find_hot_keys
from txnrisk.operators.timeline import TIMESTAMP_COLUMN
from txnrisk.session import configured
from txnrisk.sources.csv import write_frame_csv
from txnrisk.sources.merge_table import MergeTable
from txnrisk.sources.sinks import replace_dates
from txnrisk.sources.skipping import build_range_filter
from txnrisk.sources.storage import checkpoint
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.incremental import MaterializedView, ViewDefinition

# AQE coalesces partitions by compressed size, but these rows take several times as much space in a sort.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def extract_features(
    warehouse: Warehouse, output: str, start: date, end: date, score_date: date
) -> DataFrame:
    """Build the feature table for a booking date range and write it in time order, overwriting only those dates."""
    features = warehouse_features.feature_table(warehouse, start, end, score_date)
    sort_cols = [TIMESTAMP_COLUMN, "transaction_id"]
    # The feed joins and the writer all sort wide rows, so every shuffle's partition count must scale with the range.
    num_partitions = get_shuffle_partitions_override(
        warehouse.spark,
        warehouse.transactions.filter(booked_between(start, end)).count(),
    )
    with configured(
        warehouse.spark,
        (
            _SMALL_PARTITION_CONF
            | {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        ),
    ):
        stored_df = replace_dates(
            features, f"{output}/features", "transaction_date", start, end, sort_cols
        )
    return stored_df.drop("transaction_date")


def read_features(
    spark: SparkSession, output: str, start: date, end: date
) -> DataFrame:
    """Read the stored features for a booking date range, in time order."""
    return (
        spark.read.parquet(f"{output}/features")
        .filter(booked_between(start, end))
        .orderBy(TIMESTAMP_COLUMN, "transaction_id")
    )


def refresh_rule_flags(
    transactions: DataFrame,
    devices: DataFrame,
    output: str,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Overwrite the stored rule flags for a booking date range (all dates by default), and return them.

    The history that can affect those dates is selected once and shared by all rules. Results for those dates match a
    full refresh.
    """
    if (start, end) != (date.min, date.max):
        history_filter = rule_history.within_reach_of(
            transactions.filter(booked_between(start, end))
        )
        transactions = checkpoint(
            transactions.filter(history_filter).select(*rule_history.RULE_INPUTS)
        )
        devices = devices.filter(build_range_filter(transactions))
    flags = rule_history.rule_flags(transactions, devices).filter(
        booked_between(start, end)
    )
    return replace_dates(flags, f"{output}/rule_flags", "transaction_date", start, end)


def read_rule_flags(spark: SparkSession, output: str) -> DataFrame:
    """Read all stored rule flags. Filtering on `transaction_date` prunes partitions."""
    flags_ddl = ", ".join(f"{name} int" for name in rule_history.RULE_NAMES)
    stored_df = spark.read.schema(
        f"transaction_id string, transaction_date date, {flags_ddl}"
    ).parquet(f"{output}/rule_flags")
    return stored_df.select(
        "transaction_id", "transaction_date", *rule_history.RULE_NAMES
    )


def export_modelling_frame(
    warehouse: Warehouse, output: str, start: date, end: date, score_date: date
) -> DataFrame:
    """Build the labelled modelling frame for a booking date range and write it as CSV for training."""
    modelling_df = checkpoint(
        warehouse_features.modelling_frame(warehouse, start, end, score_date)
    )
    write_frame_csv(modelling_df, f"{output}/modelling_frame.csv")
    return modelling_df


def velocity_store(spark: SparkSession, output: str) -> MaterializedView:
    """Return the velocity materialized view. Each batch inserts its transactions and recomputes affected later rows."""

    def compute_features(transactions: DataFrame) -> DataFrame:
        settled = transactions.filter(is_settled())
        return velocity.with_velocity_features(
            settled,
            velocity.MODEL_VELOCITY_FEATURES,
            find_hot_keys(settled, "account_id"),
        )

    return MaterializedView(
        spark,
        f"{output}/velocity",
        ViewDefinition(
            compute_features, "account_id", TIMESTAMP_COLUMN, DAY, ["transaction_id"]
        ),
    )


def merge_velocity(
    spark: SparkSession, output: str, batches: Iterable[DataFrame], first_batch: int = 0
) -> DataFrame:
    """Merge numbered transaction batches into the velocity store, skipping ids that were already processed."""
    store = velocity_store(spark, output)
    for batch_id, batch in enumerate(batches, first_batch):
        settled = batch.filter(is_settled()).select(
            *velocity.IDENTITY_COLUMNS, "amount", "merchant_id", "transaction_status"
        )
        store.apply(settled, batch_id)
    return store.read()


def merge_risk_scores(
    spark: SparkSession, output: str, batches: Iterable[DataFrame], first_batch: int = 0
) -> DataFrame:
    """Upsert numbered bureau batches into the current scores table, keeping the latest score date per transaction."""
    table = MergeTable(
        spark,
        f"{output}/current_risk_scores",
        ["transaction_id"],
        newest_by="score_date",
    )
    for batch_id, batch in enumerate(batches, first_batch):
        table.merge(feeds.get_latest_external_risk(batch), batch_id)
    return table.read()


def split_into_batches(
    rows: DataFrame, column: str, split_points: Sequence[date | datetime]
) -> list[DataFrame]:
    """Split rows into consecutive batches by `column`. A row exactly on a split point goes to the later batch."""
    bounds: list[Column] = [
        timestamp_ntz_literal(point) if isinstance(point, datetime) else F.lit(point)
        for point in sorted(split_points)
    ]
    lower_filters = [F.lit(True), *(F.col(column) >= bound for bound in bounds)]
    upper_filters = [*(F.col(column) < bound for bound in bounds), F.lit(True)]
    return [
        rows.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
