"""Confirmed fraud and chargeback totals by booking month and fraud type, updated as dispute outcomes arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import flag
from txnrisk.functions.ratios import percent
from txnrisk.functions.times import truncate_to_month
from txnrisk.operators.feeds import deduplicate_transactions
from txnrisk.operators.outcomes import (
    ALERT_THRESHOLD,
    is_alerted,
    get_scores_for_version,
)
from txnrisk.sources.merge_table import MergeTable
from txnrisk.sources.schemas import LABELS
from txnrisk.sources.skipping import build_values_filter
from txnrisk.sources.storage import checkpoint
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.runner import (
    CATCH_UP,
    Pace,
    RunningStream,
    for_each_batch,
    read_stream,
)

_GROUP_COLUMNS = ("month", "fraud_type")
_COUNT_COLUMNS = ("fraud_count", "detected_count", "escaped_count", "unscored_count")
_AMOUNT_COLUMNS = ("exposure_usd", "chargeback_usd", "escaped_chargeback_usd")


def chargeback_losses(
    warehouse: Warehouse,
    output_dir: str,
    version: str,
    pace: Pace = CATCH_UP,
    threshold: int = ALERT_THRESHOLD,
) -> RunningStream:
    """Add each newly confirmed fraud to its monthly totals, split by whether the given model version flagged it.

    Transactions and scores are looked up in the warehouse at the time the label is processed.
    """
    totals = MergeTable(warehouse.spark, f"{output_dir}/table", _GROUP_COLUMNS)
    processed_ids = MergeTable(
        warehouse.spark, f"{output_dir}/counted", ["transaction_id"]
    )

    def process_batch(labels: DataFrame, batch_id: int) -> None:
        fraud_labels = checkpoint(
            deduplicate_transactions(labels.filter(F.col("is_confirmed_fraud") == 1))
        )
        id_filter = build_values_filter(fraud_labels)
        snapshot = warehouse.reopened()
        if processed_ids.batches.count():
            fraud_labels = fraud_labels.join(
                processed_ids.read(id_filter), "transaction_id", "left_anti"
            )
        matched = fraud_labels.join(
            deduplicate_transactions(snapshot.transactions.filter(id_filter)),
            "transaction_id",
        )
        scored = matched.join(
            get_scores_for_version(snapshot.model_scores.filter(id_filter), version),
            "transaction_id",
            "left",
        )
        frauds = checkpoint(scored.select("transaction_id", *_loss_columns(threshold)))

        losses = frauds.drop("transaction_id")
        if totals.batches.count():
            losses = losses.union(
                totals.read(build_values_filter(frauds, "month")).select(losses.columns)
            )
        # Merge totals first so a failure between merges loses no data: the replay skips the first and runs the second.
        totals.merge(_aggregate_losses(losses), batch_id)
        processed_ids.merge(frauds.select("transaction_id"), batch_id)

    return for_each_batch(
        read_stream(warehouse, LABELS, pace),
        process_batch,
        totals.read,
        output_dir,
        pace,
    )


def _loss_columns(threshold: int) -> list[Column]:
    is_detected = is_alerted(threshold)
    chargeback = F.col("chargeback_amount")
    counts = F.lit(1), flag(is_detected), flag(~is_detected), flag(is_detected.isNull())
    amounts = F.col("amount"), chargeback, F.when(~is_detected, chargeback)
    values = (
        truncate_to_month("transaction_date"),
        F.col("fraud_type"),
        *counts,
        *amounts,
    )
    return [
        value.alias(name)
        for value, name in zip(
            values, _GROUP_COLUMNS + _COUNT_COLUMNS + _AMOUNT_COLUMNS
        )
    ]


def _aggregate_losses(losses: DataFrame) -> DataFrame:
    """Aggregate losses by month and fraud type, summing amounts as decimals so totals do not depend on batching."""
    detected_count = F.sum("detected_count")
    escaped_count = F.sum("escaped_count")
    return losses.groupBy(*_GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        percent(detected_count, detected_count + escaped_count).alias(
            "detection_rate_pct"
        ),
        *(
            F.zeroifnull(F.sum(F.col(name).cast("decimal(28,2)")))
            .cast("double")
            .alias(name)
            for name in _AMOUNT_COLUMNS
        ),
    )
