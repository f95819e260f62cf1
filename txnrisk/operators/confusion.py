"""Confusion matrix aggregations shared by all performance reports.

Reports take *outcomes*: rows with the additive `MEASURES`. A row represents one transaction or, after
`aggregate_outcomes`, many, so a job can join its tables once and build all its reports from one small aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import explode_literals, flag, label_by_threshold

MEASURES = ("rows", "frauds", "legitimate", "fraud_amount", "legitimate_amount")
RECOVERY_RATE = 0.85
REVIEW_COST_USD = 10


def with_outcome_measures(df: DataFrame, is_fraud: Column, amount: Column) -> DataFrame:
    """Add the measure columns to transaction-level rows. Transactions not known to be fraud count as legitimate."""
    fraud_flag = flag(is_fraud)
    return df.withColumns(
        {
            "rows": F.lit(1),
            "frauds": fraud_flag,
            "legitimate": 1 - fraud_flag,
            "fraud_amount": F.when(fraud_flag == 1, amount),
            "legitimate_amount": F.when(fraud_flag == 0, amount),
        }
    )


def aggregate_outcomes(outcomes: DataFrame, *group_cols: Column | str) -> DataFrame:
    return outcomes.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def total(measure: str, condition: Column) -> Column:
    """Return an aggregate that sums `measure` over the rows matching `condition`, defaulting to 0."""
    return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0))


def compute_confusion_matrix(
    outcomes: DataFrame, alert_condition: Column, *group_cols: Column | str
) -> DataFrame:
    """Compute `tp`, `fp`, `tn`, `fn`, marginal totals and the `caught`, `escaped` and wrongly `held` amounts by group."""
    is_alerted = flag(alert_condition) == 1
    confusion_df = outcomes.groupBy(*group_cols).agg(
        total("frauds", is_alerted).alias("tp"),
        total("legitimate", is_alerted).alias("fp"),
        total("legitimate", ~is_alerted).alias("tn"),
        total("frauds", ~is_alerted).alias("fn"),
        total("fraud_amount", is_alerted).alias("caught"),
        total("fraud_amount", ~is_alerted).alias("escaped"),
        total("legitimate_amount", is_alerted).alias("held"),
    )
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    return confusion_df.withColumns(
        {
            "frauds": tp + fn,
            "legitimate": fp + tn,
            "alerts": tp + fp,
            "rows": tp + fp + tn + fn,
            "exposure": F.col("caught") + F.col("escaped"),
        }
    )


def compute_confusion_at_thresholds(
    outcomes: DataFrame, score_col: str, thresholds: Sequence[float], *group_cols: str
) -> DataFrame:
    """Compute a confusion matrix per `threshold`, pre-aggregating outcomes into the buckets between thresholds."""
    cutoffs = sorted(set(thresholds))
    bucketed_df = aggregate_outcomes(
        outcomes,
        *group_cols,
        label_by_threshold(
            score_col, {cutoff: cutoff for cutoff in cutoffs}, None
        ).alias("reached")
    )
    exploded_df = bucketed_df.withColumn("threshold", explode_literals(cutoffs))
    return compute_confusion_matrix(
        exploded_df, F.col("reached") >= F.col("threshold"), *group_cols, "threshold"
    )
