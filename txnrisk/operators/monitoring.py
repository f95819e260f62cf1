"""Monthly performance metrics for the deployed models. Rates with a zero denominator are null."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    explode_literals,
    first_match,
    flag,
    label_by_threshold,
)
from txnrisk.functions.money import to_cents
from txnrisk.functions.ratios import percent, ratio
from txnrisk.functions.times import truncate_to_month
from txnrisk.operators.confusion import (
    compute_confusion_matrix,
    aggregate_outcomes,
    total,
)
from txnrisk.operators.ordering import ntile_from_position, with_position
from txnrisk.operators.outcomes import ALERT_THRESHOLD, is_alerted

# Minimum score for each reporting band.
SCORE_BANDS = {
    "Band 1: 900-1000 (Highest Risk)": 900,
    "Band 2: 700-899": 700,
    "Band 3: 500-699": 500,
    "Band 4: 300-499": 300,
    "Band 5: 0-299 (Lowest Risk)": 0,
}


def in_trailing_year(run_date: date) -> Column:
    """Return a filter for the 12-month trend window. Its first and last calendar months are usually partial."""
    return F.col("transaction_date").between(
        F.add_months(F.lit(run_date), -12), run_date
    )


def score_band() -> Column:
    return label_by_threshold("model_score", SCORE_BANDS, None).alias("score_band")


def rank_scored_transactions(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return transaction-level outcomes with score band, alert flag and decile. Decile 1 has the highest scores."""
    leading_columns = [
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "model_score",
        "model_version",
    ]
    details = outcomes.select(
        *leading_columns, "frauds", "fraud_type", "chargeback_amount"
    )
    ranked = with_position(details, [], [F.desc("model_score"), "transaction_id"])
    return ranked.withColumn("amount", F.col("amount").cast("double")).select(
        *leading_columns,
        ntile_from_position(F.col("position"), F.col("group_size"), 10).alias(
            "score_decile"
        ),
        score_band(),
        flag(is_alerted(threshold)).alias("model_flagged"),
        F.col("frauds").alias("is_actual_fraud"),
        "fraud_type",
        F.col("chargeback_amount").cast("double"),
    )


def compute_confusion_by_band(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrix metrics and fraud amounts per score band."""
    bands = compute_confusion_matrix(outcomes, is_alerted(threshold), score_band())
    return bands.orderBy("score_band").select(
        "score_band",
        F.col("rows").alias("total_transactions"),
        F.col("frauds").alias("actual_fraud_count"),
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.col("tn").alias("true_negatives"),
        F.col("fn").alias("false_negatives"),
        F.round(percent("tp", "frauds"), 2).alias("detection_rate_pct"),
        F.round(percent("tp", "alerts"), 2).alias("precision_pct"),
        F.round(percent("fp", "legitimate"), 4).alias("false_positive_rate_pct"),
        F.round(ratio("fp", "tp"), 1).alias("fp_to_tp_ratio"),
        *_fraud_amount_columns(),
        F.round(percent(to_cents("caught"), to_cents("exposure")), 2).alias(
            "dollar_detection_rate_pct"
        ),
    )


def compute_kpi_summary(
    outcomes: DataFrame, month: str, version: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute a single-row KPI summary from the outcomes of one month and model version."""
    return compute_confusion_matrix(outcomes, is_alerted(threshold)).select(
        F.lit(month).alias("report_month"),
        F.lit(version).alias("model_version"),
        F.col("rows").alias("total_transactions"),
        F.col("frauds").alias("total_confirmed_fraud"),
        F.round(percent("frauds", "rows"), 4).alias("fraud_rate_pct"),
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.col("fn").alias("false_negatives"),
        F.round(percent("tp", "frauds"), 2).alias("overall_detection_rate_pct"),
        F.round(percent("fp", "alerts"), 2).alias("false_positive_ratio_pct"),
        *_fraud_amount_columns(),
        F.col("alerts").alias("total_alerts_generated"),
        F.round(percent("alerts", "rows"), 3).alias("alert_rate_pct"),
    )


def compute_monthly_trend(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute detection rate, false-positive rate and fraud amounts per booking month and model version."""
    monthly = _confusion_by_month_and_version(outcomes, threshold)
    return monthly.orderBy("month", "model_version").select(
        "month",
        "model_version",
        F.col("rows").alias("total_txns"),
        F.col("frauds").alias("fraud_count"),
        F.round(percent("frauds", "rows"), 4).alias("fraud_rate_pct"),
        F.round(percent("tp", "frauds"), 2).alias("detection_rate_pct"),
        F.round(percent("fp", "legitimate"), 4).alias("false_positive_rate_pct"),
        F.col("caught").cast("double").alias("fraud_dollars_detected"),
        F.col("escaped").cast("double").alias("fraud_dollars_escaped"),
    )


def detect_degradation(
    outcomes: DataFrame, threshold: int = ALERT_THRESHOLD, **limits: float
) -> DataFrame:
    """Return the `compute_monthly_changes` rows flagged for a detection rate drop or false-positive rate rise."""
    return compute_monthly_changes(outcomes, threshold, **limits).filter(
        F.greatest("detection_drop", "fpr_rise") == 1
    )


def compute_monthly_changes(
    outcomes: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    max_detection_drop: float = 3,
    max_fpr_rise: float = 0.5,
) -> DataFrame:
    """Compare each version's rates with the previous calendar month and flag degradation beyond the limits.

    Both limits are in percentage points.
    """
    counts = F.struct("month", "tp", "frauds", "fp", "legitimate")
    previous = F.lag(counts).over(Window.partitionBy("model_version").orderBy("month"))
    monthly = _confusion_by_month_and_version(outcomes, threshold).withColumn(
        "before", F.when(F.add_months(previous["month"], 1) == F.col("month"), previous)
    )
    detection_drop = _percentage_point_diff(
        "before.tp", "before.frauds", "tp", "frauds"
    )
    fpr_rise = _percentage_point_diff(
        "fp", "legitimate", "before.fp", "before.legitimate"
    )
    return monthly.select(
        "model_version",
        "month",
        percent("tp", "frauds").alias("detection_rate_pct"),
        percent("before.tp", "before.frauds").alias("previous_detection_rate_pct"),
        percent("fp", "legitimate").alias("fpr_pct"),
        percent("before.fp", "before.legitimate").alias("previous_fpr_pct"),
        flag(detection_drop > max_detection_drop).alias("detection_drop"),
        flag(fpr_rise > max_fpr_rise).alias("fpr_rise"),
    )


def build_alert_log(health_metrics: DataFrame) -> DataFrame:
    """Return one row per alert, given `compute_monthly_changes` output with each month's `psi` and PSI `status`."""
    alert_rules = {
        "detection_drop": (
            F.col("detection_drop") == 1,
            "detection_rate_pct",
            F.col("previous_detection_rate_pct"),
        ),
        "fpr_rise": (F.col("fpr_rise") == 1, "fpr_pct", F.col("previous_fpr_pct")),
        "psi_monitor": (F.col("status") == "Monitor", "psi", F.lit(None)),
        "psi_retrain": (F.col("status") == "Retrain", "psi", F.lit(None)),
    }

    def build_alert(name: str, metric: str, previous: Column) -> Column:
        values = F.col(metric).alias("metric_value"), previous.alias("previous_value")
        return F.struct(F.lit(name).alias("alert"), *values)

    alerts = [
        F.when(condition, build_alert(name, *values))
        for name, (condition, *values) in alert_rules.items()
    ]
    return health_metrics.select(
        "model_version", "month", F.inline(F.array_compact(F.array(alerts)))
    )


def compute_kpis_by_label_maturity(
    outcomes: DataFrame,
    maturity_days: Sequence[int] = (30, 60, 90),
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute monthly KPIs using only the labels received within each `maturity_days` cutoff.

    Requires transaction-level outcomes.
    """
    label_delay = F.datediff("label_date", "transaction_date")
    monthly = aggregate_outcomes(
        outcomes,
        truncate_to_month("transaction_date").alias("month"),
        is_alerted(threshold).alias("alerted"),
        first_match(
            (label_delay <= days, days) for days in sorted(maturity_days)
        ).alias("known_after"),
    )
    is_label_known = F.col("known_after") <= F.col("wait_days")
    counts = (
        monthly.withColumn("wait_days", explode_literals(maturity_days))
        .groupBy("month", "wait_days")
        .agg(
            F.sum("rows").alias("txn_count"),
            total("rows", F.col("alerted")).alias("alerts"),
            F.sum("frauds").alias("final_frauds"),
            total("frauds", is_label_known).alias("known_frauds"),
            total("frauds", is_label_known & F.col("alerted")).alias("true_positives"),
        )
    )
    return counts.select(
        "*",
        F.round(percent("true_positives", "known_frauds"), 2).alias(
            "detection_rate_pct"
        ),
        F.round(percent("true_positives", "alerts"), 2).alias("precision_pct"),
        F.round(percent("known_frauds", "final_frauds"), 2).alias("label_maturity_pct"),
    )


def _confusion_by_month_and_version(outcomes: DataFrame, threshold: int) -> DataFrame:
    return compute_confusion_matrix(
        outcomes,
        is_alerted(threshold),
        truncate_to_month("transaction_date").alias("month"),
        "model_version",
    )


def _fraud_amount_columns() -> list[Column]:
    return [
        F.col("exposure").cast("double").alias("total_fraud_exposure_usd"),
        F.col("caught").cast("double").alias("fraud_detected_usd"),
        F.col("escaped").cast("double").alias("fraud_escaped_usd"),
    ]


def _percentage_point_diff(
    numerator: str, denominator: str, other_numerator: str, other_denominator: str
) -> Column:
    """Subtract the second rate from the first, in percentage points.

    A common denominator keeps rounding error from pushing a change that equals a limit over it.
    """
    a, b, c, d = (
        F.col(name).cast("double")
        for name in (numerator, denominator, other_numerator, other_denominator)
    )
    return percent(a * d - c * b, b * d)
