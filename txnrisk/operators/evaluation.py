"""Model evaluation on predictions with `model_name`, `probability`, `is_fraud` and optional `amount` columns.

Metrics are computed per model over all its rows. Rates over an empty class are 0, and rounding is half-even.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import bin_number, explode_literals, flag, nan_to_null
from txnrisk.functions.ratios import at_least_one, percent, ratio
from txnrisk.operators import ranking
from txnrisk.operators.confusion import (
    RECOVERY_RATE,
    REVIEW_COST_USD,
    with_outcome_measures,
    compute_confusion_matrix,
    compute_confusion_at_thresholds,
    aggregate_outcomes,
)
from txnrisk.operators.ordering import quantile, with_running_totals
from txnrisk.operators.skew import broadcast_if_small

MODEL_COLUMN = "model_name"
THRESHOLD = 0.5
SENSITIVITY_THRESHOLDS = (0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8)
DISTRIBUTION_BINS = 59


def prediction_outcomes(predictions: DataFrame) -> DataFrame:
    amount = F.col("amount") if "amount" in predictions.columns else F.lit(None)
    return with_outcome_measures(
        predictions, F.col("is_fraud") == 1, nan_to_null(amount)
    )


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Rank each model's probabilities once, for reuse by the ROC and PR curves, `model_metrics` and `kpi_dashboard`."""
    return ranking.ranked_scores(
        prediction_outcomes(predictions), "probability", MODEL_COLUMN
    )


def roc_points(ranked_df: DataFrame) -> DataFrame:
    return ranking.roc_points(ranked_df, "probability", MODEL_COLUMN)


def precision_recall_points(ranked_df: DataFrame) -> DataFrame:
    return ranking.precision_recall_points(ranked_df, "probability", MODEL_COLUMN)


def compute_performance(
    ranked_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix at `threshold`, with its unrounded ROC AUC and PR AUC."""
    auc_df = ranking.areas(ranked_df, MODEL_COLUMN).select(
        MODEL_COLUMN, "roc_auc", "pr_auc"
    )
    return (
        _compute_model_confusion(ranked_df, threshold)
        .join(auc_df, MODEL_COLUMN)
        .withColumn("threshold", F.lit(float(threshold)))
    )


def model_metrics(ranked_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute each model's AUCs, plus its rates (as fractions), confusion counts and KS separation at `threshold`."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    positives = F.col("frauds").cast("double")
    negatives = F.col("legitimate").cast("double")
    return compute_performance(ranked_df, threshold).select(
        MODEL_COLUMN,
        "threshold",
        *_rounded_auc_columns(),
        F.bround(ratio(tp, at_least_one(positives)), 4).alias("detection_rate"),
        F.bround(ratio(tp, at_least_one("alerts")), 4).alias("precision"),
        F.bround(ratio(fp, at_least_one(negatives)), 6).alias("fpr"),
        F.bround(ratio(2 * tp, at_least_one(2 * tp + fp + fn)), 4).alias("f1_score"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.col("tn").alias("true_negatives"),
        fn.alias("false_negatives"),
        F.bround(
            ratio(F.abs(tp * negatives - fp * positives), positives * negatives), 3
        ).alias("threshold_ks"),
    )


def kpi_dashboard(ranked_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Summarize each model's AUCs, rates, alert counts and fraud amounts."""
    return compute_performance(ranked_df, threshold).select(
        MODEL_COLUMN,
        "threshold",
        *_rounded_auc_columns(),
        _rate_pct("tp", "frauds", 2).alias("detection_rate_pct"),
        _rate_pct("tp", "alerts", 2).alias("precision_pct"),
        _rate_pct("fp", "legitimate", 4).alias("fpr_pct"),
        _fp_per_tp(),
        "tp",
        "fp",
        "tn",
        "fn",
        "alerts",
        F.col("exposure").alias("fraud_exposure_usd"),
        F.col("caught").alias("fraud_caught_usd"),
        F.col("escaped").alias("fraud_escaped_usd"),
        (F.col("caught") * RECOVERY_RATE).alias("loss_prevented_usd"),
        _rate_pct("caught", "exposure", 2).alias("dollar_detection_pct"),
    )


def confusion_cells(predictions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return each model's confusion matrix in long format, one row per cell, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("row_count"),
        )
        for cell, actual, predicted in (
            ("tn", 0, 0),
            ("fp", 0, 1),
            ("fn", 1, 0),
            ("tp", 1, 1),
        )
    ]
    return _compute_model_confusion(prediction_outcomes(predictions), threshold).select(
        MODEL_COLUMN, F.inline(F.array(cells))
    )


def threshold_sensitivity(
    predictions: DataFrame, thresholds: Sequence[float] = SENSITIVITY_THRESHOLDS
) -> DataFrame:
    """Compute the detection rate, false positives and fraud amounts at each probability threshold."""
    return compute_confusion_at_thresholds(
        prediction_outcomes(predictions), "probability", thresholds, MODEL_COLUMN
    ).select(
        MODEL_COLUMN,
        "threshold",
        _rate_pct("tp", "frauds", 2).alias("detection_rate"),
        _rate_pct("fp", "legitimate", 4).alias("fpr_pct"),
        _rate_pct("tp", "alerts", 2).alias("precision_pct"),
        "alerts",
        "tp",
        "fp",
        "fn",
        _fp_per_tp(),
        F.bround("exposure", 2).alias("fraud_exposure_usd"),
        F.bround("caught", 2).alias("fraud_caught_usd"),
        F.bround("escaped", 2).alias("fraud_escaped_usd"),
        _rate_pct("caught", "exposure", 2).alias("dollar_detection_pct"),
    )


def score_distribution(
    predictions: DataFrame, num_bins: int = DISTRIBUTION_BINS
) -> DataFrame:
    """Compute a density histogram per model and label, over equal-width bins from 0 to 1, including empty bins."""

    def get_lower_edge(bin_no: Column) -> Column:
        return (bin_no - 1) / num_bins

    bin_expr = bin_number(
        F.col("probability"),
        F.lit(0.0),
        F.lit(1 / num_bins),
        F.lit(num_bins),
        get_lower_edge,
    )
    counts_df = predictions.groupBy(
        MODEL_COLUMN, "is_fraud", bin_expr.alias("bin_no")
    ).count()
    histograms_df = counts_df.groupBy(MODEL_COLUMN, "is_fraud").agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias("counts"),
        F.sum("count").alias("rows"),
    )
    bin_no = F.col("bin_no")
    row_count = F.coalesce(F.col("counts")[bin_no], F.lit(0))
    return histograms_df.withColumn(
        "bin_no", explode_literals(range(1, num_bins + 1))
    ).select(
        MODEL_COLUMN,
        "is_fraud",
        bin_no,
        get_lower_edge(bin_no).alias("bin_low"),
        get_lower_edge(bin_no + 1).alias("bin_high"),
        row_count.alias("row_count"),
        ratio(row_count * num_bins, "rows").alias("density"),
    )


def decile_lift(predictions: DataFrame) -> DataFrame:
    """Compute the fraud rate and lift per decile. Decile 1 is the lowest, and tied probabilities share a decile."""
    aggregated_df = aggregate_outcomes(
        prediction_outcomes(predictions), MODEL_COLUMN, "probability"
    )
    ranked_df = with_running_totals(
        aggregated_df, [MODEL_COLUMN], ["probability"], ["rows"]
    )
    deciles = F.array([quantile(i, 10, "probability") for i in range(11)])
    edges_df = ranked_df.groupBy(MODEL_COLUMN).agg(
        F.array_distinct(deciles).alias("edges")
    )

    num_edges_below = sum(
        flag(F.get("edges", i) < F.col("probability")) for i in range(10)
    )
    joined_df = prediction_outcomes(predictions).join(
        broadcast_if_small(edges_df), MODEL_COLUMN
    )
    model_window = Window.partitionBy(MODEL_COLUMN)
    base_rate = ratio(
        F.sum("frauds").over(model_window), F.sum("rows").over(model_window)
    )
    return aggregate_outcomes(
        joined_df, MODEL_COLUMN, at_least_one(num_edges_below).alias("decile")
    ).select(
        MODEL_COLUMN,
        "decile",
        F.col("rows").alias("row_count"),
        F.col("frauds").alias("fraud_count"),
        ratio("frauds", "rows").alias("fraud_rate"),
        ratio(ratio("frauds", "rows"), base_rate).alias("lift"),
    )


def business_impact(
    predictions: DataFrame,
    threshold: float = THRESHOLD,
    recovery_rate: float = RECOVERY_RATE,
    review_cost: float = REVIEW_COST_USD,
) -> DataFrame:
    """Estimate the financial impact of each model's alerts."""
    confusion_df = _compute_model_confusion(prediction_outcomes(predictions), threshold)
    return confusion_df.select(
        MODEL_COLUMN, *financial_impact(recovery_rate, review_cost)
    )


def financial_impact(
    recovery_rate: float = RECOVERY_RATE, review_cost: float = REVIEW_COST_USD
) -> list[Column]:
    """Build cost-benefit columns for a confusion matrix: recovered fraud minus the cost of reviewing false positives."""
    exposure, caught, escaped = (
        F.col(name).cast("double") for name in ("exposure", "caught", "escaped")
    )
    loss_prevented = caught * recovery_rate
    total_review_cost = F.col("fp") * float(review_cost)
    return [
        exposure.alias("fraud_exposure_usd"),
        caught.alias("fraud_caught_usd"),
        escaped.alias("fraud_escaped_usd"),
        percent(caught, at_least_one(exposure)).alias("caught_pct"),
        percent(escaped, at_least_one(exposure)).alias("escaped_pct"),
        F.col("fp").alias("false_positives"),
        loss_prevented.alias("loss_prevented_usd"),
        total_review_cost.alias("review_cost_usd"),
        (loss_prevented - total_review_cost).alias("net_benefit_usd"),
        ratio(
            loss_prevented - total_review_cost, at_least_one(total_review_cost)
        ).alias("roi"),
    ]


def _compute_model_confusion(outcomes: DataFrame, threshold: float) -> DataFrame:
    return compute_confusion_matrix(
        outcomes, F.col("probability") >= threshold, MODEL_COLUMN
    )


def _rounded_auc_columns() -> list[Column]:
    return [F.bround(name, 4).alias(name) for name in ("roc_auc", "pr_auc")]


def _rate_pct(numerator: str, denominator: str, scale: int) -> Column:
    return F.bround(percent(numerator, at_least_one(denominator)), scale)


def _fp_per_tp() -> Column:
    return F.bround(ratio("fp", at_least_one("tp")), 1).alias("fp_per_tp")
