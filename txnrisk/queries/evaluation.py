"""Evaluation queries for candidate model predictions."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import evaluation, ranking
from txnrisk.plans.reports import run_model_evaluation
from txnrisk.queries.sql_parts import (
    areas,
    confusion_columns_sql,
    ratio_half_even_sql,
    count_where,
)
from txnrisk.sources.storage import new_shared_path
from txnrisk.sources.warehouse import Warehouse

_PREDICTIONS_CTE = (
    "predictions AS (SELECT *, is_fraud = 1 AS fraud FROM evaluation_input)"
)
_CONFUSION_COUNTS_CTE = f"{_PREDICTIONS_CTE}, counts AS (SELECT model_name, {confusion_columns_sql('probability >= 0.5')} FROM predictions GROUP BY ALL)"
_COUNTS_WITH_AUC = f"counts JOIN ({areas('predictions', 'model_name', 'probability')}) USING (model_name)"
_AUC_COLUMNS = "round_even(roc_auc, 4) AS roc_auc, round_even(pr_auc, 4) AS pr_auc"
_CURVE_POINTS_CTE = """points AS (
    SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, probability AS threshold,
        (sum(is_fraud) OVER falling)::BIGINT AS tp, (sum(1 - is_fraud) OVER falling)::BIGINT AS fp
    FROM evaluation_input WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC)
    UNION SELECT model_name, 0, NULL, 0, 0 FROM evaluation_input)"""


def _rate_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    return ratio_half_even_sql(numerator, f"greatest({denominator}, 1)", decimal_places)


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart tables and return each model's ranking metrics, confusion counts and KS statistic."""
    return run_model_evaluation(
        Warehouse(spark, data_dir).predictions, new_shared_path(spark, "evaluation")
    )


MODEL_METRICS_SQL = f"""
WITH {_CONFUSION_COUNTS_CTE}
SELECT model_name, 0.5::DOUBLE AS threshold, {_AUC_COLUMNS},
    {_rate_sql("tp", "tp + fn", 4)} AS detection_rate, {_rate_sql("tp", "tp + fp", 4)} AS "precision",
    {_rate_sql("fp", "fp + tn", 6)} AS fpr, {_rate_sql("2 * tp", "2 * tp + fp + fn", 4)} AS f1_score,
    tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
    round_even(abs(tn / nullif(fp + tn, 0) - fn / nullif(tp + fn, 0)), 3) AS threshold_ks
FROM {_COUNTS_WITH_AUC}"""


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking metrics, alert counts and fraud amounts for each model."""
    return evaluation.kpi_dashboard(
        evaluation.rank_predictions(Warehouse(spark, data_dir).predictions)
    )


KPI_DASHBOARD_SQL = f"""
WITH {_CONFUSION_COUNTS_CTE}
SELECT model_name, 0.5::DOUBLE AS threshold, {_AUC_COLUMNS},
    {_rate_sql("100 * tp", "tp + fn", 2)} AS detection_rate_pct, {_rate_sql("100 * tp", "tp + fp", 2)} AS precision_pct,
    {_rate_sql("100 * fp", "fp + tn", 4)} AS fpr_pct, {_rate_sql("fp", "tp", 1)} AS fp_per_tp,
    tp, fp, tn, fn, tp + fp AS alerts,
    caught + escaped AS fraud_exposure_usd, caught AS fraud_caught_usd, escaped AS fraud_escaped_usd,
    0.85 * caught AS loss_prevented_usd, {_rate_sql("100 * caught", "caught + escaped", 2)} AS dollar_detection_pct
FROM {_COUNTS_WITH_AUC}"""


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC (within 0.002) and average precision (within 0.005) without sorting predictions."""
    outcomes_df = evaluation.prediction_outcomes(Warehouse(spark, data_dir).predictions)
    approx_auc_df = ranking.approximate_areas(outcomes_df, evaluation.MODEL_COLUMN)
    return approx_auc_df.toDF(
        evaluation.MODEL_COLUMN,
        "row_count",
        "fraud_count",
        "approx_roc_auc",
        "approx_pr_auc",
    )


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, with one row per pair of actual and predicted class."""
    return evaluation.confusion_cells(Warehouse(spark, data_dir).predictions)


CONFUSION_CELLS_SQL = f"""
SELECT model_name, actual, predicted,
    {count_where("is_fraud = actual AND (probability >= 0.5)::INT = predicted")} AS row_count
FROM evaluation_input, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) pairs(actual, predicted) GROUP BY ALL"""


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's ROC curve."""
    return evaluation.roc_points(
        evaluation.rank_predictions(Warehouse(spark, data_dir).predictions)
    )


ROC_POINTS_SQL = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_name, point_no, threshold, tp AS true_positives, fp AS false_positives,
    tp / greatest(max(tp) OVER model, 1) AS tpr, fp / greatest(max(fp) OVER model, 1) AS fpr
FROM points WINDOW model AS (PARTITION BY model_name)"""


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each model's precision-recall curve, with its no-skill baseline."""
    return evaluation.precision_recall_points(
        evaluation.rank_predictions(Warehouse(spark, data_dir).predictions)
    )


PRECISION_RECALL_POINTS_SQL = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_name, point_no, threshold, if(point_no = 0, 1, tp / nullif(tp + fp, 0)) AS "precision",
    tp / greatest(max(tp) OVER model, 1) AS recall, max(tp) OVER model / max(tp + fp) OVER model AS base_rate
FROM points WINDOW model AS (PARTITION BY model_name)"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's detection rate, false positives and fraud amounts at ten probability thresholds."""
    return evaluation.threshold_sensitivity(Warehouse(spark, data_dir).predictions)


THRESHOLD_SENSITIVITY_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT model_name, threshold, {_rate_sql("100 * tp", "tp + fn", 2)} AS detection_rate,
    {_rate_sql("100 * fp", "fp + tn", 4)} AS fpr_pct, {_rate_sql("100 * tp", "tp + fp", 2)} AS precision_pct,
    tp + fp AS alerts, tp, fp, fn, {_rate_sql("fp", "tp", 1)} AS fp_per_tp,
    round(caught + escaped, 2) AS fraud_exposure_usd, round(caught, 2) AS fraud_caught_usd,
    round(escaped, 2) AS fraud_escaped_usd, {_rate_sql("100 * caught", "caught + escaped", 2)} AS dollar_detection_pct
FROM (
    SELECT model_name, threshold, {confusion_columns_sql("probability >= threshold")}
    FROM predictions, unnest([0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8]::DOUBLE[]) cutoffs(threshold)
    GROUP BY ALL)"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of predicted probabilities for each model and fraud label."""
    return evaluation.score_distribution(Warehouse(spark, data_dir).predictions)


SCORE_DISTRIBUTION_SQL = f"""
SELECT model_name, is_fraud, bin_no, bin_low, bin_high,
    {count_where("probability >= bin_low AND (probability < bin_high OR bin_no = 59)")} AS row_count,
    59 * row_count / count(*) AS density
FROM evaluation_input, (SELECT i::INT + 1 AS bin_no, i / 59 AS bin_low, (i + 1) / 59 AS bin_high FROM range(59) bins(i))
GROUP BY model_name, is_fraud, bin_no, bin_low, bin_high"""


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's fraud rate and lift by decile of predicted probability."""
    return evaluation.decile_lift(Warehouse(spark, data_dir).predictions)


DECILE_LIFT_SQL = f"""
WITH models AS (
    SELECT model_name, list(probability ORDER BY probability) AS sorted, count(*) AS n, avg(is_fraud) AS base_rate
    FROM evaluation_input GROUP BY model_name),
cuts AS (
    SELECT model_name, base_rate, list(DISTINCT low + (coalesce(high, low) - low) * rest / 10) AS edges
    FROM (
        SELECT *, sorted[(n - 1) * k // 10 + 1] AS low, sorted[(n - 1) * k // 10 + 2] AS high, (n - 1) * k % 10 AS rest
        FROM models, range(11) steps(k))
    GROUP BY ALL)
SELECT model_name, greatest(len(list_filter(edges, lambda edge: edge < probability)), 1)::INT AS decile,
    count(*) AS row_count, {count_where("is_fraud = 1")} AS fraud_count, avg(is_fraud) AS fraud_rate,
    fraud_rate / nullif(any_value(base_rate), 0) AS lift
FROM evaluation_input JOIN cuts USING (model_name) GROUP BY model_name, decile"""


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial impact of each model's alerts: loss prevented, review cost, net benefit and ROI."""
    return evaluation.business_impact(Warehouse(spark, data_dir).predictions)


BUSINESS_IMPACT_SQL = f"""
WITH {_CONFUSION_COUNTS_CTE}
SELECT model_name, caught + escaped AS fraud_exposure_usd, caught AS fraud_caught_usd, escaped AS fraud_escaped_usd,
    100 * caught / greatest(fraud_exposure_usd, 1) AS caught_pct,
    100 * escaped / greatest(fraud_exposure_usd, 1) AS escaped_pct,
    fp AS false_positives, 0.85 * caught AS loss_prevented_usd, 10 * fp::DOUBLE AS review_cost_usd,
    loss_prevented_usd - review_cost_usd AS net_benefit_usd, net_benefit_usd / greatest(review_cost_usd, 1) AS roi
FROM counts"""
