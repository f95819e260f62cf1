"""End-to-end model study: validate and profile the data, then train, evaluate and explain the models."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.ml import explain
from txnrisk.ml.encoder import FeatureEncoder
from txnrisk.ml.model import BOOSTED_TREES
from txnrisk.ml.training import (
    TrainingSet,
    TreeSettings,
    logistic_coefficients,
    train_boosted_trees,
    train_logistic,
)
from txnrisk.ml.tuning import cross_validate
from txnrisk.operators import evaluation, profiling
from txnrisk.operators.evaluation import MODEL_COLUMN
from txnrisk.operators.model_features import FEATURE_NAMES
from txnrisk.operators.quality import frame_quality
from txnrisk.operators.splitting import split_train_test
from txnrisk.plans.modelling import model_path, predict_with_models, save_model
from txnrisk.session import run_concurrently
from txnrisk.sources.sinks import write_tables
from txnrisk.sources.storage import checkpoint

STUDY_THRESHOLDS = (*evaluation.SENSITIVITY_THRESHOLDS, 0.35)


def profile_frame(frame: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the data quality report and all profiling tables for a modelling frame."""
    table_builders = {
        "data_quality": frame_quality,
        "amount_stats_by_label": profiling.stats_by_label,
        "box_stats_by_label": profiling.box_stats_by_label,
        "histograms_by_label": profiling.histograms_by_label,
        "fraud_rate_by_hour": profiling.fraud_rate_by_hour,
        "fraud_rate_by_channel": profiling.fraud_rate_by_channel,
        "signal_means_by_label": profiling.signal_means_by_label,
        "label_correlations": profiling.label_correlations,
        "flag_fraud_rates": profiling.flag_fraud_rates,
        "feature_summary": summarise_features,
    }
    return write_tables(
        frame.sparkSession,
        {name: partial(builder, frame) for name, builder in table_builders.items()},
        output_dir,
    )


def summarise_features(frame: DataFrame) -> DataFrame:
    """Return summary statistics for the 40 encoded features, fitting the encoder on the full frame."""
    return profiling.feature_summary(
        checkpoint(FeatureEncoder().fit(frame).matrix(frame)), FEATURE_NAMES
    )


def run_study(
    frame: DataFrame, output_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Write the study tables and both models, and return each model's test-set KPIs and financial impact."""
    spark = frame.sparkSession
    profile_frame(frame, output_dir)

    train_df, test_df = split_train_test(frame)
    training_set = TrainingSet.of(train_df)
    baseline_model, tree_model, cv_results_df = run_concurrently(
        spark,
        [
            lambda: save_model(train_logistic(training_set), output_dir),
            lambda: save_model(train_boosted_trees(training_set, settings), output_dir),
            lambda: cross_validate(training_set, settings),
        ],
    )

    predictions_df = checkpoint(
        predict_with_models([baseline_model, tree_model], test_df)
    )
    tree_predictions_df = predictions_df.filter(F.col(MODEL_COLUMN) == BOOSTED_TREES)
    ranked_df, explanations_df = run_concurrently(
        spark,
        [
            lambda: evaluation.rank_predictions(predictions_df),
            lambda: checkpoint(
                explain.explain(model_path(output_dir, BOOSTED_TREES), test_df)
            ),
        ],
    )
    result_tables = {
        "summary": _build_study_summary(ranked_df, cv_results_df.first().cv_mean),
        "cross_validation": cv_results_df,
        "top_coefficients": logistic_coefficients(baseline_model).filter(
            F.col("in_top_15") == 1
        ),
        "kpi_dashboard": evaluation.kpi_dashboard(ranked_df),
        "roc_points": evaluation.roc_points(ranked_df),
        "precision_recall_points": evaluation.precision_recall_points(ranked_df),
        "threshold_sensitivity": evaluation.threshold_sensitivity(
            tree_predictions_df, STUDY_THRESHOLDS
        ),
        "score_distribution": evaluation.score_distribution(tree_predictions_df),
        "decile_lift": partial(evaluation.decile_lift, tree_predictions_df),
        "feature_importance": explain.feature_importance(explanations_df),
        "top_fraud_reasons": explain.top_fraud_reasons(explanations_df),
    }
    return write_tables(spark, result_tables, output_dir)["summary"]


def _build_study_summary(ranked_df: DataFrame, cv_pr_auc: float) -> DataFrame:
    return (
        evaluation.compute_performance(ranked_df)
        .select("*", *evaluation.financial_impact())
        .select(
            F.col(MODEL_COLUMN).alias("model"),
            F.col("rows").alias("test_rows"),
            F.col("frauds").alias("test_frauds"),
            "fraud_exposure_usd",
            "roc_auc",
            "pr_auc",
            F.when(F.col(MODEL_COLUMN) == BOOSTED_TREES, cv_pr_auc).alias("cv_pr_auc"),
            "alerts",
            F.col("tp").alias("true_positives"),
            "false_positives",
            "fraud_caught_usd",
            "fraud_escaped_usd",
            "loss_prevented_usd",
            "review_cost_usd",
            "net_benefit_usd",
        )
    )
