"""Reporting jobs. Each joins the large tables once and derives its report tables from a small aggregate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.signals import booked_between
from txnrisk.functions.times import month_bounds, truncate_to_month
from txnrisk.operators import (
    evaluation,
    false_positives,
    governance,
    monitoring,
    stability,
)
from txnrisk.operators.confusion import compute_confusion_matrix, aggregate_outcomes
from txnrisk.operators.outcomes import (
    REVIEW_THRESHOLD,
    is_alerted,
    build_scored_outcomes,
    with_account_attributes,
)
from txnrisk.operators.skew import find_hot_keys
from txnrisk.sources.sinks import write_tables
from txnrisk.sources.skipping import build_range_filter
from txnrisk.sources.storage import checkpoint
from txnrisk.sources.warehouse import Warehouse


def write_monthly_kpi_report(
    warehouse: Warehouse,
    output: str,
    month: str,
    version: str,
    run_date: date,
    baseline_month: str,
) -> DataFrame:
    """Write a model version's monthly summary, confusion by band, twelve-month trend and PSI; return the summary.

    Labels can arrive months late, so the report is meant to be rerun. A rerun overwrites only this month and version.
    """
    month_filter = booked_between(*month_bounds(month))
    trend_filter = monitoring.in_trailing_year(run_date)
    report_txns = warehouse.transactions.filter(
        month_filter | trend_filter | booked_between(*month_bounds(baseline_month))
    )
    outcomes = build_scored_outcomes(
        report_txns,
        warehouse.model_scores.filter(build_range_filter(report_txns)),
        warehouse.labels,
    )
    summary = checkpoint(
        aggregate_outcomes(outcomes, "transaction_date", "model_version", "model_score")
    )
    version_summary = summary.filter(F.col("model_version") == version)
    tables = {
        "summary": monitoring.compute_kpi_summary(
            version_summary.filter(month_filter), month, version
        ),
        "confusion_by_band": monitoring.compute_confusion_by_band(
            version_summary.filter(month_filter)
        ),
        "monthly_trend": monitoring.compute_monthly_trend(summary.filter(trend_filter)),
        "psi_by_decile": stability.psi_by_decile(
            version_summary, month, baseline_month
        ),
    }
    return write_tables(
        warehouse.spark, tables, output, for_month=month, for_version=version
    )["summary"]


def run_model_monitoring(
    warehouse: Warehouse, output: str, baseline_month: str
) -> DataFrame:
    """Write monthly rates and drift for every model version, plus the resulting alert log; return the log.

    Late-arriving labels can change any month, so each run overwrites both tables, which also removes stale alerts.
    """
    outcomes = build_scored_outcomes(
        warehouse.transactions, warehouse.model_scores, warehouse.labels
    )
    month = truncate_to_month("transaction_date").alias("transaction_date")
    summary = checkpoint(
        aggregate_outcomes(outcomes, month, "model_version", "model_score")
    )
    drift = stability.psi_history(summary, baseline_month, "model_version").drop(
        "txn_count"
    )
    post_baseline_drift = drift.filter(F.col("month") > month_bounds(baseline_month)[0])
    health = checkpoint(
        monitoring.compute_monthly_changes(summary).join(
            post_baseline_drift, ["model_version", "month"], "left"
        )
    )
    tables = {"monthly_health": health, "alert_log": monitoring.build_alert_log(health)}
    return write_tables(warehouse.spark, tables, output)["alert_log"]


def write_false_positive_report(
    warehouse: Warehouse,
    output: str,
    start: date,
    end: date,
    version: str | None = None,
) -> DataFrame:
    """Write the four false-positive tables, and return the review cost for each of their groups.

    If `version` is None, a transaction is counted once per model version that scored it.
    """
    period_txns = warehouse.transactions.filter(booked_between(start, end))
    scores = warehouse.model_scores.filter(build_range_filter(period_txns))
    outcomes = build_scored_outcomes(period_txns, scores, warehouse.labels, version)
    enriched_outcomes = with_account_attributes(
        outcomes, warehouse.accounts, find_hot_keys(period_txns, "account_id")
    )
    group_cols = [
        "merchant_category_code",
        "is_known",
        false_positives.account_age_bucket_start(),
        "customer_segment",
        "model_score",
    ]
    summary = checkpoint(aggregate_outcomes(enriched_outcomes, *group_cols))
    tables = {
        "fp_by_merchant_category": false_positives.summarize_by_merchant_category(
            summary
        ),
        "fp_by_age_and_segment": false_positives.summarize_by_age_and_segment(summary),
        "fp_score_buckets": false_positives.summarize_by_score_bucket(summary),
        "score_threshold_sweep": false_positives.sweep_thresholds(summary),
    }
    write_tables(
        warehouse.spark,
        tables,
        output,
        from_date=start,
        to_date=end,
        for_version=version or "all",
    )
    return false_positives.summarize_review_costs(summary)


def run_model_validation(
    warehouse: Warehouse,
    output: str,
    version: str,
    month: str,
    baseline_month: str,
    old_version: str,
    cutoff: date,
    cv_results: DataFrame | None = None,
) -> DataFrame:
    """Write the validation tables for model version sign-off, and return each KPI with its pass/fail status.

    If `cv_results` is provided, stability across cross-validation folds is included as an additional KPI.
    """
    transactions = warehouse.transactions
    scores = warehouse.model_scores
    labels = warehouse.labels
    enriched_outcomes = with_account_attributes(
        build_scored_outcomes(transactions, scores, labels),
        warehouse.accounts,
        find_hot_keys(transactions, "account_id"),
    )
    group_cols = [
        "transaction_date",
        "model_version",
        "model_score",
        "is_known",
        "customer_segment",
        "is_new_account",
    ]
    summary = checkpoint(
        aggregate_outcomes(
            governance.with_new_account_mark(enriched_outcomes), *group_cols
        )
    )
    version_summary = summary.filter(F.col("model_version") == version)

    drift = stability.psi_history(version_summary, baseline_month)
    psi = drift.filter(F.col("month") == month_bounds(month)[0]).agg(F.max("psi"))

    def evaluate_kpi_gates() -> DataFrame:
        production_gates = governance.kpi_gates(
            governance.validation_kpis(version_summary, psi.first()[0])
        )
        if cv_results is None:
            return production_gates
        cv_stddev = cv_results.agg(F.stddev_pop("average_precision").alias("cv_stddev"))
        return production_gates.union(
            governance.kpi_gates(cv_stddev, governance.FOLD_STABILITY_TARGET)
        )

    tables = {
        "kpi_gates": evaluate_kpi_gates,
        "tier_performance": governance.tier_performance(version_summary),
        "segment_fairness": governance.segment_fairness(version_summary),
        "financial_impact": compute_confusion_matrix(
            version_summary, is_alerted(REVIEW_THRESHOLD)
        ).select(evaluation.financial_impact()),
        "psi_history": drift,
        "compare_versions": governance.compare_versions(
            build_scored_outcomes(transactions, scores, labels, version),
            scores,
            old_version,
            version,
        ),
        "out_of_time_metrics": lambda: governance.ranking_by_version(
            summary.filter(governance.booked_after(cutoff))
        ),
    }
    return write_tables(
        warehouse.spark, tables, output, for_month=month, for_version=version
    )["kpi_gates"]


def run_model_evaluation(
    predictions: DataFrame, output: str, threshold: float = evaluation.THRESHOLD
) -> DataFrame:
    """Write each model's metrics and the source table for each evaluation chart, and return the metrics."""
    ranked = evaluation.rank_predictions(predictions)
    tables = {
        "metrics": evaluation.model_metrics(ranked, threshold),
        "roc_points": evaluation.roc_points(ranked),
        "precision_recall_points": evaluation.precision_recall_points(ranked),
        "score_distribution": evaluation.score_distribution(predictions),
        "threshold_sensitivity": evaluation.threshold_sensitivity(predictions),
        "confusion_cells": evaluation.confusion_cells(predictions, threshold),
    }
    return write_tables(predictions.sparkSession, tables, output)["metrics"]
