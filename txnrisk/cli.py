"""CLI entry point: `python -m txnrisk <job> --option value ...`. Each job's parameters define its options."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.command_line import CommandLine
from txnrisk.functions.times import MINUTE
from txnrisk.ml.training import TreeSettings
from txnrisk.ml.tuning import Search
from txnrisk.operators import quality
from txnrisk.operators.evaluation import THRESHOLD
from txnrisk.plans import (
    alerts,
    features,
    model_review,
    modelling,
    preparation,
    reports,
    study,
)
from txnrisk.plans.decisions import run_decisions
from txnrisk.sources import schemas
from txnrisk.sources.csv import read_frame_csv
from txnrisk.sources.sinks import write_table, write_tables
from txnrisk.sources.warehouse import Warehouse, read_parquet
from txnrisk.streaming import chargebacks, decisions, feeds, rules, watermarked
from txnrisk.streaming.runner import Pace

STREAMS = {
    "high-frequency": rules.high_frequency,
    "probe-then-large": rules.probe_then_large,
    "impossible-travel": rules.impossible_travel,
    "spend-spike": rules.spend_spike,
    "new-device-high-value": rules.new_device_high_value,
    "shared-device": rules.shared_device,
    "watermarked-high-frequency": watermarked.high_frequency,
    "watermarked-probe-then-large": watermarked.probe_then_large,
    "feed-enrichment": feeds.feed_enrichment,
}
OPTION_HELP = {
    "as_of": "the moment at which to judge, as YYYY-MM-DD HH:MM:SS",
    "baseline_month": "the model's development month, as YYYY-MM",
    "batch": "Parquet path of the newly arrived rows",
    "batch_id": "the batch's number, in any order; one that has been merged before is skipped",
    "cutoff": "the last day of the training period",
    "data": "folder that holds each input table as <name>.parquet",
    "end": "the last booking date",
    "files": "path or pattern of the raw CSV files",
    "folds": "Parquet path of the version's cross-validation table, to check the stability of its folds",
    "frame": "the modelling frame: CSV with a header if the path ends in .csv, otherwise Parquet",
    "interval": "keep running with this trigger interval, such as '30 seconds', instead of stopping when caught up",
    "lateness_minutes": "how long after a purchase its row may be posted and still be on time",
    "model": "folder of a saved model",
    "month": "the month to report on, as YYYY-MM",
    "old_version": "the model version to compare with",
    "output": "folder for the results",
    "predictions": "Parquet path of the predictions to evaluate",
    "run_date": "the day on which the job is taken to run",
    "score_date": "the date of the bureau's latest batch",
    "settings": "JSON with the trees' settings, such as the best_settings.json that `train` writes",
    "start": "the first booking date",
    "stream": "which stream to run",
    "threshold": "the probability from which a transaction is flagged",
    "trees": "how many trees to boost, if not as many as the settings say",
    "trees_from": "the fewest trees that a trial may have",
    "trees_to": "the most trees that a trial may have",
    "trials": "how many settings to try",
    "version": "the model version",
}
_COMMAND_LINE = CommandLine(
    "txnrisk", "Card-fraud jobs on Apache Spark.", OPTION_HELP, {"stream": STREAMS}
)
job, main = _COMMAND_LINE.job, _COMMAND_LINE.main


@job
def check_warehouse(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Count duplicate keys, referential integrity violations and gaps in feed coverage."""
    warehouse = Warehouse(spark, data)
    tables = {
        "integrity": quality.warehouse_integrity(warehouse),
        "feed_coverage": quality.feed_coverage_by_channel(warehouse),
    }
    return write_tables(spark, tables, output)["integrity"]


@job
def extract_features(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    end: date,
    score_date: date,
) -> DataFrame:
    """Extract features for a date range and write them to the feature store."""
    return features.extract_features(
        Warehouse(spark, data), output, start, end, score_date
    )


@job
def backfill_rule_flags(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Backfill the feature store's rule flags for all transactions."""
    return refresh_rule_flags(spark, data, output, date.min, date.max)


@job
def refresh_rule_flags(
    spark: SparkSession, data: str, output: str, start: date, end: date
) -> DataFrame:
    """Overwrite the feature store's rule flags for a date range."""
    warehouse = Warehouse(spark, data)
    return features.refresh_rule_flags(
        warehouse.transactions, warehouse.devices, output, start, end
    )


@job
def merge_velocity(
    spark: SparkSession, batch: str, batch_id: int, output: str
) -> DataFrame:
    """Merge a batch of transactions into the stored velocity features."""
    return features.merge_velocity(
        spark, output, [read_parquet(spark, batch, schemas.TRANSACTIONS)], batch_id
    )


@job
def merge_risk_scores(
    spark: SparkSession, batch: str, batch_id: int, output: str
) -> DataFrame:
    """Upsert a batch of bureau scores into the current scores table."""
    return features.merge_risk_scores(
        spark, output, [read_parquet(spark, batch, schemas.RISK_SCORES)], batch_id
    )


@job
def run_rules(
    spark: SparkSession, data: str, output: str, as_of: datetime
) -> DataFrame:
    """Evaluate all six velocity rules as of a timestamp and write the alerts."""
    return alerts.run_velocity_rules(Warehouse(spark, data), output, as_of)


@job
def trace_devices(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the mule rings and each account's distance from a blacklisted device."""
    return alerts.run_device_link_analysis(Warehouse(spark, data), output)


@job
def decide(
    spark: SparkSession,
    data: str,
    output: str,
    version: str,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Route a model version's scored transactions, and write the review queue and the daily workload."""
    return run_decisions(Warehouse(spark, data), output, version, start, end)


@job
def monitor(
    spark: SparkSession, data: str, output: str, baseline_month: str
) -> DataFrame:
    """Write monthly health metrics for each model version, and the log of degradation and drift alerts."""
    return reports.run_model_monitoring(Warehouse(spark, data), output, baseline_month)


@job
def monthly_report(
    spark: SparkSession,
    data: str,
    output: str,
    month: str,
    version: str,
    run_date: date,
    baseline_month: str,
) -> DataFrame:
    """Write a model version's monthly performance report."""
    return reports.write_monthly_kpi_report(
        Warehouse(spark, data), output, month, version, run_date, baseline_month
    )


@job
def false_positive_report(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    end: date,
    version: str = "",
) -> DataFrame:
    """Write a breakdown of false positives for one model version or all versions."""
    return reports.write_false_positive_report(
        Warehouse(spark, data), output, start, end, version or None
    )


@job
def validate_model(
    spark: SparkSession,
    data: str,
    output: str,
    version: str,
    month: str,
    baseline_month: str,
    old_version: str,
    cutoff: date,
    folds: str = "",
) -> DataFrame:
    """Validate a deployed model against its KPI targets and write the sign-off tables."""
    warehouse = Warehouse(spark, data)
    folds_df = spark.read.parquet(folds) if folds else None
    return reports.run_model_validation(
        warehouse, output, version, month, baseline_month, old_version, cutoff, folds_df
    )


@job
def export_frame(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    end: date,
    score_date: date,
) -> DataFrame:
    """Export the labelled modelling frame from the warehouse as CSV."""
    return features.export_modelling_frame(
        Warehouse(spark, data), output, start, end, score_date
    )


@job
def load_csv(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load raw CSV extracts into a typed modelling frame and quarantine invalid lines."""
    return preparation.load_csv_lines(preparation.read_lines(spark, files), output)


@job
def check_frame(spark: SparkSession, frame: str, output: str) -> DataFrame:
    """Write a data quality report for a modelling frame."""
    return write_table(
        quality.frame_quality(_read_modelling_frame(spark, frame)),
        f"{output}/data_quality",
    )


@job
def build_features(spark: SparkSession, frame: str, output: str) -> DataFrame:
    """Write a modelling frame's 40 model features and the categorical encodings fitted on it."""
    return write_table(
        preparation.build_feature_matrix(_read_modelling_frame(spark, frame), output),
        f"{output}/feature_matrix",
    )


@job
def train(
    spark: SparkSession,
    frame: str,
    output: str,
    trials: int = Search.trials,
    trees_from: int = Search.n_trees[0],
    trees_to: int = Search.n_trees[1],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Train, save and compare the baseline model and the tuned boosted-tree model."""
    search = Search(trials=trials, n_trees=(trees_from, trees_to))
    return modelling.train_and_compare(
        _read_modelling_frame(spark, frame), output, search, threshold
    )


@job
def run_study(
    spark: SparkSession, frame: str, output: str, settings: str = "", trees: int = 0
) -> DataFrame:
    """Profile a modelling frame, train both models, and write their KPIs, explanations and financial impact."""
    return study.run_study(
        _read_modelling_frame(spark, frame),
        output,
        _load_tree_settings(spark, settings, trees),
    )


@job
def retrain(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    cutoff: date,
    end: date,
    settings: str = "",
    trees: int = 0,
) -> DataFrame:
    """Train on warehouse data up to a cutoff date and run out-of-time validation on each later month."""
    tree_settings = _load_tree_settings(spark, settings, trees)
    return modelling.retrain_out_of_time(
        Warehouse(spark, data), output, start, cutoff, end, tree_settings
    )


@job
def challenge(
    spark: SparkSession,
    data: str,
    output: str,
    settings: str,
    version: str,
    start: date,
    cutoff: date,
    run_date: date,
    end: date,
) -> DataFrame:
    """Train a challenger with saved settings and labels as of the run date, and compare it with the deployed model."""
    return model_review.challenge(
        Warehouse(spark, data), output, settings, version, start, cutoff, run_date, end
    )


@job
def sign_off(
    spark: SparkSession,
    data: str,
    output: str,
    start: date,
    cutoff: date,
    end: date,
    settings: str = "",
    trees: int = 0,
) -> DataFrame:
    """Retrain on data up to a cutoff date and write the validation checklist for the new model."""
    tree_settings = _load_tree_settings(spark, settings, trees)
    return model_review.sign_off(
        Warehouse(spark, data), output, start, cutoff, end, tree_settings
    )


@job
def score(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    version: str,
    start: date,
    end: date,
    score_date: date,
) -> DataFrame:
    """Score the warehouse's settled transactions with a saved model."""
    return modelling.score_warehouse(
        Warehouse(spark, data), model, output, version, start, end, score_date
    )


@job
def explain(
    spark: SparkSession,
    data: str,
    model: str,
    output: str,
    start: date,
    end: date,
    score_date: date = date.max,
) -> DataFrame:
    """Write an explanation of a saved model's prediction for each settled transaction."""
    return modelling.explain_warehouse(
        Warehouse(spark, data), model, output, start, end, score_date
    )


@job
def evaluate(
    spark: SparkSession, predictions: str, output: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Write evaluation metrics and chart data for each model's predictions."""
    return reports.run_model_evaluation(
        read_parquet(spark, predictions, schemas.PREDICTIONS), output, threshold
    )


@job
def run_stream(
    spark: SparkSession, stream: str, data: str, output: str, interval: str = ""
) -> DataFrame:
    """Run a velocity rule or feed enrichment as a streaming query."""
    return STREAMS[stream](Warehouse(spark, data), output, Pace(interval)).result()


@job
def stream_bursts(
    spark: SparkSession,
    data: str,
    output: str,
    lateness_minutes: int,
    interval: str = "",
) -> DataFrame:
    """Detect purchase bursts with bounded state, and backfill bursts completed by late-arriving rows."""
    warehouse = Warehouse(spark, data)
    allowed_lateness = lateness_minutes * MINUTE
    return watermarked.high_frequency_with_backfill(
        warehouse, output, Pace(interval), lateness=allowed_lateness
    ).result()


@job
def stream_losses(
    spark: SparkSession, data: str, output: str, version: str, interval: str = ""
) -> DataFrame:
    """Update monthly fraud and chargeback totals as dispute outcomes arrive."""
    return chargebacks.chargeback_losses(
        Warehouse(spark, data), output, version, Pace(interval)
    ).result()


@job
def stream_decisions(
    spark: SparkSession, data: str, model: str, output: str, interval: str = ""
) -> DataFrame:
    """Score a stream of modelling-frame rows with a saved model and write the decisions."""
    return decisions.model_decisions(
        Warehouse(spark, data), model, output, Pace(interval)
    ).result()


@job
def stream_actions(
    spark: SparkSession, data: str, model: str, output: str, interval: str = ""
) -> DataFrame:
    """Assign actions to a stream of raw transactions by applying rules first, then a saved model."""
    return decisions.rules_then_model(
        Warehouse(spark, data), model, output, Pace(interval)
    ).result()


def _read_modelling_frame(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".csv"):
        return read_frame_csv(spark, path)
    return read_parquet(spark, path, schemas.MODELLING_FRAME)


def _load_tree_settings(spark: SparkSession, path: str, trees: int) -> TreeSettings:
    settings = TreeSettings.read(spark, path) if path else TreeSettings()
    return replace(settings, n_trees=trees or settings.n_trees)
