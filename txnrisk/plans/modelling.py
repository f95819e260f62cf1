"""Jobs that train, compare and apply models. Models are saved under `<output>/models/<kind>`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.frames import union_by_name
from txnrisk.functions.times import DAY, truncate_to_month
from txnrisk.ml import explain
from txnrisk.ml.model import FraudModel
from txnrisk.ml.training import (
    TrainingSet,
    TreeSettings,
    train_boosted_trees,
    train_logistic,
)
from txnrisk.ml.tuning import Search, tune_boosted_trees
from txnrisk.operators import evaluation, ranking, warehouse_features
from txnrisk.operators.evaluation import MODEL_COLUMN, THRESHOLD
from txnrisk.operators.model_features import INPUT_COLUMNS
from txnrisk.operators.splitting import split_train_test
from txnrisk.session import run_concurrently
from txnrisk.sources.csv import write_csv
from txnrisk.sources.schemas import MODEL_SCORES
from txnrisk.sources.sinks import append_new, write_json, write_table, write_tables
from txnrisk.sources.storage import checkpoint, checkpoint_as_table
from txnrisk.sources.warehouse import Warehouse

# Checkpointing materializes every column, so retraining first selects only those it needs.
RETRAINING_COLUMNS = (*INPUT_COLUMNS, "transaction_date", "is_fraud")


def model_path(output: str, kind: str) -> str:
    return f"{output}/models/{kind}"


def save_model(model: FraudModel, output: str) -> FraudModel:
    model.save(model_path(output, model.kind))
    return model


def predict_with_models(models: Sequence[FraudModel], test_df: DataFrame) -> DataFrame:
    """Score the same rows with each model and union the predictions in the schema the evaluation operators expect."""
    columns = ["transaction_id", "probability", "is_fraud", "amount"]
    return union_by_name(
        model.score(test_df).select(F.lit(model.kind).alias(MODEL_COLUMN), *columns)
        for model in models
    )


def tune_and_save(
    training_set: TrainingSet, output: str, search: Search = Search()
) -> tuple[FraudModel, DataFrame]:
    """Tune the boosted trees and save the refitted model, its hyperparameters as JSON and the trials table."""
    model, trials = tune_boosted_trees(training_set, search)
    write_json(trials.sparkSession, model.settings, f"{output}/best_settings.json")
    return save_model(model, output), write_table(
        trials.coalesce(1), f"{output}/trials"
    )


def train_and_compare(
    frame: DataFrame,
    output: str,
    search: Search = Search(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Train and save the logistic baseline and tuned boosted trees, then compare them on a chronological test split."""
    train_df, test_df = split_train_test(frame)
    training_set = TrainingSet.of(train_df)
    training_tasks = [
        lambda: save_model(train_logistic(training_set), output),
        lambda: tune_and_save(training_set, output, search)[0],
    ]
    predictions = predict_with_models(
        run_concurrently(frame.sparkSession, training_tasks), test_df
    )
    metrics = evaluation.model_metrics(
        evaluation.rank_predictions(predictions), threshold
    )

    fraud_count = F.col("true_positives") + F.col("false_negatives")
    comparison = metrics.select(
        F.col(MODEL_COLUMN).alias("model"),
        "threshold",
        (fraud_count + F.col("false_positives") + F.col("true_negatives")).alias(
            "test_rows"
        ),
        fraud_count.alias("test_frauds"),
        *(
            name
            for name in metrics.columns
            if name not in (MODEL_COLUMN, "threshold", "threshold_ks")
        ),
    )
    comparison = checkpoint(comparison.repartition(1))
    write_csv(comparison, f"{output}/model_comparison.csv")
    return comparison


def retrain_out_of_time(
    warehouse: Warehouse,
    output: str,
    start: date,
    cutoff: date,
    end: date,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train on the warehouse's purchases through the cutoff date, and evaluate the model by month on later data.

    Uses transactions booked from `start` to `end`, with bureau scores as of `end`.
    """
    modelling_df = checkpoint(
        warehouse_features.modelling_frame(warehouse, start, end, end).select(
            *RETRAINING_COLUMNS
        )
    )
    txn_date = F.col("transaction_date")
    training_set = TrainingSet.of(modelling_df.filter(txn_date <= cutoff))
    model = save_model(train_boosted_trees(training_set, settings), output)

    holdout_predictions = model.score(
        modelling_df.filter(txn_date.between(cutoff + DAY, end))
    ).withColumn("month", truncate_to_month(txn_date))
    ranked = ranking.ranked_scores(
        evaluation.prediction_outcomes(holdout_predictions), "probability", "month"
    )
    metrics = ranking.areas(ranked, "month").select(
        "month",
        F.col("rows").alias("txn_count"),
        F.col("frauds").alias("fraud_count"),
        F.lit(training_set.examples.rows).cast("long").alias("train_rows"),
        F.lit(training_set.examples.frauds).cast("long").alias("train_frauds"),
        "roc_auc",
        "pr_auc",
    )
    return write_table(metrics, f"{output}/monthly_metrics")


def score_warehouse(
    warehouse: Warehouse,
    model_dir: str,
    output: str,
    version: str,
    start: date,
    end: date,
    score_date: date,
) -> DataFrame:
    """Score the settled transactions in a date range with a saved model, and append the results to the score log.

    The log uses the schema that monitoring expects. Appends are idempotent, keeping one score per transaction and
    version, so a retrained model needs a new version name.
    """
    model = FraudModel.load(warehouse.spark, model_dir)
    scoring_df = checkpoint(
        warehouse_features.scoring_frame(warehouse, start, end, score_date)
    )
    predictions = model.score(scoring_df).withColumn("model_version", F.lit(version))
    scores = checkpoint(
        predictions.select(
            "transaction_id",
            "model_version",
            "probability",
            "prediction",
            "model_score",
        )
    )
    append_new(
        scores.select(MODEL_SCORES.schema.names),
        f"{output}/{MODEL_SCORES.name}.parquet",
        MODEL_SCORES.key,
    )
    return scores


def explain_warehouse(
    warehouse: Warehouse,
    model_dir: str,
    output: str,
    start: date,
    end: date,
    score_date: date,
) -> DataFrame:
    """Write a saved model's score explanations for settled transactions in a date range; return the top reasons."""
    scoring_df = checkpoint(
        warehouse_features.scoring_frame(warehouse, start, end, score_date)
    )
    explanations = checkpoint_as_table(explain.explain(model_dir, scoring_df))
    tables = {
        "reasons": explain.main_reasons(explanations),
        "attributions": explain.shapley_values(explanations),
        "feature_importance": explain.feature_importance(explanations),
    }
    return write_tables(warehouse.spark, tables, output, from_date=start, to_date=end)[
        "reasons"
    ]
