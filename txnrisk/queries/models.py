"""Queries for model training, tuning, scoring and explanation, using the earliest 80% of the modelling frame to train."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.ml import explain, training, tuning
from txnrisk.ml.model import BOOSTED_TREES, FraudModel
from txnrisk.ml.training import TrainingSet, TreeSettings
from txnrisk.ml.tuning import Search
from txnrisk.operators.splitting import split_train_test
from txnrisk.plans import model_review, modelling
from txnrisk.plans.study import run_study
from txnrisk.queries.defaults import (
    CANDIDATE_VERSION,
    START_DATE,
    END_DATE,
    RETRAINING_DAY,
    SCORE_DATE,
    SEARCH_SETTINGS,
    TRAINING_CUTOFF,
    TREE_SETTINGS,
    VERSION,
)
from txnrisk.sources.sinks import write_json
from txnrisk.sources.storage import checkpoint, new_shared_path
from txnrisk.sources.warehouse import Warehouse

_PREDICTION_COLUMNS = ("transaction_id", "is_fraud", "probability", "prediction")


def _load_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    train_df, test_df = split_train_test(Warehouse(spark, data_dir).modelling_frame)
    return TrainingSet.of(train_df), test_df


def train_and_save_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> tuple[str, DataFrame]:
    """Train and save a boosted tree model, and return its path and the held-out test set."""
    training_set, test_df = _load_train_test(spark, data_dir)
    model_path = modelling.model_path(new_shared_path(spark, "training"), BOOSTED_TREES)
    training.train_boosted_trees(training_set, settings).save(model_path)
    return model_path, test_df


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic regression baseline, and return its test set predictions."""
    training_set, test_df = _load_train_test(spark, data_dir)
    model = modelling.save_model(
        training.train_logistic(training_set), new_shared_path(spark, "training")
    )
    return model.score(test_df).select(*_PREDICTION_COLUMNS)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic regression coefficients by magnitude to show which features drive risk."""
    training_set, _ = _load_train_test(spark, data_dir)
    return training.logistic_coefficients(training.train_logistic(training_set))


def train_boosted_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Train and save a boosted tree model, and return its test set predictions."""
    training_set, test_df = _load_train_test(spark, data_dir)
    model = modelling.save_model(
        training.train_boosted_trees(training_set, settings),
        new_shared_path(spark, "training"),
    )
    return model.score(test_df).select(
        *_PREDICTION_COLUMNS, F.lit(model.classifier.getNumTrees).alias("n_trees")
    )


def cross_validate_boosted_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Return the boosted tree model's average precision and its variability across five stratified folds."""
    training_set, _ = _load_train_test(spark, data_dir)
    return tuning.cross_validate(training_set, settings)


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, search: Search = SEARCH_SETTINGS
) -> DataFrame:
    """Run a hyperparameter search, refit and save the best model, and return the trial results."""
    training_set, _ = _load_train_test(spark, data_dir)
    return modelling.tune_and_save(
        training_set, new_shared_path(spark, "tuning"), search
    )[1]


def train_and_compare_job(
    spark: SparkSession, data_dir: str, search: Search = SEARCH_SETTINGS
) -> DataFrame:
    """Train and save the baseline and tuned boosted tree models, and compare them on the test set."""
    modelling_df = Warehouse(spark, data_dir).modelling_frame
    return modelling.train_and_compare(
        modelling_df, new_shared_path(spark, "training"), search
    )


def end_to_end_analysis_job(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Run the full study, write its tables, and return both models' KPIs and financial impact."""
    return run_study(
        Warehouse(spark, data_dir).modelling_frame,
        new_shared_path(spark, "study"),
        settings,
    )


def score_warehouse_transactions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Train and save a model, then use it to score the year's settled transactions."""
    model_path, _ = train_and_save_trees(spark, data_dir, settings)
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_shared_path(spark, "scores")
    return modelling.score_warehouse(
        warehouse,
        model_path,
        output_dir,
        CANDIDATE_VERSION,
        START_DATE,
        END_DATE,
        SCORE_DATE,
    )


def warehouse_retrain_out_of_time(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Train boosted trees on the first half-year of warehouse data and evaluate on each month of the second."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_shared_path(spark, "retraining")
    return modelling.retrain_out_of_time(
        warehouse, output_dir, START_DATE, TRAINING_CUTOFF, END_DATE, settings
    )


def shapley_values(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Return the boosted tree model's per-feature Shapley values for each test transaction."""
    return explain.shapley_values(
        explain.explain(*train_and_save_trees(spark, data_dir, settings))
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Return the boosted tree model's top 20 features by Shapley importance on the test set."""
    return explain.feature_importance(
        explain.explain(*train_and_save_trees(spark, data_dir, settings))
    )


def explain_top_fraud(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Explain the boosted tree model's highest-scoring true positive."""
    model_path, test_df = train_and_save_trees(spark, data_dir, settings)
    top_fraud_df = explain.top_fraud(FraudModel.load(spark, model_path).score(test_df))
    return explain.top_fraud_reasons(
        explain.explain(model_path, checkpoint(top_fraud_df.select(test_df.columns)))
    )


def explain_saved_model_job(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Train and save a model, then return the top score contributors for each of the year's settled transactions."""
    model_path, _ = train_and_save_trees(spark, data_dir, settings)
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_shared_path(spark, "explanations")
    return modelling.explain_warehouse(
        warehouse, model_path, output_dir, START_DATE, END_DATE, SCORE_DATE
    )


def challenger_retrain_job(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Train a challenger from a settings file on labels known in October; compare it with the deployed model from then on."""
    output_dir = new_shared_path(spark, "challenger")
    settings_file = f"{output_dir}/best_settings.json"
    write_json(spark, asdict(settings), settings_file)
    dates = START_DATE, TRAINING_CUTOFF, RETRAINING_DAY, END_DATE
    return model_review.challenge(
        Warehouse(spark, data_dir), output_dir, settings_file, VERSION, *dates
    )


def signoff_checklist_job(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TREE_SETTINGS
) -> DataFrame:
    """Return the validation checklist for boosted trees retrained on the first half-year of warehouse data."""
    output_dir = new_shared_path(spark, "sign-off")
    return model_review.sign_off(
        Warehouse(spark, data_dir),
        output_dir,
        START_DATE,
        TRAINING_CUTOFF,
        END_DATE,
        settings,
    )
