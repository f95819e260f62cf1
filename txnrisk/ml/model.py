"""A fitted fraud model, consisting of a feature encoder, a classifier and its training settings."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txnrisk.functions.columns import flag
from txnrisk.ml.encoder import FEATURES, FeatureModel
from txnrisk.ml.scoring import (
    load_trees,
    log_odds,
    log_odds_to_probability,
    supports_batch_scoring,
)
from txnrisk.operators.evaluation import THRESHOLD
from txnrisk.session import run_concurrently
from txnrisk.sources.sinks import read_json, write_json

LOGISTIC = "logistic"
BOOSTED_TREES = "boosted_trees"
MAX_SCORE = 1000

Classifier = LogisticRegressionModel | GBTClassificationModel
_LOADERS = {
    LOGISTIC: lambda spark, path: LogisticRegressionModel.read()
    .session(spark)
    .load(path),
    BOOSTED_TREES: load_trees,
}


def with_fraud_probability(classifier: Classifier, encoded_df: DataFrame) -> DataFrame:
    """Add the fraud `probability` column. The input's `features` column can be a vector or an array."""
    is_array = isinstance(encoded_df.schema[FEATURES].dataType, ArrayType)
    if supports_batch_scoring(classifier):
        feature_values = FEATURES if is_array else vector_to_array(FEATURES)
        return encoded_df.withColumn(
            "probability", log_odds_to_probability(log_odds(classifier, feature_values))
        )
    vector_df = (
        encoded_df.withColumn(FEATURES, array_to_vector(FEATURES))
        if is_array
        else encoded_df
    )
    fraud_probability = vector_to_array("probability")[1]
    return classifier.transform(vector_df).select(
        *encoded_df.columns, fraud_probability.alias("probability")
    )


@dataclass(frozen=True)
class FraudModel:
    kind: str
    settings: dict[str, object]
    encoder: FeatureModel
    classifier: Classifier

    @property
    def spark(self) -> SparkSession:
        return self.encoder.baselines.sparkSession

    def score(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `probability`, a 0/1 `prediction` and the 0-1000 `model_score`, without refitting on the input."""
        probability = F.col("probability")
        return (
            with_fraud_probability(self.classifier, self.encoder.with_values(df))
            .drop(FEATURES)
            .withColumn("prediction", flag(probability >= threshold))
            .withColumn("model_score", F.floor(probability * MAX_SCORE).cast("int"))
        )

    def save(self, path: str) -> None:
        save_tasks = [
            lambda: self.encoder.write().overwrite().save(f"{path}/encoder"),
            lambda: self.classifier.write().overwrite().save(f"{path}/classifier"),
        ]
        run_concurrently(self.spark, save_tasks)
        write_json(self.spark, {"kind": self.kind, **self.settings}, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        settings = read_json(spark, f"{path}/settings")
        kind = settings.pop("kind")
        encoder = FeatureModel.read().session(spark).load(f"{path}/encoder")
        return cls(kind, settings, encoder, _LOADERS[kind](spark, f"{path}/classifier"))
