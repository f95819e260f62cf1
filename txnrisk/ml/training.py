"""Training for the logistic regression baseline and the gradient-boosted tree model."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.ml.binning import BinnedRows
from txnrisk.ml.boosting import TreeSettings, boost
from txnrisk.ml.encoder import FEATURES, FeatureEncoder, FeatureModel, feature_vector
from txnrisk.ml.model import BOOSTED_TREES, LOGISTIC, FraudModel
from txnrisk.operators.splitting import compute_class_balance
from txnrisk.session import create_small_dataframe
from txnrisk.sources.storage import checkpoint

LABEL = "is_fraud"
# Training makes thousands of passes, so partitions must be large enough to amortize task overhead yet fit in memory.
_ROWS_PER_TASK = (10_000, 1_000_000)
_MAX_SMALL_TASKS = 64


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic hyperparameters. The objective is 0.5 * ||w||^2 + `loss_weight` * summed class-balanced log loss."""

    loss_weight: float = 0.1
    max_iterations: int = 1000


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled features, as arrays or vectors, with their row count and fraud count."""

    vectors: DataFrame
    rows: int
    frauds: int

    @property
    def class_weight(self) -> float:
        """The positive class weight that balances the classes: the ratio of legitimate rows to fraud rows."""
        return max(self.rows - self.frauds, 1) / max(self.frauds, 1)

    def weighted(self, legitimate_weight: float, fraud_weight: float) -> DataFrame:
        """Return the examples with the feature vector and weight columns that Spark ML estimators expect."""
        weight = F.when(F.col(LABEL) == 1, fraud_weight).otherwise(legitimate_weight)
        return self.vectors.withColumns(
            {FEATURES: feature_vector(self.vectors), "weight": weight}
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded once and reused across fits."""

    encoder: FeatureModel
    examples: TrainingExamples

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        balance = compute_class_balance(df).first()
        if balance.row_count == 0:
            raise ValueError("There are no rows to train on")
        encoder = FeatureEncoder().fit(df)
        encoded_df = encoder.with_values(df).select("transaction_id", LABEL, FEATURES)
        return cls(
            encoder,
            TrainingExamples(
                checkpoint_deterministically(encoded_df, balance.row_count),
                balance.row_count,
                balance.fraud_count,
            ),
        )


def checkpoint_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Checkpoint with deterministic, id-based partitioning and order, so seeded fits reproduce on any cluster."""
    min_rows, max_rows = _ROWS_PER_TASK
    num_partitions = max(
        math.ceil(row_count / max_rows),
        min(math.ceil(row_count / min_rows), _MAX_SMALL_TASKS),
    )
    sort_cols = [name for name in df.columns if name != FEATURES]
    return checkpoint(
        df.repartition(num_partitions, "transaction_id").sortWithinPartitions(sort_cols)
    )


def train_logistic(
    training_set: TrainingSet, settings: LogisticSettings = LogisticSettings()
) -> FraudModel:
    """Train the logistic baseline. Features are not standardized, so coefficients are in the original feature units."""
    examples = training_set.examples
    weight_per_class = examples.rows / 2
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / (settings.loss_weight * examples.rows),
        standardization=False,
        maxIter=settings.max_iterations,
    )
    balanced_df = examples.weighted(
        weight_per_class / max(examples.rows - examples.frauds, 1),
        weight_per_class / max(examples.frauds, 1),
    )
    return FraudModel(
        LOGISTIC, asdict(settings), training_set.encoder, estimator.fit(balanced_df)
    )


def train_boosted_trees(
    training_set: TrainingSet, settings: TreeSettings = TreeSettings()
) -> FraudModel:
    """Train the primary model, a gradient-boosted tree ensemble."""
    params = asdict(settings) | {"class_weight": training_set.examples.class_weight}
    return FraudModel(
        BOOSTED_TREES,
        params,
        training_set.encoder,
        fit_trees(training_set.examples, settings),
    )


def fit_trees(
    examples: TrainingExamples, settings: TreeSettings
) -> GBTClassificationModel:
    """Fit gradient-boosted trees, weighting fraud rows by the class weight."""
    binned = BinnedRows.of(examples.vectors, examples.rows, examples.class_weight)
    return boost(binned, settings, {None: examples.class_weight})[0]


def logistic_coefficients(model: FraudModel, top_n: int = 15) -> DataFrame:
    """Return the baseline's coefficients ranked by magnitude, with the `top_n` flagged, followed by the intercept."""
    coefficients = zip(
        model.encoder.feature_names, model.classifier.coefficients.toArray().tolist()
    )
    ranked = sorted(coefficients, key=lambda item: (-abs(item[1]), item[0]))
    in_top_col = f"in_top_{top_n}"
    records = [
        {
            "feature": name,
            "coefficient": value,
            "magnitude_rank": rank,
            in_top_col: int(rank <= top_n),
        }
        for rank, (name, value) in enumerate(ranked, start=1)
    ]
    records.append(
        {
            "feature": "intercept",
            "coefficient": model.classifier.intercept,
            in_top_col: 0,
        }
    )
    return create_small_dataframe(
        model.spark,
        records,
        f"feature string, coefficient double, magnitude_rank int, {in_top_col} int",
    )
