"""Feature encoding as a Spark ML estimator and model, usable standalone or in a `Pipeline`."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txnrisk.operators.model_features import (
    FEATURE_NAMES,
    INPUT_COLUMNS,
    account_baselines,
    category_codes,
    with_features,
)
from txnrisk.operators.skew import broadcast_if_small
from txnrisk.session import run_concurrently
from txnrisk.sources.schemas import require_columns
from txnrisk.sources.sinks import write_json, write_tables
from txnrisk.sources.storage import checkpoint_as_table

FEATURES = "features"
_TABLES = ("category_codes", "account_baselines")


def feature_array(rows: DataFrame) -> Column:
    """Return the `features` column as an array, converting from a vector if needed."""
    return (
        F.col(FEATURES)
        if isinstance(rows.schema[FEATURES].dataType, ArrayType)
        else vector_to_array(FEATURES)
    )


def feature_vector(rows: DataFrame) -> Column:
    """Return the `features` column as a Spark ML vector, converting from an array if needed."""
    return (
        array_to_vector(FEATURES)
        if isinstance(rows.schema[FEATURES].dataType, ArrayType)
        else F.col(FEATURES)
    )


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits category codes and per-account baseline amounts on a modelling DataFrame."""

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        require_columns(dataset.schema, INPUT_COLUMNS, "The modelling frame")
        fit_tasks = [
            lambda: category_codes(dataset),
            lambda: checkpoint_as_table(account_baselines(dataset)),
        ]
        return FeatureModel(*run_concurrently(dataset.sparkSession, fit_tasks))


class FeatureModel(Model, MLReadable, MLWritable):
    """Adds the `features` vector. The baselines grow with the number of accounts, so they are kept as a DataFrame."""

    feature_names = FEATURE_NAMES

    def __init__(self, codes: DataFrame, baselines: DataFrame):
        super().__init__()
        self.codes = broadcast_if_small(codes)
        self.baselines = baselines

    def matrix(self, frame: DataFrame, own_baselines: bool = False) -> DataFrame:
        """Return the transaction id, the label and one column per feature.

        If `own_baselines` is set, compute the account baselines from `frame` instead of using the fitted ones.
        """
        baselines = account_baselines(frame) if own_baselines else self.baselines
        encoded_df = with_features(frame, self.codes, baselines)
        return encoded_df.select(
            "source.transaction_id", "source.is_fraud", *FEATURE_NAMES
        )

    def with_values(self, frame: DataFrame) -> DataFrame:
        """Add `features` as an array column, for steps that do not need a vector."""
        encoded_df = with_features(frame, self.codes, self.baselines)
        return encoded_df.select("source.*", F.array(*FEATURE_NAMES).alias(FEATURES))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_values(dataset).withColumn(FEATURES, array_to_vector(FEATURES))

    def write(self) -> MLWriter:
        return _FeatureModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FeatureModelReader()


class _FeatureModelWriter(MLWriter):
    def __init__(self, model: FeatureModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        write_json(
            self.sparkSession,
            {"class": f"{__name__}.{FeatureModel.__name__}"},
            f"{path}/metadata",
        )
        write_tables(
            self.sparkSession,
            dict(zip(_TABLES, (self.model.codes, self.model.baselines))),
            path,
        )


class _FeatureModelReader(MLReader):
    def load(self, path: str) -> FeatureModel:
        return FeatureModel(
            *(self.sparkSession.read.parquet(f"{path}/{name}") for name in _TABLES)
        )
