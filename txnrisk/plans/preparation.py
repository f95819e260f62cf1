"""Jobs that prepare data for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.ml.encoder import FeatureEncoder, FeatureModel
from txnrisk.operators.ordering import with_position
from txnrisk.sources import csv
from txnrisk.sources.schemas import MODELLING_FRAME
from txnrisk.sources.sinks import append_new
from txnrisk.sources.storage import checkpoint

_LINE_KEY_COLUMNS = ("file_name", "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `line_text`. The id is the line number regardless of file splits."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("in_block"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = with_position(lines, ["file_name"], ["block", "in_block"])
    return numbered_lines.select(
        (F.col("position") + 1).alias("line_id"), "file_name", "line_text"
    )


def load_csv_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append valid lines to the typed table and invalid lines to the quarantine table, and return the typed table.

    Previously loaded lines are skipped, so it is safe to rerun with the same or additional files.
    """
    validated_df = checkpoint(csv.validate_lines(lines))
    invalid_df = validated_df.filter(F.col("outcome") == csv.BAD).select(
        *_LINE_KEY_COLUMNS, "reason", "line_text"
    )
    valid_df = validated_df.filter(F.col("outcome") == csv.GOOD).select(
        *_LINE_KEY_COLUMNS, *MODELLING_FRAME.schema.names
    )
    append_new(invalid_df, f"{output}/quarantine", _LINE_KEY_COLUMNS)
    return append_new(
        valid_df, f"{output}/{MODELLING_FRAME.name}.parquet", _LINE_KEY_COLUMNS
    ).drop("file_name")


def fit_encoder(df: DataFrame, output: str) -> FeatureModel:
    """Fit the category encodings and account baselines on `df`, and save the encoder for scoring."""
    encoder = FeatureEncoder().fit(df)
    encoder.write().overwrite().save(f"{output}/encoder")
    return encoder


def build_feature_matrix(df: DataFrame, output: str) -> DataFrame:
    """Fit and save an encoder on `df`, and return the 40-feature matrix."""
    return fit_encoder(df, output).matrix(df)


def encode_with_saved_codes(df: DataFrame, output: str) -> DataFrame:
    """Build the 40-feature matrix for new rows, reusing only the category encodings saved by `fit_encoder`."""
    return (
        FeatureModel.read()
        .session(df.sparkSession)
        .load(f"{output}/encoder")
        .matrix(df, own_baselines=True)
    )
