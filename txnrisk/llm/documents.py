"""Shared helpers for corpus operators: document keys and adding result columns to DataFrames with any schema."""

import string
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import configured

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

FieldsBuilder = Callable[[Column], Mapping[str, Column]]


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Return the `document` key, which is equal for duplicate rows and distinguishes texts with a shared or null id.

    Keys sort by id, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside array functions, Spark re-evaluates it per reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, value: Column, build_fields: FieldsBuilder) -> DataFrame:
    """Evaluate `value` once per row, and add or replace the columns that `build_fields` derives from it."""
    temp_col = get_unused_column_name(df)
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_fields(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_fields(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, build_fields: FieldsBuilder
) -> DataFrame:
    """Left join `lookup_df` on its first column, then derive columns from the matched row or null, as `with_fields` does."""
    temp_col = get_unused_column_name(df)
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)),
        join_key == F.col(temp_col)[lookup_df.columns[0]],
        "left",
    )
    return joined.withColumns(dict(build_fields(F.col(temp_col)))).drop(temp_col)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete a step's shuffle files once its table is written, so only one step's files are on disk."""
    return configured(spark, {_SHUFFLE_CLEANUP_CONF: "true"})
