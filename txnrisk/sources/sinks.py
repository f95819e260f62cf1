"""Idempotent writers that are safe to rerun after an interruption."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.times import date_between
from txnrisk.session import configured, run_concurrently
from txnrisk.sources.storage import glob_paths

# Writes have per-file overhead, so many small date partitions should still be spread across all cores.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# By default, Spark launches one task per directory during partition discovery.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def partition_path(**values: object) -> str:
    """Build a `name=value/...` partition path, URL-encoding the values to prevent path traversal."""
    return "/".join(
        f"{name}={quote(str(value), safe='')}" for name, value in values.items()
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table or partition at `path` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    output_dir: str,
    **partition: object,
) -> dict[str, DataFrame]:
    """Write each table to `output_dir/<name>` concurrently. Given partition values, overwrite only that partition.

    If building a table triggers Spark jobs, pass it as a callable so that those jobs also run concurrently.
    """

    def write(name: str) -> DataFrame:
        df = tables[name]() if callable(tables[name]) else tables[name]
        return write_table(df, f"{output_dir}/{name}/{partition_path(**partition)}")

    return dict(
        zip(tables, run_concurrently(spark, [partial(write, name) for name in tables]))
    )


def replace_dates(
    rows: DataFrame,
    path: str,
    column: str,
    first: date,
    last: date,
    order: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the date partitions from `first` to `last` with `rows` and read that range back.

    Each partition is written as one or more reasonably sized files, each sorted by `order`. Other partitions are
    unchanged. Dynamic partition overwrite skips existing partitions that have no new rows, so those within the range
    are explicitly overwritten with an empty DataFrame.
    """
    spark = rows.sparkSession
    file_pattern = f"{path}/{column}=*/part-*"
    existing_files = {
        file
        for file in glob_paths(spark, file_pattern)
        if first <= _parse_partition_date(file) <= last
    }
    writer = rows.hint("rebalance", column).sortWithinPartitions(column, *order).write
    with configured(spark, _SMALL_PARTITION_CONF):
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy=column
        )
    if existing_files:
        stale_dates = set(
            map(
                _parse_partition_date,
                existing_files.intersection(glob_paths(spark, file_pattern)),
            )
        )
        empty_df = rows.drop(column).limit(0)
        run_concurrently(
            spark,
            [
                partial(write_table, empty_df, f"{path}/{column}={day}")
                for day in stale_dates
            ],
        )
    with configured(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.filter(date_between(column, first, last)).select(rows.columns)


def append_new(rows: DataFrame, path: str, key_columns: Sequence[str]) -> DataFrame:
    """Append rows whose key is not already in the table and return the full table."""
    reader = rows.sparkSession.read.schema(rows.schema)
    if glob_paths(rows.sparkSession, path):
        rows = rows.join(reader.parquet(path), list(key_columns), "left_anti").select(
            rows.columns
        )
    rows.write.parquet(path, mode="append")
    return reader.parquet(path)


def write_json(spark: SparkSession, settings: Mapping[str, object], path: str) -> None:
    """Write settings as a single-line JSON dataset at `path`, on any Hadoop-compatible file system."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings))).write.mode(
        "overwrite"
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict[str, object]:
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def _parse_partition_date(file: str) -> date:
    return date.fromisoformat(file.split("/")[-2].rpartition("=")[2])
