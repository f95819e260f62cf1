"""Tests that task count, not task size, grows with row count, even when the session has few shuffle partitions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import create_dataframe, make_transaction
from txnrisk.operators.velocity import build_velocity_features
from txnrisk.plans import features
from txnrisk.sources.schemas import TRANSACTIONS
from txnrisk.sources.sinks import replace_dates
from txnrisk.sources.warehouse import Warehouse

YEAR = date(2024, 1, 1), date(2024, 12, 31)


@pytest.fixture
def narrow(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.txnrisk.taskRows", "100")
    return session


def test_velocity_window_partitions_scale_with_row_count(spark, narrow):
    rows = [
        make_transaction(
            f"t{i}", datetime(2024, 3, 1) + timedelta(minutes=i), account=f"a{i % 200}"
        )
        for i in range(800)
    ]

    velocity_df = build_velocity_features(
        create_dataframe(narrow, TRANSACTIONS, rows), *YEAR
    )

    rows_per_task = (
        velocity_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert rows_per_task.max() < 200
    assert_same_rows(
        velocity_df,
        build_velocity_features(create_dataframe(spark, TRANSACTIONS, rows), *YEAR),
    )


def test_feature_extraction_increases_shuffle_partitions_only_during_write(
    spark, narrow, awkward_dir, tmp_path, monkeypatch
):
    expected_df = features.extract_features(
        Warehouse(spark, awkward_dir), f"{tmp_path}/plain", *YEAR, YEAR[1]
    )
    partition_counts = []

    def replace_dates_spy(*args):
        partition_counts.append(int(narrow.conf.get("spark.sql.shuffle.partitions")))
        return replace_dates(*args)

    monkeypatch.setattr(features, "replace_dates", replace_dates_spy)
    actual_df = features.extract_features(
        Warehouse(narrow, awkward_dir), f"{tmp_path}/wide", *YEAR, YEAR[1]
    )

    assert partition_counts[0] >= expected_df.count() / 100 > 1
    assert narrow.conf.get("spark.sql.shuffle.partitions") == "1"
    assert_same_rows(actual_df, expected_df)
