from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.tables import create_dataframe, make_transaction, values
from txnrisk.sources import sinks, storage
from txnrisk.sources.schemas import TRANSACTIONS, SchemaError
from txnrisk.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("merchant_id"), "lacks the columns: merchant_id"),
        (
            lambda df: df.withColumn("amount", F.lit("ten")),
            r"amount is string, not decimal\(18,2\)",
        ),
    ],
)
def test_read_raises_on_schema_mismatch(spark, tmp_path, change, complaint):
    invalid_df = change(
        create_dataframe(
            spark, TRANSACTIONS, [make_transaction("t", "2024-01-01 00:00")]
        )
    )
    invalid_df.write.parquet(f"{tmp_path}/card_transactions.parquet")

    with pytest.raises(SchemaError, match=complaint):
        Warehouse(spark, str(tmp_path)).read(TRANSACTIONS)


def test_shared_dir_is_read_from_session_config_and_required_on_cluster():
    def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        storage.get_shared_dir(
            make_stub_session("yarn", {storage.CHECKPOINT_DIR_KEY: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(make_stub_session("yarn", {}))


def test_replace_dates_clears_stale_partitions_in_range_and_preserves_others(
    spark, tmp_path
):
    def write_and_read(
        run: str, days: list[int], start_day: int, end_day: int
    ) -> list[tuple[int, str]]:
        df = spark.range(1).select(
            F.lit(run), F.explode(F.lit([date(2024, 1, day) for day in days]))
        )
        sinks.replace_dates(
            df.toDF("run", "day"),
            str(tmp_path),
            "day",
            date(2024, 1, start_day),
            date(2024, 1, end_day),
        )
        return sorted(values(spark.read.parquet(str(tmp_path)), F.day("day"), "run"))

    write_and_read("old", [1, 2, 3, 4], 1, 4)

    assert write_and_read("new", [2], 2, 3) == [(1, "old"), (2, "new"), (4, "old")]
    assert write_and_read("newer", [3], 3, 3) == [
        (1, "old"),
        (2, "new"),
        (3, "newer"),
        (4, "old"),
    ]


def test_partition_path_escapes_values_to_prevent_path_traversal():
    assert sinks.partition_path(for_version="../v 2") == "for_version=..%2Fv%202"
