"""Tests for warehouse and model features against hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.tables import (
    create_dataframe,
    index_by_key,
    frame_row,
    make_transaction,
    values,
)
from txnrisk.ml.encoder import FeatureEncoder
from txnrisk.operators import velocity
from txnrisk.operators.model_features import FEATURE_NAMES
from txnrisk.sources.schemas import ACCOUNTS, MODELLING_FRAME, TRANSACTIONS, SchemaError

JUNE = (date(2024, 6, 1), date(2024, 6, 30))


def test_windows_include_lower_bound_and_look_back_before_period(spark):
    rows = [
        make_transaction("may", "2024-05-31 12:00", 100),
        make_transaction("a", "2024-06-01 09:00", 10),
        make_transaction("b", "2024-06-01 09:30", 20),
        make_transaction(
            "pending", "2024-06-01 09:45", 999, transaction_status="PENDING"
        ),
        make_transaction("c", "2024-06-01 10:00", 30),
        make_transaction("same instant", "2024-06-01 10:00", 40),
    ]

    actual = index_by_key(
        velocity.build_velocity_features(
            create_dataframe(spark, TRANSACTIONS, rows), *JUNE
        )
    )

    assert actual.keys() == {"a", "b", "c", "same instant"}
    assert (
        actual["c"].txn_count_1h,
        actual["c"].amount_sum_1h,
        actual["c"].amount_sum_24h,
    ) == (2, 30.0, 130.0)
    assert actual["c"][1:] == actual["same instant"][1:]
    assert (actual["a"].avg_txn_amount_7d, actual["a"].stddev_txn_amount_7d) == (
        100.0,
        0.0,
    )


def test_stddev_is_null_for_single_amount_and_zero_for_constant_amounts(spark):
    histories = {"single": ["10"], "constant": ["1234567.89"] * 3, "none": []}
    rows = [
        make_transaction(account, "2024-06-10 12:00", "1234567.90", account)
        for account in histories
    ]
    rows += [
        make_transaction(f"{account}{day}", f"2024-05-2{day} 12:00", amount, account)
        for account, amounts in histories.items()
        for day, amount in enumerate(amounts)
    ]
    accounts = create_dataframe(
        spark, ACCOUNTS, [{"account_id": account} for account in histories]
    )

    actual = velocity.compute_amount_deviation_30d(
        create_dataframe(spark, TRANSACTIONS, rows), accounts, *JUNE
    )

    columns = (
        "account_id",
        "stddev_amount_30d",
        "amount_zscore_30d",
        "amount_outlier_flag",
    )
    assert sorted(values(actual, *columns)) == [
        ("constant", 0.0, 0.0, 1),
        ("single", None, None, 0),
    ]


@pytest.fixture(scope="module")
def training(spark):
    os_types = ["iOS", "Windows", "Android", None]
    return create_dataframe(
        spark,
        MODELLING_FRAME,
        [frame_row(str(os_type), amount=10.0, os_type=os_type) for os_type in os_types],
    )


@pytest.mark.parametrize("inline_limit", [64, 0], ids=["looked up", "joined"])
def test_encodes_categories_in_sorted_order_and_unseen_as_minus_one(
    spark, training, monkeypatch, inline_limit
):
    monkeypatch.setattr(
        "txnrisk.operators.model_features._MAX_INLINE_CODES", inline_limit
    )
    scoring_df = training.union(
        create_dataframe(spark, MODELLING_FRAME, [frame_row("Linux", os_type="Linux")])
    )

    codes = dict(
        values(
            FeatureEncoder().fit(training).matrix(scoring_df),
            "transaction_id",
            "os_type",
        )
    )

    assert codes == {"Android": 0, "Windows": 1, "iOS": 2, "None": 3, "Linux": -1}


def test_missing_values_set_no_flags_and_are_zero_filled_last(spark, training):
    fields_with_nans = {
        "typing_speed_wpm": math.nan,
        "ip_risk_score": math.nan,
        "device_age_days": 1,
        "copy_paste_detected": 1,
    }
    rows = [
        frame_row("gaps", login_attempt_count=3, **fields_with_nans),
        frame_row(
            "small sums",
            amount=14.0,
            amount_sum_1h=0.5,
            amount_sum_24h=0.5,
            txn_count_1h=1,
            txn_count_24h=32,
        ),
    ]

    actual = index_by_key(
        FeatureEncoder()
        .fit(training)
        .matrix(create_dataframe(spark, MODELLING_FRAME, rows))
    )

    flags = (
        "typing_speed_anomaly",
        "bot_signal",
        "new_device_high_ip_risk",
        "login_stress_score",
        "typing_speed_wpm",
    )
    assert [actual["gaps"][name] for name in flags] == [0] * len(flags)
    small_sums_row = actual["small sums"]
    assert (
        small_sums_row.amount_accel_1h_24h,
        small_sums_row.velocity_accel_1h_24h,
    ) == (1.0, 0.0312)
    assert (small_sums_row.amount_zscore, small_sums_row.amount_outlier_flag) == (
        4.0,
        1.0,
    )


def test_encoder_round_trips_in_saved_spark_ml_pipeline(training, tmp_path):
    pipeline_model = Pipeline(stages=[FeatureEncoder()]).fit(training)
    pipeline_model.save(str(tmp_path / "stages"))

    vectors = index_by_key(
        PipelineModel.load(str(tmp_path / "stages")).transform(training)
    )

    assert pipeline_model.stages[0].feature_names == FEATURE_NAMES
    for transaction_id, row in index_by_key(
        pipeline_model.stages[0].matrix(training)
    ).items():
        assert vectors[transaction_id].features.toArray().tolist() == [
            row[name] for name in FEATURE_NAMES
        ]


def test_encoder_raises_on_missing_input_column(training):
    with pytest.raises(SchemaError, match="txn_count_1h"):
        FeatureEncoder().fit(training.drop("txn_count_1h"))
