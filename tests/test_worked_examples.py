"""Tests for the built-in queries on a small synthetic dataset, checked against hand-calculated results."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.tables import frame_row, make_transaction, values, write_tables
from txnrisk.queries import (
    evaluation,
    false_positives,
    features,
    governance,
    monitoring,
    preparation,
    profiling,
    rules,
)
from txnrisk.queries.quality import data_quality_job
from txnrisk.sources import schemas

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_example_row(
    txn_id: str,
    day: int,
    is_fraud: int,
    amount: float,
    hour: int,
    channel: str,
    session_seconds: int | None,
    is_vpn: int,
):
    signals = {
        "session_duration_sec": session_seconds,
        "copy_paste_detected": is_fraud,
        "vpn_proxy_detected": is_vpn,
    }
    purchase = {
        "amount": amount,
        "transaction_hour": hour,
        "channel": channel,
        "is_card_not_present": is_vpn,
    }
    return frame_row(
        txn_id, f"2024-03-0{day} 12:00", is_fraud=is_fraud, **signals, **purchase
    )


TABLES = {
    schemas.TRANSACTIONS: [
        make_transaction(
            "t1",
            "2024-11-02 23:30",
            100,
            "A",
            merchant_category_code="electronics",
            channel="online",
        ),
        make_transaction(
            "t2",
            "2024-11-03 00:10",
            50,
            "A",
            merchant_category_code="retail",
            channel="in_store",
        ),
        make_transaction(
            "t3", "2024-11-06 10:00", 300, "B", merchant_category_code="electronics"
        ),
        make_transaction("t4", "2024-11-07 10:00", 20, "B"),
        make_transaction("t5", "2024-10-01 10:00", 40, "B"),
    ],
    schemas.ACCOUNTS: _make_rows(
        "account_id account_open_date credit_limit",
        ("A", date(2020, 1, 1), Decimal(1000)),
        ("B", date(2024, 9, 1), Decimal(500)),
    ),
    schemas.ACCOUNT_COUNTRIES: _make_rows("account_id country_code", ("A", "US")),
    schemas.SESSION_LINKS: _make_rows(
        "transaction_id session_id", ("t1", "s1"), ("t2", "s2"), ("t3", "unknown")
    ),
    schemas.SESSIONS: _make_rows(
        "session_id session_duration_seconds copy_paste_event_count login_attempt_count",
        ("s1", 45, 2, 3),
        ("s2", 60, 1, 2),
    ),
    schemas.DEVICES: _make_rows(
        "transaction_id account_id device_age_days ip_country_code geo_ip_mismatch",
        ("t1", "A", 6, "DE", 0),
        ("t2", "A", 31, "US", 1),
        ("t3", "B", 1, "US", 0),
    ),
    schemas.RISK_SCORES: _make_rows(
        "transaction_id score_date composite_risk_score",
        ("t1", date(2024, 11, 3), 350),
        *(
            (txn_id, date(2024, 12, 31), score)
            for txn_id, score in (("t1", 700), ("t2", 400), ("t3", None))
        ),
    ),
    schemas.MODEL_SCORES: _make_rows(
        "transaction_id model_version model_score",
        *(
            (f"t{i}", "v2.3", score)
            for i, score in enumerate((950, 650, 550, 100, 700), start=1)
        ),
        *((f"t{i}", "v2.1", score) for i, score in enumerate((400, 600, 700), start=1)),
    ),
    schemas.LABELS: _make_rows(
        "transaction_id is_confirmed_fraud", ("t1", 1), ("t2", 0), ("t3", 1), ("t5", 1)
    ),
    schemas.MODELLING_FRAME: [
        *[_make_example_row("f0", 1, 1, 0.0, 0, "online", 20, 1)] * 2,
        _make_example_row("f1", 2, 0, 10.0, 9, "in_store", 100, 0),
        _make_example_row("f2", 2, 0, 20.0, 9, "in_store", 200, 0),
        _make_example_row("f3", 2, 0, 30.0, 9, "online", None, 0),
        _make_example_row("f4", 3, 0, 40.0, 0, "online", 300, 1),
        _make_example_row("f5", 3, 0, 5000.0, 0, "atm", 400, 0),
    ],
    schemas.PREDICTIONS: _make_rows(
        "transaction_id model_name probability is_fraud amount",
        ("p1", "m", 0.9, 1, 100.0),
        ("p2", "m", 0.6, 0, 10.0),
        ("p3", "m", 0.4, 1, 300.0),
        ("p4", "m", 0.1, 0, 20.0),
        ("p5", "m", 0.1, 0, 5.0),
    ),
}

# Each case is (query, columns with an optional WHERE filter, expected rows rounded to four decimal places).
EXAMPLES = [
    (
        features.biometric_features,
        "transaction_id, session_duration_seconds, multiple_login_attempts, credential_stuffing_signal",
        [("t1", 45, 1, 1), ("t2", 60, 0, 0)],
    ),
    (
        features.device_features,
        "transaction_id, is_new_device, geo_ip_mismatch",
        [("t1", 1, 1), ("t2", 0, 0)],
    ),
    (
        features.external_risk_features,
        "transaction_id, ext_risk_band",
        [("t1", "HIGH"), ("t2", "MEDIUM"), ("t3", "LOW")],
    ),
    (
        features.modelling_frame_export,
        """transaction_hour, is_weekend, is_night_transaction, amount_to_limit_ratio, is_card_not_present, known_device,
        geo_mismatch, ext_risk_score, amount_sum_1h, is_fraud WHERE account_id = 'A'""",
        [(23, 1, 1, 0.1, 1, 0, 1, 350, 0, 1), (0, 1, 1, 0.05, 0, 1, 0, 400, 100, 0)],
    ),
    (
        preparation.feature_matrix_job,
        "hour_sin, hour_cos, is_night_txn, is_business_hrs WHERE transaction_id IN ('f1', 'f4')",
        [(0.7071, -0.7071, 0, 1), (0, 1, 1, 0)],
    ),
    (
        preparation.impute_biometrics,
        "session_duration_sec WHERE transaction_id IN ('f2', 'f3')",
        [(200,), (150,)],
    ),
    (
        preparation.class_balance,
        "* WHERE split_name = 'train'",
        [("train", 5, 2, 0.4, 1.5, 0.8333, 1.25)],
    ),
    (
        monitoring.scored_transactions,
        "transaction_id, score_decile, left(score_band,6), model_flagged, is_actual_fraud",
        [
            ("t1", 1, "Band 1", 1, 1),
            ("t2", 2, "Band 3", 1, 0),
            ("t3", 3, "Band 3", 0, 1),
            ("t4", 4, "Band 5", 0, 0),
        ],
    ),
    (
        monitoring.monthly_kpi_report_job,
        "*",
        [("2024-11", "v2.3", 4, 2, 50, 1, 1, 1, 50, 50, 400, 100, 300, 2, 50)],
    ),
    (
        false_positives.alert_outcomes,
        "transaction_id, is_true_positive, is_false_positive WHERE model_version = 'v2.1'",
        [("t1", 0, 0), ("t2", 0, 1), ("t3", 1, 0)],
    ),
    (
        false_positives.score_threshold_sweep,
        "* WHERE score_threshold IN (650, 800)",
        [
            (650, 8, 5, 3, 1, 2, 60, 25, 440, 400, 4, 50),
            (800, 8, 5, 1, 0, 4, 20, 0, 100, 740, 1, 12.5),
        ],
    ),
    (
        governance.threshold_overrides,
        "*",
        [
            ("baseline", 4, 3, 1, 440, 0, 0),
            ("category_override", 3, 2, 1, 140, -1, 0),
            ("tenure_suppression", 2, 2, 0, 340, -1, -1),
            ("combined", 1, 1, 0, 40, -2, -1),
        ],
    ),
    (
        governance.tier_performance,
        "tier_floor, txn_count, fraud_count, precision_pct, cum_detection_pct",
        [
            (800, 1, 1, 100, 33.3333),
            (600, 2, 1, 50, 66.6667),
            (400, 1, 1, 100, 100),
            (0, 1, 0, 0, 100),
        ],
    ),
    (
        governance.compare_versions,
        "*",
        [("v2.1", "v2.3", 3, 2, 1, 50, 100, 50, 100, 100, 0, 255, 340, 85)],
    ),
    (
        governance.out_of_time_metrics,
        "*",
        [("v2.1", 3, 2, 0.8333, 0.5), ("v2.3", 5, 3, 0.9167, 0.8333)],
    ),
    (
        governance.model_validation_job,
        "kpi, kpi_value, passed",
        [
            ("detection_pct", 100, 1),
            ("precision_pct", 75, 1),
            ("fpr_pct", 50, 0),
            ("fp_per_tp", 0.3333, 1),
        ]
        + [
            ("dollar_detection_pct", 100, 1),
            ("roc_auc", 0.8333, 0),
            ("pr_auc", 0.9167, 1),
            ("psi", None, 0),
        ],
    ),
    (
        data_quality_job,
        "metric, coalesce(metric_value,day(date_value)) WHERE subject IN ('table', 'session_duration_sec')",
        [
            ("row_count", 7),
            ("column_count", 34),
            ("legitimate_rows", 5),
            ("fraud_rows", 2),
            ("fraud_pct", 28.57),
        ]
        + [
            ("first_date", 1),
            ("last_date", 3),
            ("repeated_ids", 1),
            ("non_positive_amounts", 2),
        ]
        + [("missing_count", 1), ("missing_pct", 14.29)],
    ),
    (
        profiling.amount_stats_by_label,
        "*",
        [(0, 5, 1020, 2224.9157, 10, 20, 30, 40, 5000), (1, 2, *[0] * 7)],
    ),
    (
        profiling.box_stats_by_label,
        "* WHERE is_fraud = 0",
        [(0, 5, 20, 30, 40, 10, 40, 1)],
    ),
    (
        profiling.histograms_by_label,
        "bin_no, bin_low, density WHERE column_name = 'session_duration_sec' AND is_fraud = 0 AND value_count > 0",
        [(1, 100, 0.0625), (26, 200, 0.0625), (50, 296, 0.125)],
    ),
    (profiling.fraud_rate_by_hour, "*", [(0, 4, 0.5, 0.25, 1), (9, 3, 0, 0.25, 0)]),
    (
        profiling.signal_means_by_label,
        "is_fraud, avg_session_duration_sec, vpn_rate_pct",
        [(0, 250, 20), (1, 20, 100)],
    ),
    (
        profiling.label_correlations,
        "pair_count, correlation WHERE column_name = 'vpn_proxy_detected'",
        [(7, 0.7303)],
    ),
    (
        profiling.feature_summary,
        "mean_value, q1, median_value, q3 WHERE feature = 'amount'",
        [(728.5714, 5, 20, 35)],
    ),
    (
        profiling.flag_fraud_rates,
        "*",
        [("bot_signal", 5, 2, 0, 100), ("cnp_with_anonymizer", 4, 3, 0, 66.6667)]
        + [("new_device_high_ip_risk", 7, 0, 28.5714, 0)],
    ),
    (
        evaluation.confusion_cells,
        "actual, predicted, row_count",
        [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)],
    ),
    (
        evaluation.roc_points,
        "fpr, tpr",
        [(0, 0), (0, 0.5), (0.3333, 0.5), (0.3333, 1), (1, 1)],
    ),
    (
        evaluation.precision_recall_points,
        "recall, precision",
        [(0, 1), (0.5, 1), (0.5, 0.5), (1, 0.6667), (1, 0.4)],
    ),
    (
        evaluation.kpi_dashboard,
        "*",
        [
            (
                "m",
                0.5,
                0.8333,
                0.8333,
                50,
                50,
                33.3333,
                1,
                1,
                1,
                2,
                1,
                2,
                400,
                100,
                300,
                85,
                25,
            )
        ],
    ),
    (
        evaluation.threshold_sensitivity,
        "* WHERE threshold = 0.4",
        [("m", 0.4, 100, 33.3333, 66.67, 3, 2, 1, 0, 0.5, 400, 400, 0, 100)],
    ),
    (
        evaluation.score_distribution,
        "is_fraud, bin_no, density WHERE row_count > 0",
        [(0, 6, 39.3333), (0, 36, 19.6667), (1, 24, 29.5), (1, 54, 29.5)],
    ),
    (
        evaluation.decile_lift,
        "decile, row_count, lift",
        [(1, 2, 0), (3, 1, 2.5), (6, 1, 0), (8, 1, 2.5)],
    ),
]
# These queries must also return their rows in the listed order.
ORDERED_EXAMPLES = [
    (
        monitoring.confusion_by_band,
        [
            (
                "Band 1: 900-1000 (Highest Risk)",
                1,
                1,
                1,
                0,
                0,
                0,
                100,
                100,
                None,
                0,
                100,
                100,
                0,
                100,
            ),
            ("Band 3: 500-699", 2, 1, 0, 1, 0, 1, 0, 0, 100, None, 300, 0, 300, 0),
            (
                "Band 5: 0-299 (Lowest Risk)",
                1,
                0,
                0,
                0,
                1,
                0,
                None,
                None,
                0,
                None,
                0,
                0,
                0,
                None,
            ),
        ],
    ),
    (
        monitoring.monthly_trend,
        [
            (OCTOBER, "v2.3", 1, 1, 100, 100, None, 40, 0),
            (NOVEMBER, "v2.1", 3, 2, 66.6667, 50, 100, 300, 100),
            (NOVEMBER, "v2.3", 4, 2, 50, 50, 50, 100, 300),
        ],
    ),
    (
        profiling.fraud_rate_by_channel,
        [("online", 0.5, 4, 2), ("atm", 0, 1, 0), ("in_store", 0, 2, 0)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize(
    ("query", "choice", "expected"),
    EXAMPLES,
    ids=[case[0].__name__ for case in EXAMPLES],
)
def test_query_returns_expected_rows(spark, data_dir, query, choice, expected):
    columns, _, condition = choice.partition(" WHERE ")

    actual_rows = (
        query(spark, data_dir)
        .filter(condition or "true")
        .selectExpr(*re.split(r",\s+", columns))
        .collect()
    )

    rounded_rows = (
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in actual_rows
    )
    assert Counter(rounded_rows) == Counter(expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    ORDERED_EXAMPLES,
    ids=[case[0].__name__ for case in ORDERED_EXAMPLES],
)
def test_report_returns_expected_rows_in_order(spark, data_dir, query, expected):
    assert values(query(spark, data_dir)) == expected


def test_shared_device_alerts_are_sorted_by_account_count_then_amount(spark, tmp_path):
    device_account_pairs = "aA aB aC bA bB bC cA cB cC cD".split()
    tables = {
        schemas.TRANSACTIONS: [
            make_transaction(
                pair, "2024-12-01 12:00", 90 if pair[0] == "b" else 1, pair[1]
            )
            for pair in device_account_pairs
        ],
        schemas.DEVICES: [
            {"transaction_id": pair, "device_fingerprint_id": pair[0]}
            for pair in device_account_pairs
        ],
    }

    alerts_df = rules.rule_shared_device(spark, write_tables(tmp_path, tables))

    assert values(alerts_df, "device_fingerprint_id", "total_amount") == [
        ("c", 4),
        ("b", 270),
        ("a", 3),
    ]
