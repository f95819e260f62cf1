"""Small warehouse tables made up mostly of edge cases: boundary values, ties, duplicates and nulls.

All accounts, devices and cases are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import frame_row, make_transaction
from txnrisk.sources import schemas
from txnrisk.sources.schemas import Table

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ("", " retail", "café", "café", 'a,"b"', "Ａ", "\U0001f600")
ACCOUNT_IDS = ("pooled", *(f"acc{n}" for n in range(20)), *EDGE_CASE_STRINGS[-2:])
CLUSTERED_TIMESTAMPS = (
    "2023-12-02 00:00",
    "2023-12-20 00:00",
    "2024-01-01 00:00",
    "2024-01-08 00:00",
    "2024-01-31 00:00",
    "2024-03-10 02:00",
    "2024-04-01 00:00",
    "2024-07-01 00:00",
    "2024-11-03 01:00",
    "2024-11-20 00:00",
    "2024-12-01 00:00",
    "2024-12-13 00:00",
    "2024-12-19 18:00",
    "2024-12-20 17:00",
    "2024-12-20 17:30",
    "2024-12-20 18:00",
    "2025-01-01 00:00",
)
AMOUNTS = (
    "0",
    "-700",
    "4.99",
    "5",
    "10",
    "10",
    "10",
    "33.33",
    "500",
    "500.01",
    "1000",
    "1000.01",
)
FLAGS = (0, 1, None)
# Maps each model name to (possible labels, number of predictions).
MODELS = {
    "a": ((0, 0, 1), 300),
    "A": ((0, 1), 23),
    "honest": ((0,), 9),
    "one": ((1,), 1),
}


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = random.Random(seed)

    def sample_fields(**options: tuple) -> dict:
        return {name: rng.choice(choices) for name, choices in options.items()}

    def sample_account() -> str:
        return "pooled" if rng.random() < 1 / 3 else rng.choice(ACCOUNT_IDS)

    def sample_ids(ids: list[str], fraction: float) -> list[str]:
        return [id_ for id_ in (*ids, "unknown") if rng.random() < fraction]

    transactions = []
    for i in rng.sample(range(10_000), 900):
        timestamp = datetime.fromisoformat(
            rng.choice(CLUSTERED_TIMESTAMPS)
        ) + timedelta(
            minutes=rng.choice(
                (
                    0,
                    0,
                    0,
                    15,
                    59,
                    60,
                    120,
                    299,
                    -60,
                    -360,
                    -1440,
                    -4320,
                    rng.uniform(-90, 90),
                )
            ),
            microseconds=rng.choice((0, 0, 0, 1, -1)),
        )
        fields = sample_fields(
            merchant_category_code=(
                "electronics",
                "online_marketplace",
                "retail",
                None,
                *EDGE_CASE_STRINGS,
            ),
            channel=("online", "phone", "atm", "Online", None),
            is_card_not_present=FLAGS,
            merchant_id=("m1", "m2", "m3", "m" * 3000, None, *EDGE_CASE_STRINGS),
            merchant_country=("US", "US", "US", "us", "DE", None),
            transaction_status=("SETTLED",) * 6 + ("PENDING", "DECLINED", "settled"),
            transaction_date=tuple(
                timestamp.date() + timedelta(days)
                for days in (0, 0, 0, 0, 0, 0, 1, -2, 40)
            ),
            posted_at=tuple(timestamp + timedelta(days) for days in (0, 0, 1, 200)),
        )
        amount = rng.choice(AMOUNTS)
        transactions.append(
            make_transaction(f"t{i}", timestamp, amount, sample_account(), **fields)
        )
    transaction_ids = [row["transaction_id"] for row in transactions]

    tables = {
        schemas.TRANSACTIONS: transactions,
        schemas.SESSION_LINKS: [
            {"transaction_id": id_}
            | sample_fields(session_id=("s0", None, f"s{rng.randrange(70)}"))
            for id_ in sample_ids(transaction_ids, 0.7)
        ],
        schemas.SESSIONS: [
            {"session_id": f"s{i}"}
            | sample_fields(
                session_duration_seconds=(0, 29, 30, 59, 60, None),
                typing_speed_wpm=(15.0, 100.5, None),
                copy_paste_event_count=(0, 1, 4, None),
                login_attempt_count=(2, 3, None),
            )
            for i in range(60)
        ],
        schemas.DEVICES: [
            {"transaction_id": row["transaction_id"]}
            | sample_fields(
                account_id=(row["account_id"],) * 4 + ("acc3", None),
                device_fingerprint_id=(
                    None,
                    *(
                        f"d{(ACCOUNT_IDS.index(row['account_id']) + n) // 3}"
                        for n in (0, 1)
                    ),
                ),
                os_type=("iOS", None, *EDGE_CASE_STRINGS),
                device_age_days=(0, 3, 4, 6, 7, 30, 31, None),
                ip_risk_score=(50.0, 50.5, 60.0, 75.0, 75.5, None),
                vpn_proxy_detected=FLAGS,
                ip_country_code=("US", "us", None),
                geo_ip_mismatch=FLAGS,
                device_blacklisted=(
                    FLAGS
                    if row["account_id"] in ("acc2", "acc3", "acc19")
                    else (0, None)
                ),
            )
            for row in rng.sample(transactions, 700)
        ],
        schemas.RISK_SCORES: [
            {"transaction_id": id_, "score_date": score_date}
            | sample_fields(
                composite_risk_score=(399, 400, 699, 700, None),
                identity_risk_indicator=FLAGS,
            )
            for score_date in (date(2024, 4, 1), date(2024, 12, 31), date(2025, 1, 1))
            for id_ in sample_ids(transaction_ids, 0.4)
        ],
        schemas.MODEL_SCORES: [
            {"transaction_id": id_, "model_version": version}
            | sample_fields(
                model_score=(
                    0,
                    299,
                    300,
                    400,
                    499,
                    500,
                    575,
                    599,
                    600,
                    649,
                    650,
                    700,
                    799,
                    800,
                    900,
                    1000,
                )
            )
            for version, fraction in (("v2.3", 0.9), ("v2.1", 0.4), ("V2.3", 0.01))
            for id_ in sample_ids(transaction_ids, fraction)
        ],
        schemas.LABELS: [
            {"transaction_id": row["transaction_id"]}
            | sample_fields(
                is_confirmed_fraud=(1, *FLAGS),
                fraud_type=("takeover", "two\nlines", None),
                chargeback_amount=(Decimal("9.99"), None),
                label_date=tuple(
                    row["transaction_date"] + timedelta(days)
                    for days in (-1, 30, 31, 60, 90, 91)
                ),
            )
            for row in rng.sample(transactions, 250)
        ],
        schemas.MODELLING_FRAME: [
            frame_row(
                f"f{i}",
                rng.choice(CLUSTERED_TIMESTAMPS),
                rng.choice((sample_account(), f"solo{i}", sample_account())),
            )
            | sample_fields(
                is_fraud=(0, 0, 0, 1),
                transaction_hour=(4, 5, 8, 9, 17, 18, 22, 23, None),
                amount=(0.1, 0.1, 0.0, -20.0, 61.37, 3000.0, 7000.0, math.nan, None),
                credit_limit=(0, 5000, None),
                merchant_category=(
                    "unknown",
                    None,
                    f"new{i // 40}",
                    *EDGE_CASE_STRINGS,
                ),
                channel=("online", None),
                is_card_not_present=FLAGS,
                session_duration_sec=(0, 29, 30, 128, 640, None),
                typing_speed_wpm=(14.9, 15.0, 100.0, 130.0, math.nan, None),
                mouse_linearity_score=(0.3, math.nan),
                copy_paste_detected=FLAGS,
                login_attempt_count=(0, 1, 3, None),
                device_age_days=(6, 7, 900, None),
                os_type=(f"os{i}", "iOS", "iOS", "iOS", "iOS"),
                ip_risk_score=(60.0, 60.1, math.nan, None),
                vpn_proxy_detected=FLAGS,
                ext_risk_score=(0, 333, None),
                txn_count_24h=(0, 32, 160, None),
                distinct_merchants_24h=(0, 1, 3, None),
                amount_sum_24h=(0.0, 0.5, -3.0, math.nan),
                txn_count_1h=(0, 1, 5, None),
                amount_sum_1h=(0.0, 0.5, math.nan),
            )
            for i in range(400)
        ],
        schemas.PREDICTIONS: [
            {"transaction_id": f"p{i}", "model_name": model}
            | sample_fields(
                is_fraud=labels,
                probability=(
                    0.0,
                    0.3,
                    0.45,
                    0.5,
                    0.5,
                    1.0,
                    rng.randrange(60) / 59,
                    rng.random(),
                ),
                amount=(0.25, -40.0, 812.4, None),
            )
            for model, (labels, count) in MODELS.items()
            for i in range(count)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * 60
        rng.shuffle(rows)

    tables[schemas.ACCOUNTS] = [
        {"account_id": id_}
        | sample_fields(
            account_open_date=(
                date(2022, 12, 21),
                date(2024, 9, 21),
                date(2024, 11, 20),
                None,
            ),
            credit_limit=(Decimal(0), Decimal(1600), Decimal("999.99"), None),
            customer_segment=("mass", "mass", "hni", "Mass", None),
            account_age_days=(-3, 29, 30, 90, 365, 729, 730, None),
        )
        for id_ in ACCOUNT_IDS[:-3]
    ]
    tables[schemas.ACCOUNT_COUNTRIES] = [
        {"account_id": id_} | sample_fields(country_code=("US", "DE", None))
        for id_ in ACCOUNT_IDS
        if id_ != "acc5"
    ]
    return tables
