"""Schema definitions for all input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def require_columns(
    schema: StructType, columns: Iterable[str], input_name: str
) -> None:
    missing = [name for name in columns if name not in schema.names]
    if missing:
        raise SchemaError(f"{input_name} lacks the columns: {', '.join(missing)}")


@dataclass(frozen=True)
class Table:
    """An input table definition. Delivery is at-least-once, so rows with the same `key` are exact duplicates."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
        require_columns(actual_schema, self.schema.names, self.name)
        type_mismatches = [
            f"{field.name} is {actual_schema[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
            for field in self.schema
            if actual_schema[field.name].dataType != field.dataType
        ]
        if type_mismatches:
            raise SchemaError(
                f"{self.name} has columns of the wrong type: {'; '.join(type_mismatches)}"
            )


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRANSACTIONS = Table(
    "card_transactions",
    ("transaction_id",),
    _build_schema(
        transaction_id=STRING,
        account_id=STRING,
        transaction_timestamp=TIMESTAMP,
        transaction_date=DATE,
        amount=MONEY,
        merchant_category_code=STRING,
        channel=STRING,
        is_card_not_present=INT,
        merchant_id=STRING,
        merchant_country=STRING,
        transaction_status=STRING,
        posted_at=TIMESTAMP,
    ),
)

ACCOUNTS = Table(
    "card_accounts",
    ("account_id",),
    _build_schema(
        account_id=STRING,
        account_open_date=DATE,
        credit_limit=MONEY,
        customer_segment=STRING,
        prior_dispute_count=INT,
        account_age_days=INT,
    ),
)

ACCOUNT_COUNTRIES = Table(
    "account_country",
    ("account_id",),
    _build_schema(account_id=STRING, country_code=STRING),
)

SESSION_LINKS = Table(
    "session_txn_mapping",
    ("transaction_id",),
    _build_schema(transaction_id=STRING, session_id=STRING),
)

SESSIONS = Table(
    "session_features",
    ("session_id",),
    _build_schema(
        session_id=STRING,
        session_duration_seconds=INT,
        typing_speed_wpm=DOUBLE,
        typing_rhythm_consistency_score=DOUBLE,
        mouse_linearity_score=DOUBLE,
        copy_paste_event_count=INT,
        login_attempt_count=INT,
        idle_time_ratio=DOUBLE,
        hesitation_score=DOUBLE,
    ),
)

DEVICES = Table(
    "device_profiling",
    ("transaction_id",),
    _build_schema(
        transaction_id=STRING,
        account_id=STRING,
        device_fingerprint_id=STRING,
        device_type=STRING,
        os_type=STRING,
        browser_type=STRING,
        device_age_days=INT,
        ip_risk_score=DOUBLE,
        vpn_proxy_detected=INT,
        tor_exit_node_detected=INT,
        ip_country_code=STRING,
        geo_ip_mismatch=INT,
        device_blacklisted=INT,
        true_ip_address=STRING,
    ),
)

RISK_SCORES = Table(
    "risk_scores",
    ("transaction_id", "score_date"),
    _build_schema(
        transaction_id=STRING,
        score_date=DATE,
        composite_risk_score=INT,
        identity_risk_indicator=INT,
        network_risk_indicator=INT,
        velocity_risk_indicator=INT,
    ),
)

MODEL_SCORES = Table(
    "model_scores",
    ("transaction_id", "model_version"),
    _build_schema(transaction_id=STRING, model_version=STRING, model_score=INT),
)

LABELS = Table(
    "confirmed_fraud_labels",
    ("transaction_id",),
    _build_schema(
        transaction_id=STRING,
        is_confirmed_fraud=INT,
        fraud_type=STRING,
        chargeback_amount=MONEY,
        label_date=DATE,
    ),
)

WAREHOUSE_TABLES = (
    TRANSACTIONS,
    ACCOUNTS,
    ACCOUNT_COUNTRIES,
    SESSION_LINKS,
    SESSIONS,
    DEVICES,
    RISK_SCORES,
    MODEL_SCORES,
    LABELS,
)

MODELLING_FRAME = Table(
    "training_frame",
    ("transaction_id",),
    _build_schema(
        transaction_id=STRING,
        account_id=STRING,
        transaction_timestamp=TIMESTAMP,
        transaction_date=DATE,
        transaction_hour=INT,
        is_weekend=INT,
        is_night_transaction=INT,
        amount=DOUBLE,
        credit_limit=INT,
        amount_to_limit_ratio=DOUBLE,
        merchant_category=STRING,
        channel=STRING,
        is_card_not_present=INT,
        session_duration_sec=INT,
        typing_speed_wpm=DOUBLE,
        mouse_linearity_score=DOUBLE,
        copy_paste_detected=INT,
        login_attempt_count=INT,
        device_fingerprint=STRING,
        device_age_days=INT,
        known_device=INT,
        os_type=STRING,
        ip_risk_score=DOUBLE,
        vpn_proxy_detected=INT,
        ext_risk_score=INT,
        txn_count_24h=LONG,
        distinct_merchants_24h=LONG,
        amount_sum_24h=DOUBLE,
        account_age_days=INT,
        prior_disputes=INT,
        geo_mismatch=INT,
        is_fraud=INT,
        txn_count_1h=LONG,
        amount_sum_1h=DOUBLE,
    ),
)

CSV_LINES = Table(
    "training_csv_lines",
    ("line_id",),
    _build_schema(line_id=LONG, file_name=STRING, line_text=STRING),
)

PREDICTIONS = Table(
    "evaluation_input",
    ("transaction_id", "model_name"),
    _build_schema(
        transaction_id=STRING,
        model_name=STRING,
        probability=DOUBLE,
        is_fraud=INT,
        amount=DOUBLE,
    ),
)
