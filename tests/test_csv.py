import csv
import math
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import create_dataframe, index_by_key, frame_row, values
from txnrisk.plans.preparation import load_csv_lines, read_lines
from txnrisk.queries.preparation import load_training_csv
from txnrisk.sources.csv import read_frame_csv, validate_lines, write_frame_csv
from txnrisk.sources.schemas import CSV_LINES, MODELLING_FRAME
from txnrisk.sources.warehouse import Warehouse

COLUMN_NAMES = MODELLING_FRAME.schema.names
HEADER = ",".join(COLUMN_NAMES)


def line(**fields: str) -> str:
    return ",".join(
        ({"transaction_id": "t", "is_fraud": "0"} | fields).get(name, "")
        for name in COLUMN_NAMES
    )


VALID_FIELDS = [
    ("channel", '" a,""b"" "', ' a,"b" '),
    ("channel", '""', None),
    ("channel", '"' + 'x""' * 50_000 + '"', 'x"' * 50_000),
    ("channel", "\U0001f600 \\", "\U0001f600 \\"),
    ("amount", "-.5e1", -5.0),
    ("amount", '"+7."', 7.0),
    ("amount_sum_1h", "2.5\r", 2.5),
    ("credit_limit", "1.0", 1),
    ("credit_limit", "1.25E2", 125),
    ("credit_limit", "1200e-2", 12),
    ("credit_limit", "-0.000e-9", 0),
    ("credit_limit", "-2147483648", -(2**31)),
    ("txn_count_1h", "9223372036854775807.0", 2**63 - 1),
    ("is_fraud", "1.0", 1),
    ("transaction_date", "2024-02-29", date(2024, 2, 29)),
    ("transaction_timestamp", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
]
# These values and lines are synthetic and intentionally malformed.
INVALID_FIELDS = {
    "amount": [
        " 1",
        "1 ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        ".",
        "-",
        "1e",
        '"1,204.50"',
        "١",
    ],
    "credit_limit": [
        "1.5",
        "1.000000000000000000000001",
        "2147483648",
        "15e-1",
        "1e99999999999",
        "1e-99999999999",
    ],
    "txn_count_1h": ["9223372036854775808"],
    "transaction_date": [
        "2023-02-29",
        "2024-1-05",
        "31/12/2024",
        "0000-01-01",
        "2024-01-05 00:00:00",
    ],
    "transaction_timestamp": [
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-04-31 10:00:00",
    ],
}
MALFORMED_LINES = {
    line(channel='"cut off'): "unclosed or stray quote",
    line(channel='in"side'): "unclosed or stray quote",
    line(amount_sum_1h='"1"2'): "unclosed or stray quote",
    line() + ',"': "unclosed or stray quote",
    line() + ",": "35 fields instead of 34",
    "t,a": "2 fields instead of 34",
    line(transaction_id=""): "no transaction_id",
    line(is_fraud="2"): "label is neither 0 nor 1",
    line(is_fraud=""): "label is neither 0 nor 1",
} | {
    line(**{name: text}): f"unreadable {name}"
    for name, texts in INVALID_FIELDS.items()
    for text in texts
}


def collect_validated_lines(spark, texts):
    lines = [
        {"line_id": line_id, "file_name": "f", "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    return sorted(
        validate_lines(
            create_dataframe(spark, CSV_LINES, lines).repartition(2)
        ).collect()
    )


def test_parses_valid_edge_case_fields(strained):
    actual = collect_validated_lines(
        strained, [line(**{name: text}) for name, text, _ in VALID_FIELDS]
    )

    assert [
        (row.outcome, row[name]) for row, (name, _, _) in zip(actual, VALID_FIELDS)
    ] == [("good", value) for _, _, value in VALID_FIELDS]


def test_rejects_malformed_lines_with_reason(spark):
    assert {
        row.line_text: row.reason
        for row in collect_validated_lines(spark, MALFORMED_LINES)
        if row.outcome == "bad"
    } == MALFORMED_LINES


def test_headers_and_empty_lines_are_skipped(spark):
    actual = collect_validated_lines(
        spark, ["", "\r", HEADER, HEADER + "\r", '"transaction_id",x']
    )

    assert {row.outcome for row in actual} == {"skipped"}


def parse_with_python(text: str) -> tuple | None:
    def parse_integer(field: str) -> int:
        if Decimal(field) != int(Decimal(field)):
            raise ValueError(field)
        return int(Decimal(field))

    parsers = {
        "string": str,
        "double": float,
        "integer": parse_integer,
        "long": parse_integer,
        "date": date.fromisoformat,
        "timestamp_ntz": lambda field: datetime.strptime(field, "%Y-%m-%d %H:%M:%S"),
    }
    try:
        fields = zip(
            MODELLING_FRAME.schema, next(csv.reader([text], strict=True)), strict=True
        )
        record = {
            column.name: parsers[column.dataType.typeName()](raw) if raw else None
            for column, raw in fields
        }
    except (csv.Error, ValueError, InvalidOperation):
        return None
    all_finite = all(
        math.isfinite(value) for value in record.values() if isinstance(value, float)
    )
    return (
        tuple(record.values())
        if all_finite and record["transaction_id"] and record["is_fraud"] in (0, 1)
        else None
    )


def test_loaded_sample_extracts_match_python_parser(spark, sample_dir):
    parsed = {
        row.line_id: parse_with_python(row.line_text)
        for row in Warehouse(spark, sample_dir).csv_lines.collect()
    }

    loaded = index_by_key(load_training_csv(spark, sample_dir), "line_id")

    assert {line_id: row[1:] for line_id, row in loaded.items()} == {
        line_id: row for line_id, row in parsed.items() if row
    }


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    extracts_dir = tmp_path / "extracts"
    output_dir = str(tmp_path / "loaded")
    extracts_dir.mkdir()
    (extracts_dir / "a.csv").write_text(
        "\n".join(
            [HEADER, *(line(transaction_id=f"a{n}") for n in range(2, 60)), "bad"]
        )
    )
    load_csv_lines(read_lines(spark, str(extracts_dir)), output_dir)
    (extracts_dir / "b.csv").write_text(
        "\r\n".join([HEADER, line(transaction_id="b2"), ""])
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    loaded = load_csv_lines(
        read_lines(small_partition_session, str(extracts_dir)), output_dir
    )

    expected = [(2, "b2"), *((line_id, f"a{line_id}") for line_id in range(2, 60))]
    assert sorted(values(loaded, "line_id", "transaction_id")) == sorted(expected)
    ((file_name, *rest),) = values(spark.read.parquet(f"{output_dir}/quarantine"))
    assert file_name.endswith("a.csv")
    assert rest == [60, "1 fields instead of 34", "bad"]


def test_csv_round_trip_preserves_values(strained, awkward_dir, tmp_path):
    extra_rows = [
        frame_row(
            "fraction",
            "2024-03-10 02:30:00.25",
            channel="two\nlines",
            os_type="back\\slash\\",
        )
    ]
    df = Warehouse(strained, awkward_dir).modelling_frame.union(
        create_dataframe(strained, MODELLING_FRAME, extra_rows)
    )

    write_frame_csv(df, str(tmp_path / "frame.csv"))

    actual = read_frame_csv(
        strained, str(tmp_path / "frame.csv"), line_breaks_in_fields=True
    )
    assert_same_rows(
        actual, df.withColumn("credit_limit", F.col("credit_limit").cast("double"))
    )


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text(
        HEADER.replace("amount,", "total,") + "\n" + line()
    )

    with pytest.raises(Exception, match="header does not conform"):
        read_frame_csv(spark, str(tmp_path / "other.csv")).collect()
