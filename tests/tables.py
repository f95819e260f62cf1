"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txnrisk.sources.schemas import Table


def make_transaction(
    id_: str,
    at: str | datetime,
    amount: str | int = 10,
    account: str = "A",
    **others: object,
) -> dict:
    """Build a settled transaction record, posted at its transaction timestamp."""
    at = datetime.fromisoformat(at) if isinstance(at, str) else at
    return {
        "transaction_id": id_,
        "account_id": account,
        "transaction_timestamp": at,
        "transaction_date": at.date(),
        "amount": Decimal(amount),
        "transaction_status": "SETTLED",
        "posted_at": at,
    } | others


def frame_row(
    id_: str,
    at: str = "2024-03-01 12:00",
    account: str = "A",
    is_fraud: int = 0,
    **others: object,
) -> dict:
    at = datetime.fromisoformat(at)
    key_fields = {
        "transaction_id": id_,
        "account_id": account,
        "transaction_timestamp": at,
    }
    return key_fields | {"transaction_date": at.date(), "is_fraud": is_fraud} | others


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), table.schema)


def write_tables(warehouse_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> str:
    """Append a Parquet file to each given table and return the warehouse directory."""
    for table, rows in tables.items():
        table_dir = warehouse_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
        pq.write_table(_to_arrow(table, rows), table_dir / ".incoming")
        (table_dir / ".incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(warehouse_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def index_by_key(df: DataFrame, key: str = "transaction_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _to_arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
