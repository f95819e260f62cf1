"""Tests for how often the rule flags scan the transactions table, and for consistent flags on edge-case rows."""

from datetime import date
from tests.tables import make_transaction, write_tables
from txnrisk.plans import features
from txnrisk.sources.schemas import DEVICES, TRANSACTIONS
from txnrisk.sources.sinks import replace_dates
from txnrisk.sources.warehouse import Warehouse

ROWS = [
    make_transaction("long ago", "2023-01-01 12:00", 5000),
    *[make_transaction("usual", "2024-06-01 12:00", 10)] * 2,
    make_transaction(
        "declined", "2024-06-02 12:00", 900, transaction_status="DECLINED"
    ),
    make_transaction("no status", "2024-06-03 12:00", 900, transaction_status=None),
    make_transaction("no amount", "2024-06-04 12:00") | {"amount": None},
    make_transaction("modest", "2024-06-10 12:00", 30, transaction_status="PENDING"),
    *[make_transaction("spike", "2024-06-20 12:00", 31, transaction_status="PENDING")]
    * 2,
    make_transaction("nobody before", "2024-06-01 12:00", 10, account=None),
    make_transaction("nobody", "2024-06-20 12:00", 900, account=None),
]


def create_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, write_tables(tmp_path / "data", {TRANSACTIONS: ROWS, DEVICES: []})
    )


def test_rule_flag_refresh_does_not_rescan_transactions_table(
    spark, tmp_path, monkeypatch
):
    warehouse = create_warehouse(spark, tmp_path)
    scanned_files = []

    def replace_dates_spy(flags_df, *args):
        scanned_files.append(
            set(flags_df.inputFiles()) & set(warehouse.transactions.inputFiles())
        )
        return replace_dates(flags_df, *args)

    monkeypatch.setattr(features, "replace_dates", replace_dates_spy)
    features.refresh_rule_flags(
        warehouse.transactions, warehouse.devices, str(tmp_path), date(2024, 6, 10)
    )

    assert scanned_files == [set()]
