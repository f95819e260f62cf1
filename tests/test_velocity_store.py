"""Tests that the velocity store reads each batch from its source once, regardless of the batch's contents."""

from datetime import datetime
from tests.tables import create_dataframe, index_by_key, make_transaction
from txnrisk.plans import features
from txnrisk.sources.schemas import TRANSACTIONS

NOON = datetime(2024, 6, 1, 12)


def test_merge_reads_each_source_batch_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    rows = [
        make_transaction("first", NOON),
        make_transaction("late", "2024-06-01 11:30"),
    ]
    batches = [
        create_dataframe(spark, TRANSACTIONS, [row]).mapInArrow(
            count_rows_read, TRANSACTIONS.schema
        )
        for row in rows
    ]

    merged_by_id = index_by_key(features.merge_velocity(spark, str(tmp_path), batches))

    assert {txn_id: row.txn_count_1h for txn_id, row in merged_by_id.items()} == {
        "first": 1,
        "late": 0,
    }
    assert rows_read.value == len(rows)


def test_merge_keeps_one_row_per_transaction_with_duplicates_nulls_and_empty_batch(
    spark, tmp_path
):
    rows = [
        *[make_transaction("twice", "2024-06-01 11:30", 7)] * 2,
        make_transaction("after", NOON, merchant_id="shop"),
        make_transaction("nobody", NOON, account=None),
        make_transaction("timeless", NOON, account="B", transaction_timestamp=None),
    ]
    batches = [create_dataframe(spark, TRANSACTIONS, batch) for batch in (rows, [])]

    merged_by_id = index_by_key(features.merge_velocity(spark, str(tmp_path), batches))

    totals = {
        txn_id: (row.txn_count_1h, row.amount_sum_1h, row.distinct_merchants_24h)
        for txn_id, row in merged_by_id.items()
    }
    assert totals == {
        "twice": (0, 0, 0),
        "after": (1, 7, 0),
        "nobody": (0, 0, 0),
        "timeless": (0, 0, 0),
    }
