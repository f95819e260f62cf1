from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import create_dataframe, make_transaction
from txnrisk.functions.times import DAY, HOUR
from txnrisk.operators.timeline import TIMESTAMP_COLUMN, in_padded_time_range
from txnrisk.sources.schemas import TRANSACTIONS
from txnrisk.sources.skipping import any_of
from txnrisk.streaming.incremental import Footprint


def test_merges_consecutive_days_into_one_predicate_and_keeps_late_day_separate(spark):
    start = datetime(2024, 1, 1)
    no_padding = timedelta(0)
    time_ranges = [
        (start + day * DAY + HOUR, start + day * DAY + 5 * HOUR)
        for day in (*range(20, 50), 3)
    ]
    hourly_transactions = create_dataframe(
        spark,
        TRANSACTIONS,
        [make_transaction(str(hour), start + hour * HOUR) for hour in range(60 * 24)],
    )

    predicate = Footprint(F.lit(True), time_ranges).near(no_padding, DAY)

    assert str(predicate).count(TIMESTAMP_COLUMN) == 2 * str(
        in_padded_time_range(time_ranges[0], no_padding, DAY)
    ).count(TIMESTAMP_COLUMN)
    assert_same_rows(
        hourly_transactions.filter(predicate),
        hourly_transactions.filter(
            any_of(
                [
                    in_padded_time_range(time_range, no_padding, DAY)
                    for time_range in time_ranges
                ]
            )
        ),
    )
