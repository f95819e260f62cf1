import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.times import DAY, HOUR, MICROSECOND
from txnrisk.operators.skew import find_hot_keys
from txnrisk.operators.timeline import (
    TIMESTAMP_COLUMN,
    TrailingMeasure,
    _with_time_buckets,
    pair_consecutive_rows,
    with_trailing_measures,
)
from txnrisk.session import create_small_dataframe

SCHEMA = f"transaction_id string, owner string, {TIMESTAMP_COLUMN} timestamp_ntz, cents long, shop string"
NEW_YEAR = datetime(2024, 1, 1)
MEASURES = [
    TrailingMeasure("cents_2h", "cents", 2 * HOUR),
    TrailingMeasure("cents_1d", "cents", DAY),
    TrailingMeasure("shops_2h", "shop", 2 * HOUR, distinct=True),
    TrailingMeasure("shops_5h", "shop", 5 * HOUR, distinct=True),
]


def events(start: datetime, hours: float, count: int = 600) -> list[dict]:
    """Generate events skewed towards two owners, on a five-minute grid so that many fall on window boundaries."""
    rng = random.Random(hours)
    return [
        {
            "transaction_id": f"t{i}",
            "owner": rng.choice(("hot", "hot", "hot", "warm", f"cold{i % 9}")),
            TIMESTAMP_COLUMN: start
            + timedelta(
                minutes=rng.randrange(0, int(hours * 60), 5),
                microseconds=rng.randrange(2),
            ),
            "cents": rng.choice((None, -5, 1, 250)),
            "shop": rng.choice((None, "usual", f"shop{rng.randrange(40)}")),
        }
        for i in range(count)
    ]


EVENT_DISTRIBUTIONS = {
    "steady": events(datetime(2024, 3, 9), hours=60),
    "one burst": events(datetime(2024, 3, 9, 9, 50), hours=0.5),
    "on the hour": [
        row | {TIMESTAMP_COLUMN: row[TIMESTAMP_COLUMN].replace(minute=0, microsecond=0)}
        for row in events(NEW_YEAR, hours=40)
    ],
    "across 1970": events(datetime(1969, 12, 31, 18), hours=14),
}


@pytest.mark.parametrize("closed", [False, True])
@pytest.mark.parametrize("shape", EVENT_DISTRIBUTIONS)
def test_trailing_measures_match_brute_force(strained, shape, closed):
    rows = EVENT_DISTRIBUTIONS[shape]
    events_df = create_small_dataframe(strained, rows + rows[:50], SCHEMA)
    hot_keys = find_hot_keys(events_df, "owner")
    assert hot_keys

    actual = {
        row.transaction_id: row
        for row in with_trailing_measures(
            events_df, hot_keys, MEASURES, closed
        ).collect()
    }

    assert len(actual) == len(rows)
    for row in rows:
        for measure in MEASURES:
            window_values = [
                other[measure.column]
                for other in rows
                if other["owner"] == row["owner"]
                and other[measure.column] is not None
                and (
                    row[TIMESTAMP_COLUMN] - measure.span
                    <= other[TIMESTAMP_COLUMN]
                    < row[TIMESTAMP_COLUMN]
                    or closed
                    and other[TIMESTAMP_COLUMN] == row[TIMESTAMP_COLUMN]
                )
            ]
            assert actual[row["transaction_id"]][measure.name] == (
                len(set(window_values)) if measure.distinct else sum(window_values)
            )


@pytest.mark.parametrize("shape", EVENT_DISTRIBUTIONS)
def test_consecutive_pairs_are_ordered_by_timestamp_then_id(strained, shape):
    rows = EVENT_DISTRIBUTIONS[shape]
    events_df = create_small_dataframe(strained, rows + rows[:50], SCHEMA)

    pairs = pair_consecutive_rows(
        events_df, find_hot_keys(events_df, "owner")
    ).collect()

    sorted_rows = sorted(
        rows,
        key=lambda row: (row["owner"], row[TIMESTAMP_COLUMN], row["transaction_id"]),
    )
    expected = [
        (a["transaction_id"], b["transaction_id"])
        for a, b in pairwise(sorted_rows)
        if a["owner"] == b["owner"]
    ]
    assert sorted(
        (pair.first.transaction_id, pair.second.transaction_id) for pair in pairs
    ) == sorted(expected)


@pytest.mark.parametrize("seconds_apart", [0.01, 20])
def test_time_buckets_split_hot_key_for_bursty_and_steady_traffic(spark, seconds_apart):
    events_df = (
        spark.range(20_000)
        .select(F.lit("hot"), F.col("id") * int(seconds_apart * 1e6))
        .toDF("owner", "_at")
    )

    bucketed_df = _with_time_buckets(events_df, "owner", HOUR // MICROSECOND)

    assert (
        max(row["count"] for row in bucketed_df.groupBy("_lane").count().collect())
        < 3_000
    )
    assert bucketed_df.select("_cell").distinct().count() < 3_000
