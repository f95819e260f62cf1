import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tables import index_by_key
from txnrisk.operators.ordering import (
    quantile,
    compute_cumulative_value_counts,
    with_running_totals,
    ntile_from_position,
)
from txnrisk.session import create_small_dataframe


def test_running_totals_match_window_function(strained):
    team = F.when(F.col("id") % 5 > 1, "large").when(F.col("id") % 5 == 1, "small")
    df = strained.range(500).select(
        "id", team.alias("team"), (F.col("id") % 13 - 4).alias("points")
    )
    team_window = Window.partitionBy("team")

    actual_df = with_running_totals(df, ["team"], [F.desc("id")], ["points"])

    running_total = F.sum("points").over(team_window.orderBy(F.desc("id")))
    expected_df = df.withColumns(
        {
            "running_points": running_total,
            "total_points": F.sum("points").over(team_window),
        }
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("size", "tiles"), [(23, [3, 3, 3] + [2] * 7), (20, [2] * 10), (4, [1] * 4)]
)
def test_ntile_assigns_remainder_to_first_buckets(spark, size, tiles):
    buckets = [
        row[0]
        for row in spark.range(size)
        .select(ntile_from_position(F.col("id"), F.lit(size), 10))
        .collect()
    ]

    assert buckets == sorted(buckets)
    assert Counter(buckets) == dict(enumerate(tiles, start=1))


def test_quantile_interpolation_matches_numpy(strained):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "tied": [rng.choice((0.0, 0.0, 0.0, 7.5)) for _ in range(300)],
        "spread": [rng.gauss(0, 100) for _ in range(402)],
    }
    records = [
        {"name": name, "value": value}
        for name, group in groups.items()
        for value in (*group, None)
    ]
    counts_df = compute_cumulative_value_counts(
        create_small_dataframe(strained, records, "name string, value double"), ["name"]
    )

    actual = index_by_key(
        counts_df.groupBy("name").agg(
            F.array([quantile(k, 10) for k in range(11)]).alias("deciles")
        ),
        "name",
    )

    for name, group in groups.items():
        assert actual[name].deciles == pytest.approx(
            np.quantile(group, np.linspace(0, 1, 11))
        )
