import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.tables import index_by_key
from txnrisk.operators import device_links, graph
from txnrisk.queries.device_links import approx_device_reach
from txnrisk.session import create_small_dataframe

RNG = random.Random(3)
STAR_EDGES = [("hub", f"spoke{n}") for n in range(150)]
RANDOM_EDGES = [(f"n{RNG.randrange(60)}", f"n{RNG.randrange(60)}") for _ in range(50)]


def make_chain_edges(length: int) -> list[tuple[str, str]]:
    return [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(length)]


def create_edges_df(spark, edges):
    return create_small_dataframe(
        spark,
        [{"node": a, "neighbour": b} for a, b in edges],
        "node string, neighbour string",
    )


def distances_from(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handles_long_chains_and_hubs(strained):
    edges = make_chain_edges(600) + STAR_EDGES + RANDOM_EDGES + [("spoke1", "c0300")]

    nodes_by_component = defaultdict(set)
    for row in index_by_key(
        graph.connected_components(create_edges_df(strained, edges)), "node"
    ).values():
        nodes_by_component[row.component].add(row.node)

    assert set().union(*nodes_by_component.values()) == {
        node for a, b in edges if a != b for node in (a, b)
    }
    for component in nodes_by_component.values():
        assert component == distances_from(min(component), edges).keys()


def test_connected_components_ignores_self_loops(spark):
    assert graph.connected_components(
        create_edges_df(spark, [("self", "self")])
    ).isEmpty()


@pytest.mark.parametrize(("chain_length", "plain_passes"), [(14, 24), (600, 0)])
def test_finds_nearest_source_and_breaks_ties_by_smallest_id(
    strained, monkeypatch, chain_length, plain_passes
):
    monkeypatch.setattr(graph, "_MAX_BROADCAST_FRONTIER", 5)
    monkeypatch.setattr(graph, "_PASSES_BEFORE_SHORTCUTS", plain_passes)
    edges = make_chain_edges(chain_length) + STAR_EDGES + RANDOM_EDGES
    sources = ["c0000", "c0008", "c0400", "spoke7", "spoke3", "n1", "n2", "alone"]

    result_df = graph.find_nearest_sources(
        create_edges_df(strained, edges),
        create_edges_df(strained, [(node, None) for node in sources]),
    )

    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in distances_from(source, edges).items():
            candidates_by_node[node].append((distance, source))
    nearest = {
        node: (row.distance, row.source)
        for node, row in index_by_key(result_df, "node").items()
    }
    assert nearest == {
        node: min(candidates) for node, candidates in candidates_by_node.items()
    }


def test_approx_device_reach_is_close_to_exact_count(spark, sample_dir):
    expected = run_sql(
        """SELECT device_fingerprint_id, min(transaction_timestamp), max(transaction_timestamp),
            count(DISTINCT t.account_id)
        FROM card_transactions t JOIN device_profiling USING (transaction_id)
        WHERE device_fingerprint_id IS NOT NULL GROUP BY ALL""",
        sample_dir,
    )

    actual = index_by_key(
        approx_device_reach(spark, sample_dir), "device_fingerprint_id"
    )

    assert len(actual) == expected.num_rows
    for device_id, first_seen, last_seen, account_count in (
        row.values() for row in expected.to_pylist()
    ):
        assert tuple(actual[device_id]) == (
            device_id,
            first_seen,
            last_seen,
            pytest.approx(account_count, rel=0.05),
        )


def test_approx_device_reach_is_accurate_at_high_cardinality(spark):
    ids_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("transaction_id")
    )
    transaction_columns = {
        "account_id": F.col("transaction_id"),
        "transaction_timestamp": F.localtimestamp(),
        "amount": F.lit(1),
    }
    single_device_df = ids_df.withColumn("device_fingerprint_id", F.lit(""))

    reach_df = device_links.approx_device_reach(
        ids_df.withColumns(transaction_columns), single_device_df
    )

    assert reach_df.first().approx_accounts == pytest.approx(200_000, rel=0.03)
