"""Link analysis of accounts that share devices.

Accounts and devices form a bipartite graph, so a device with a million accounts needs only a million edges and account
pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.graph import connected_components, find_nearest_sources
from txnrisk.operators.patterns import (
    DEVICE_COLUMN,
    DEFAULT_RULE_SETTINGS,
    join_device_fingerprints,
)
from txnrisk.operators.skew import find_hot_keys, salted_join
from txnrisk.operators.timeline import TIMESTAMP_COLUMN
from txnrisk.sources.storage import checkpoint

_ACCOUNT_NODE_PREFIX = "a"
_DEVICE_NODE_PREFIX = "d"


def mule_rings(
    transactions: DataFrame,
    devices: DataFrame,
    min_accounts: int = DEFAULT_RULE_SETTINGS.shared_by_accounts,
) -> DataFrame:
    """Assign each account that uses a shared device to a ring: its connected component in the shared-device graph."""
    nodes_df = connected_components(
        _build_shared_device_edges(transactions, devices, min_accounts)
    )
    nodes_df = nodes_df.select(
        "component", _extract_account_id("node").alias("account_id")
    )
    rings_df = nodes_df.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        F.count("account_id").alias("ring_accounts"),
        F.count_if(F.col("account_id").isNull()).alias("ring_devices"),
    )
    accounts_df = nodes_df.filter(F.col("account_id").isNotNull())
    return salted_join(
        accounts_df,
        rings_df,
        find_hot_keys(accounts_df, "component"),
        spread_by="account_id",
    ).drop("component")


def blacklist_link_distance(
    transactions: DataFrame,
    devices: DataFrame,
    min_accounts: int = DEFAULT_RULE_SETTINGS.shared_by_accounts,
) -> DataFrame:
    """Count the shared-device hops from each account to the nearest account that used a blacklisted device."""
    blacklisted_df = devices.filter(F.col("device_blacklisted") == 1)
    sources_df = transactions.join(blacklisted_df, "transaction_id", "left_semi")
    nearest_df = find_nearest_sources(
        _build_shared_device_edges(transactions, devices, min_accounts),
        sources_df.select(
            _make_node_id(_ACCOUNT_NODE_PREFIX, "account_id").alias("node")
        ),
    )
    return nearest_df.filter(F.col("node").startswith(_ACCOUNT_NODE_PREFIX)).select(
        _extract_account_id("node").alias("account_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        _extract_account_id("source").alias("nearest_source"),
    )


def approx_device_reach(
    transactions: DataFrame, devices: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct accounts per device, with a standard error under 1% by default.

    HyperLogLog sketches take only a few bytes for the many low-cardinality devices, whereas
    `approx_count_distinct` would allocate its full set of registers for each of them.
    """
    account_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("account_id"), sketch_bits)
    )
    return (
        join_device_fingerprints(transactions, devices)
        .groupBy(DEVICE_COLUMN)
        .agg(
            F.min(TIMESTAMP_COLUMN).alias("first_seen"),
            F.max(TIMESTAMP_COLUMN).alias("last_seen"),
            account_count.alias("approx_accounts"),
        )
    )


def _build_shared_device_edges(
    transactions: DataFrame, devices: DataFrame, min_accounts: int
) -> DataFrame:
    device_accounts_df = checkpoint(
        join_device_fingerprints(transactions, devices)
        .select(DEVICE_COLUMN, "account_id")
        .distinct()
    )
    shared_devices_df = (
        device_accounts_df.groupBy(DEVICE_COLUMN)
        .count()
        .filter(F.col("count") >= min_accounts)
    )
    return salted_join(
        device_accounts_df,
        shared_devices_df,
        find_hot_keys(device_accounts_df, DEVICE_COLUMN),
        "left_semi",
        spread_by="account_id",
    ).select(
        _make_node_id(_ACCOUNT_NODE_PREFIX, "account_id").alias("node"),
        _make_node_id(_DEVICE_NODE_PREFIX, DEVICE_COLUMN).alias("neighbour"),
    )


def _make_node_id(prefix: str, id_col: str) -> Column:
    return F.concat(F.lit(prefix), id_col)


def _extract_account_id(node_col: str) -> Column:
    """Extract the account id from a node id, returning null for device nodes."""
    return F.when(
        F.col(node_col).startswith(_ACCOUNT_NODE_PREFIX),
        F.substr(node_col, F.lit(len(_ACCOUNT_NODE_PREFIX) + 1)),
    )
