"""Queries for accounts linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import device_links
from txnrisk.queries.sql_parts import DEVICE_USES_CTE, DEVICES_CTE, TRANSACTIONS_CTE
from txnrisk.sources.warehouse import Warehouse

_LINKS_CTE = f"""{TRANSACTIONS_CTE}, {DEVICES_CTE}, {DEVICE_USES_CTE},
sharing AS (
    SELECT * FROM (SELECT DISTINCT device_fingerprint_id, account_id FROM uses)
    QUALIFY count(*) OVER (PARTITION BY device_fingerprint_id) >= 3),
links AS (
    SELECT DISTINCT a.account_id, b.account_id AS linked FROM sharing a JOIN sharing b USING (device_fingerprint_id))"""


def mule_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential mule rings as connected components of accounts linked by shared devices."""
    warehouse = Warehouse(spark, data_dir)
    return device_links.mule_rings(warehouse.transactions, warehouse.devices)


MULE_RINGS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(origin, account_id) AS (
    SELECT account_id, account_id FROM sharing UNION SELECT origin, linked FROM reach JOIN links USING (account_id)),
members AS (SELECT account_id, min(origin) AS ring_id FROM reach GROUP BY account_id)
SELECT account_id, ring_id, ring_accounts, ring_devices
FROM members JOIN (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(DISTINCT device_fingerprint_id) AS ring_devices
    FROM members JOIN sharing USING (account_id) GROUP BY ring_id) USING (ring_id)"""


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum shared-device hop count from each reachable account to one that used a blacklisted device."""
    warehouse = Warehouse(spark, data_dir)
    return device_links.blacklist_link_distance(
        warehouse.transactions, warehouse.devices
    )


BLACKLIST_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
found(account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT DISTINCT t.account_id, 0, t.account_id FROM txns t JOIN devices USING (transaction_id)
    WHERE device_blacklisted = 1
    UNION ALL
    SELECT linked, min(hops) + 1, min(nearest_source) FROM found JOIN links USING (account_id)
    WHERE linked NOT IN (SELECT account_id FROM recurring.found) GROUP BY linked)
SELECT * FROM found"""


def approx_device_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the all-time distinct account count per device, as a low-cost check for shared devices."""
    warehouse = Warehouse(spark, data_dir)
    return device_links.approx_device_reach(warehouse.transactions, warehouse.devices)
