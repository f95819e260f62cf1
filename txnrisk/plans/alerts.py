"""Jobs that generate alerts and investigation leads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from txnrisk.operators import device_links, rules
from txnrisk.operators.patterns import DEFAULT_RULE_SETTINGS, RuleSettings
from txnrisk.sources.sinks import write_tables
from txnrisk.sources.warehouse import Warehouse


def run_velocity_rules(
    warehouse: Warehouse,
    output: str,
    as_of: datetime,
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Write each rule's alerts as of a timestamp, and return the entities that triggered each rule.

    Every alert table is partitioned by `as_of`, so reruns do not duplicate alerts. Shared devices are written twice:
    as alerts listing all their accounts in one column, and as one row per account, from which the alert subjects are
    derived.
    """
    rule_args = warehouse.transactions, warehouse.devices, as_of, settings
    tables = rules.all_rules(*rule_args) | {
        "shared_device_accounts": partial(rules.shared_device_accounts, *rule_args)
    }
    written_tables = write_tables(warehouse.spark, tables, output, as_of=as_of)
    return rules.alert_subjects(
        written_tables | {"shared_device": written_tables["shared_device_accounts"]}
    )


def run_device_link_analysis(warehouse: Warehouse, output: str) -> DataFrame:
    """Write the shared-device link analysis tables for investigators, and return the mule rings."""
    analyses = {
        "mule_rings": device_links.mule_rings,
        "blacklist_link_distance": device_links.blacklist_link_distance,
        "device_reach": device_links.approx_device_reach,
    }
    tables = {
        name: partial(analysis_fn, warehouse.transactions, warehouse.devices)
        for name, analysis_fn in analyses.items()
    }
    return write_tables(warehouse.spark, tables, output)["mule_rings"]
