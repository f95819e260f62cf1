"""Batch job that applies the decision policy to scored transactions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.signals import booked_between
from txnrisk.operators import policy
from txnrisk.operators.outcomes import build_scored_outcomes, with_account_attributes
from txnrisk.operators.skew import find_hot_keys
from txnrisk.session import run_concurrently
from txnrisk.sources.sinks import replace_dates
from txnrisk.sources.skipping import build_range_filter
from txnrisk.sources.storage import checkpoint_as_table
from txnrisk.sources.warehouse import Warehouse

_DATE_COLUMN = "transaction_date"


def run_decisions(
    warehouse: Warehouse,
    output: str,
    version: str,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Write a model version's decisions, the analyst review queue and a daily summary, and return the summary.

    Only booking dates from `start` to `end` are overwritten. Labels are used in the summary but never affect decisions.
    """
    period_txns = warehouse.transactions.filter(booked_between(start, end))
    outcomes = build_scored_outcomes(
        period_txns,
        warehouse.model_scores.filter(build_range_filter(period_txns)),
        warehouse.labels,
        version,
    )
    enriched_outcomes = with_account_attributes(
        outcomes, warehouse.accounts, find_hot_keys(period_txns, "account_id")
    )
    decisions = checkpoint_as_table(
        policy.decide(enriched_outcomes, _DATE_COLUMN, "amount", "frauds")
    )
    tables = {
        "daily_summary": policy.daily_workload(decisions),
        "decisions": decisions.drop("amount", "frauds"),
        "review_queue": decisions.filter(F.col("decision") == "review").drop("frauds"),
    }
    write_tasks = [
        partial(replace_dates, df, f"{output}/{name}", _DATE_COLUMN, start, end)
        for name, df in tables.items()
    ]
    return run_concurrently(warehouse.spark, write_tasks)[0]
