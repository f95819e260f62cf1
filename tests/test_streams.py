"""Streaming results must match a single batch run, even with out-of-order rows across micro-batches and restarts."""

from datetime import date, datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.tables import make_transaction, values, write_tables
from txnrisk.queries.rules import RULE_FLAGS_SQL
from txnrisk.sources.schemas import (
    DEVICES,
    LABELS,
    MODELLING_FRAME,
    RISK_SCORES,
    SESSION_LINKS,
    SESSIONS,
    TRANSACTIONS,
)
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming import rules, watermarked

TABLES = generate_edge_case_tables()


@pytest.mark.parametrize(
    "rule",
    [
        watermarked.high_frequency,
        watermarked.high_frequency_with_backfill,
        watermarked.probe_then_large,
    ],
)
def test_watermark_evicts_expired_state(strained, tmp_path, rule):
    recent_rows = [
        make_transaction("tiny", datetime(2030, 1, 1), 1),
        make_transaction("large", datetime(2030, 1, 1), 900),
    ]
    data_dir = write_tables(
        tmp_path / "data", {TRANSACTIONS: TABLES[TRANSACTIONS] + recent_rows}
    )

    stream = rule(Warehouse(strained, data_dir), str(tmp_path / "output"))
    stream.result()

    assert (
        0
        < sum(
            operator["numRowsTotal"]
            for operator in stream.query.lastProgress["stateOperators"]
        )
        <= 10
    )
