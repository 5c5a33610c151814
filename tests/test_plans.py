"""Shape of the physical plans: no Cartesian products or nested-loop joins,
no row-at-a-time Python UDFs, and scans that read only the needed columns."""

import contextlib
import io

import pytest

from bookframe.plans import feed, quotes, research, trades
from conftest import sf_dir

JOBS = {
    "book_snapshots": feed.book_snapshots,
    "frame_rejects": feed.frame_rejects,
    "quote_metrics": quotes.quote_metrics,
    "sequence_audit": quotes.sequence_audit,
    "snapshot_freshness": quotes.snapshot_freshness,
    "training_samples": research.training_samples,
    "holdout_split": research.holdout_split,
    "trade_ledger": trades.trade_ledger,
    "position_cash": trades.position_cash,
    "fill_slippage": trades.fill_slippage,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pair_products_or_row_udfs(spark, name):
    plan = _plan(JOBS[name](spark, sf_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_quote_scan_is_pruned(spark):
    plan = _plan(quotes.spread_mid(spark, sf_dir("sf0.01")))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("sequence" in line and "bids" in line for line in schema_lines)
    top = _plan(trades.mark_price(spark, sf_dir("sf0.01")))
    read = [line for line in top.splitlines() if "ReadSchema" in line]
    assert read and not any("bid_volume" in line for line in read)
