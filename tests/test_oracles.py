"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from bookframe.plans import quotes, research, trades
from conftest import sf_dir

CASES = {
    "top_of_book": (quotes.top_of_book, quotes.TOP_OF_BOOK_SQL),
    "spread_mid": (quotes.spread_mid, quotes.SPREAD_MID_SQL),
    "crossed_books": (quotes.crossed_books, quotes.CROSSED_BOOKS_SQL),
    "snapshot_rate": (quotes.snapshot_rate, quotes.SNAPSHOT_RATE_SQL),
    "spread_stats_hourly": (quotes.spread_stats_hourly, quotes.SPREAD_STATS_HOURLY_SQL),
    "spread_regime_report": (quotes.spread_regime_report, quotes.SPREAD_REGIME_SQL),
    "sequence_audit": (quotes.sequence_audit, quotes.SEQUENCE_AUDIT_SQL),
    "weighted_mid": (quotes.weighted_mid, quotes.WEIGHTED_MID_SQL),
    "quote_metrics": (quotes.quote_metrics, quotes.QUOTE_METRICS_SQL),
    "depth_pad": (quotes.depth_pad, quotes.DEPTH_PAD_SQL),
    "reference_price": (quotes.reference_price, quotes.REFERENCE_PRICE_SQL),
    "snapshot_quality": (quotes.snapshot_quality, quotes.SNAPSHOT_QUALITY_SQL),
    "symbol_daily_summary": (quotes.symbol_daily_summary, quotes.SYMBOL_DAILY_SUMMARY_SQL),
    "snapshot_freshness": (quotes.snapshot_freshness, quotes.SNAPSHOT_FRESHNESS_SQL),
    "mark_price": (trades.mark_price, trades.MARK_PRICE_SQL),
    "order_quote_asof": (trades.order_quote_asof, trades.ORDER_QUOTE_ASOF_SQL),
    "trade_ledger": (trades.trade_ledger, trades.TRADE_LEDGER_SQL),
    "mark_to_market_pnl": (trades.mark_to_market_pnl, trades.MARK_TO_MARKET_PNL_SQL),
    "event_timeline": (trades.event_timeline, trades.EVENT_TIMELINE_SQL),
    "position_cash": (trades.position_cash, trades.POSITION_CASH_SQL),
    "order_validation": (trades.order_validation, trades.ORDER_VALIDATION_SQL),
    "fill_slippage": (trades.fill_slippage, trades.FILL_SLIPPAGE_SQL),
    "sample_counts": (research.sample_counts, research.SAMPLE_COUNTS_SQL),
    "holdout_split": (research.holdout_split, research.HOLDOUT_SPLIT_SQL),
    "holdout_split_by_symbol": (research.holdout_split_by_symbol, research.HOLDOUT_SPLIT_BY_SYMBOL_SQL),
    "walk_forward_split": (research.walk_forward_split, research.WALK_FORWARD_SPLIT_SQL),
    "purged_kfold_split": (research.purged_kfold_split, research.PURGED_KFOLD_SPLIT_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "date":
        return v.isoformat()
    if hasattr(v, "timestamp"):
        return round(v.replace(tzinfo=None).timestamp() * 1e6) if v.tzinfo is None else round(v.timestamp() * 1e6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(tuple(
        round(x, 3) if isinstance(x, float) else x for x in r)))


def _close(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif isinstance(x, tuple) and isinstance(y, tuple):
                if not _close([x], [y]):
                    return False
            elif x != y:
                return False
    return True


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("l2_snapshots", "quotes", "trade_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, data):
    root = sf_dir(data)
    job, sql = CASES[name]
    got = job(spark, root)
    con = _duck(root)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == got.columns
    assert _close(_rows(got.collect()), _rows(want))
