"""Depth fills, consolidated quotes, equity curves and feature correlations against
direct computation in plain Python, on tables with nulls, repeats and odd values."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookframe.operators import depth
from bookframe.plans import research, trades
from conftest import sf_dir
from helpers import snapshots_df

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
micros = lambda t: (t.replace(tzinfo=None) - EPOCH) // dt.timedelta(microseconds=1)
usable = lambda x: x is not None and math.isfinite(x) and x > 0
floats = lambda x: (math.inf if math.isnan(x) else x, math.isnan(x))  # NaN sorts last
levels = lambda side: [(floats(lv[0]), floats(lv[1])) for lv in side]


@pytest.fixture(scope="module")
def series(spark):
    """Rows of every symbol in series order."""
    rows = defaultdict(list)
    stamped = spark.read.parquet(f"{sf_dir('odd')}/l2_snapshots.parquet").withColumn("us", F.unix_micros("timestamp"))
    for r in stamped.collect():
        rows[r.symbol].append(r)
    return {s: sorted(rs, key=lambda r: (r.us, r.sequence, r.exchange, levels(r.bids), levels(r.asks))) for s, rs in rows.items()}


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_orders_filled_through_the_book(spark, series):
    root = sf_dir("odd")
    expected = {}
    for o in spark.read.parquet(f"{root}/trade_orders.parquet").collect():
        if o.side not in (1, -1) or not usable(o.quantity):
            continue
        book = next((r for r in reversed(series.get(o.symbol, [])) if r.us <= o.ts_us), None)
        taken, paid, best = 0.0, 0.0, None
        for price, volume in ((book.asks if o.side == 1 else book.bids) if book else []):
            if usable(price) and usable(volume) and taken < o.quantity:
                best = price if best is None else best
                part = min(volume, o.quantity - taken)
                taken, paid = taken + part, paid + part * price
        average = paid / taken if taken else None
        expected[o.order_id] = (book and book.us, taken, best, average, average and o.side * (average - best))
    found = {r.order_id: r for r in research.depth_fills(spark, root).withColumn("us", F.unix_micros("book_ts")).collect()}
    assert found.keys() == expected.keys() and any(e[1] for e in expected.values())
    for i, (us, *values) in expected.items():
        r = found[i]
        assert r.us == us and all(map(close, (r.filled, r.best_price, r.avg_price, r.impact), values)), i


@pytest.mark.parametrize("span", [None, 3_600_000_000])
def test_best_quotes_over_all_exchanges(spark, series, span):
    snapshots = spark.read.parquet(f"{sf_dir('odd')}/l2_snapshots.parquet")
    age = 600_000_000
    expected = {}
    for symbol, rows in series.items():
        current = {}
        for i, r in enumerate(rows):
            current[r.exchange] = r
            if i + 1 < len(rows) and rows[i + 1].us == r.us:
                continue
            fresh = [c for c in current.values() if r.us - c.us <= age]
            bids = [(-c.bids[0][0], c.exchange, c.us) for c in fresh if c.bids and usable(c.bids[0][0])]
            asks = [(c.asks[0][0], c.exchange, c.us) for c in fresh if c.asks and usable(c.asks[0][0])]
            b, a = min(bids, default=(None,) * 3), min(asks, default=(None,) * 3)
            bid = None if b[0] is None else -b[0]
            expected[symbol, r.us] = (bid, *b[1:], *a, bid is not None and a[0] is not None and bid >= a[0])
    us = lambda c: F.unix_micros(c)
    found = depth.consolidated_quotes(snapshots, age, span).select(
        "symbol", us("timestamp"), "best_bid", "bid_exchange", us("bid_ts"), "best_ask", "ask_exchange", us("ask_ts"), "is_crossed")
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == expected


def test_an_exchange_stops_quoting_when_its_row_is_old(spark):
    t = dt.datetime(2026, 5, 1, tzinfo=UTC)
    at = lambda seconds: t + dt.timedelta(seconds=seconds)
    book = lambda bid, ask: ([(bid, 1.0)], [(ask, 1.0)])
    rows = [("b", "X", at(0), *book(10.0, 11.0), 1), ("a", "X", at(60), *book(10.0, 12.0), 1),
            ("a", "X", at(61), *book(9.0, float("nan")), 2), ("a", "X", at(200), [], [], 3)]
    found = depth.consolidated_quotes(snapshots_df(spark, rows)).orderBy("timestamp").collect()
    assert [(r.best_bid, r.bid_exchange, r.best_ask, r.ask_exchange) for r in found] == [
        (10.0, "b", 11.0, "b"), (10.0, "a", 11.0, "b"), (9.0, "a", None, None), (None, None, None, None)]


def test_equity_hour_by_hour(spark):
    root = sf_dir("odd")
    hour = 3_600_000_000
    quotes, fills = defaultdict(set), defaultdict(list)
    for q in spark.read.parquet(f"{root}/quotes.parquet").collect():
        quotes[q.symbol].add((q.ts_us, q.quote_seq, q.bid_price, q.ask_price))
    for f in trades.trade_ledger(spark, root).collect():
        fills[f.symbol].append(f)
    expected = {}
    for symbol in quotes.keys() | fills.keys():
        top = 0.0
        for h in sorted({t[0] // hour for t in quotes[symbol]} | {f.fill_ts_us // hour for f in fills[symbol]}):
            done = [f for f in fills[symbol] if f.fill_ts_us < (h + 1) * hour]
            position, cash = sum(f.side * f.quantity for f in done), -sum(f.side * f.quantity * f.price for f in done)
            _, _, bid, ask = max((q for q in quotes[symbol] if q[0] < (h + 1) * hour), default=(0, 0, 0, 0))
            mark = (bid + ask) / 2 if bid > 0 and ask > 0 else max(bid, ask, 0)
            equity = cash + position * mark if mark > 0 else cash
            top = max(top, equity)
            expected[symbol, h * hour] = (position, cash, mark, equity, top - equity)
    curve = trades.backtest_equity_curve(spark, root).withColumn("us", F.unix_micros("hour_start")).collect()
    assert {(r.symbol, r.us) for r in curve} == expected.keys() and len(curve) == len(expected)
    for r in curve:
        assert all(map(close, (r.position, r.cash, r.mark, r.equity, r.drawdown), expected[r.symbol, r.us]))
        assert r.drawdown >= 0
    last = {r.symbol: r.equity for r in sorted(curve, key=lambda r: r.us)}
    assert all(close(last[r.symbol], r.pnl) for r in trades.mark_to_market_pnl(spark, root).collect())


def test_correlation_of_features_with_targets(spark):
    root = sf_dir("sf0.01")
    train = research.holdout_split_by_symbol(spark, root).where("split = 'train'").select("symbol", "tick")
    samples = defaultdict(list)
    for r in research.training_samples(spark, root).join(train, ["symbol", "tick"]).select(
            "symbol", F.element_at("window", -1).alias("x"), "target").collect():
        samples[r.symbol].append((*r.x, r.target))
    found = {(r.symbol, r.feature): r for r in research.feature_target_correlation(spark, root).collect()}
    assert found.keys() == {(s, f) for s in samples for f in range(40)} and found
    for (symbol, f), r in found.items():
        rows = np.array(samples[symbol], dtype=np.float64)
        x, y = rows[:, f], rows[:, -1]
        assert r.n == len(rows)
        if np.ptp(x) == 0 or np.ptp(y) == 0:
            assert r.correlation is None
        else:
            assert abs(r.correlation - np.corrcoef(x, y)[0, 1]) < 1e-4


GOOD = '{"exchange":"x","symbol":"A/B","timestamp":"2026-05-01T02:00:00+02:00","bids":[[1,2]],"asks":[{"price":3,"volume":NaN}]}'
