"""The linear baseline and lead-lag correlations against direct computation with NumPy."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookframe.operators import series
from bookframe.plans import research
from conftest import sf_dir
from helpers import T0, level, snapshots_df


def correlation(x, y):
    return np.corrcoef(x, y)[0, 1] if len(x) > 1 and np.ptp(x) and np.ptp(y) else None


def test_linear_baseline_equals_direct_regression(spark):
    root = sf_dir("sf0.1")
    rows = {(r.symbol, r.tick): (*r.x, r.target) for r in research.training_samples(spark, root).select(
        "symbol", "tick", F.element_at("window", -1).alias("x"), "target").collect()}
    parts = defaultdict(list)
    for r in research.purged_kfold_split(spark, root).collect():
        parts[r.fold, r.role].append(rows[r.symbol, r.tick])
    found = {r.fold: r for r in research.linear_baseline(spark, root).collect()}
    assert found.keys() == {fold for fold, role in parts if role == "test"} and len(found) == 5
    for fold, r in found.items():
        train, test = (np.array(parts[fold, role], dtype=np.float64) for role in ("train", "test"))
        x, y = train[:, :-1], train[:, -1]
        centred = x - x.mean(axis=0)
        b = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
        p = y.mean() + (test[:, :-1] - x.mean(axis=0)) @ b
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert r.rmse == pytest.approx(np.sqrt(np.mean((test[:, -1] - p) ** 2)), rel=1e-6)
        assert r.rmse_mean == pytest.approx(np.sqrt(np.mean((test[:, -1] - y.mean()) ** 2)), rel=1e-6)
        assert r.ic == pytest.approx(correlation(p, test[:, -1]), abs=1e-6)


@pytest.mark.parametrize("minutes", [5, 60])
def test_lead_lag_equals_direct_computation(spark, minutes):
    root, width = sf_dir("odd"), minutes * 60_000_000
    rows = defaultdict(list)
    kept = series.feature_series(spark.read.parquet(f"{root}/l2_snapshots.parquet"))
    for r in kept.select("symbol", "tick", F.unix_micros("timestamp").alias("us"), "ref_price").collect():
        rows[r.symbol].append((r.tick, r.us, r.ref_price))
    bars = [us // width for rs in rows.values() for _, us, _ in rs]
    returns = {}
    for symbol, rs in rows.items():
        price = [next((p for _, us, p in sorted(rs, reverse=True) if us < (b + 1) * width), None) for b in range(min(bars), max(bars) + 1)]
        returns[symbol] = [None] + [b / a - 1 if a is not None else None for a, b in zip(price, price[1:])]
    found = {(r.leader, r.follower, r.lag): r for r in research.lead_lag_correlation(spark, root, width).collect()}
    assert found.keys() == {(a, b, lag) for a in rows for b in rows if a != b for lag in range(4)} and found
    for (a, b, lag), r in found.items():
        both = [(x, y) for x, y in zip(returns[a], returns[b][lag:]) if x is not None and y is not None]
        expected = correlation(*np.array(both).T) if both else None
        assert r.n == len(both) and (r.correlation is None) == (expected is None)
        assert expected is None or abs(r.correlation - expected) < 1e-6


def test_the_symbol_that_moves_first_leads(spark):
    moves = np.random.default_rng(2).normal(0, 0.01, 200).cumsum()
    book = lambda m: ([level(100 + m, 1)], [level(100 + m, 1)])
    rows = [("x", s, T0 + dt.timedelta(minutes=5 * (i + late)), *book(m), i)
            for s, late in (("FIRST", 0), ("SECOND", 2)) for i, m in enumerate(moves)]
    found = series.lead_lag_correlation(series.bar_returns(snapshots_df(spark, rows))).where("leader = 'FIRST'")
    assert {r.lag: r.correlation > 0.999 for r in found.collect()} == {0: False, 1: False, 2: True, 3: False}
    assert series.lead_lag_correlation(series.bar_returns(snapshots_df(spark, []))).collect() == []
