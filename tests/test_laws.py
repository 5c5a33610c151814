"""Stated properties of approximate, split and batch queries on the sf0.01 tables."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bookframe.operators import monitoring as mon
from bookframe.plans import feed, quotes, research
from bookframe.sources.tables import read_table
from conftest import sf_dir

ROOT = sf_dir("sf0.01")


def _rank_ok(values, q, got):
    n = len(values)
    at_or_below = sum(1 for v in values if v <= got)
    return got in values and math.floor(q * n - 0.01 * n) <= at_or_below <= math.ceil(q * n + 0.01 * n)


def test_spread_quantiles_hold_their_rank(spark):
    r = defaultdict(list)
    for row in mon.valid_spreads(read_table(spark, ROOT, "l2_snapshots")).collect():
        r[row.symbol].append(row.rel_spread)
    for row in quotes.spread_quantiles(spark, ROOT).collect():
        vals = r[row.symbol]
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, q, got), (row.symbol, q)


def test_event_lag_quantiles_hold_their_rank(spark):
    lags = defaultdict(list)
    for row in feed.message_event_time(spark, ROOT).where("has_level_time").collect():
        lags[row.pair].append(row.lag_us)
    for row in feed.event_lag_quantiles(spark, ROOT).collect():
        assert row.n == len(lags[row.pair])
        assert _rank_ok(lags[row.pair], 0.5, row.p50_lag_us) and _rank_ok(lags[row.pair], 0.99, row.p99_lag_us)


def test_distinct_price_estimate_within_five_percent(spark):
    exact = (feed.messages(spark, ROOT).select("pair", F.to_date("received_at").alias("day"),
                                              F.explode("levels").alias("l"))
             .where("l.price IS NOT NULL").groupBy("pair", "day")
             .agg(F.count_distinct("l.price").alias("k"), F.count(F.lit(1)).alias("n")).collect())
    exact = {(r.pair, r.day): (r.k, r.n) for r in exact}
    got = feed.distinct_price_levels(spark, ROOT).collect()
    assert len(got) == len(exact)
    for r in got:
        k, n = exact[(r.pair, r.day)]
        assert r.n_levels == n and abs(r.n_prices_est - k) <= 0.05 * k


def test_split_sizes_batches_and_sample_totals(spark):
    split = research.holdout_split(spark, ROOT).collect()
    n = len(split)
    sizes = Counter(r.split for r in split)
    assert sizes["test"] == math.floor(n * 0.1) and sizes["val"] == math.floor(n * 0.2)
    assert sorted(r.position for r in split) == list(range(n))
    counts = research.sample_counts(spark, ROOT).agg(F.sum("n_samples")).first()[0]
    assert counts == n
    batches = research.batch_assign(spark, ROOT, batch_size=16, seed=7).collect()
    assert len(batches) == n and len({(r.symbol, r.tick) for r in batches}) == n
    per = Counter((r.split, r.batch) for r in batches)
    for s in ("train", "val", "test"):
        sz = [per[(s, b)] for b in range(max(b for (x, b) in per if x == s) + 1)]
        assert all(x == 16 for x in sz[:-1]) and 0 < sz[-1] <= 16
