import os

import pandas as pd
from pyspark.sql import functions as F

from bookframe.plans import quotes
from bookframe.operators import trades as trades_op


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_pnl_of_quotes_that_arrive_late_and_twice(spark, out_dir):
    from bookframe.streaming.quotes import pnl_events, pnl_updates
    quotes = spark.createDataFrame([(1, "A", 10, 99.0, 1.0, 101.0, 1.0), (2, "A", 30, 101.0, 1.0, 103.0, 1.0)],
                                   "quote_seq long, symbol string, ts_us long, bid_price double, bid_volume double, "
                                   "ask_price double, ask_volume double")
    orders = spark.createDataFrame([(7, "A", 20, 1, 2.0)], "order_id long, symbol string, ts_us long, side int, quantity double")
    update = pnl_updates(os.path.join(out_dir, "events"), os.path.join(out_dir, "updates"))
    for version, (q, o) in enumerate([(quotes.limit(0), orders), (quotes, orders.limit(0)), (quotes, orders)]):
        update(pnl_events(q, o), version)
    got = spark.read.parquet(os.path.join(out_dir, "updates")).orderBy("version").collect()
    assert [(r.n_fills, r.position, r.cash, r.mark, r.pnl) for r in got] == [
        (1, 2.0, 0.0, 0.0, 0.0), (1, 2.0, -202.0, 102.0, 2.0), (1, 2.0, -202.0, 102.0, 2.0)]


def test_pnl_in_any_order_of_arrival(spark, out_dir):
    import random
    from bookframe.streaming.quotes import pnl_events, pnl_updates
    rng = random.Random(3)
    times = lambda n: [rng.randrange(0, 60) for _ in range(n)]
    prices = lambda: [rng.choice([0.0, 99.0, 100.0, 101.5]) for _ in range(2)]
    quotes_ = [(i, rng.choice("AB"), t, *[x for p in prices() for x in (p, 1.0)]) for i, t in enumerate(times(60))]
    orders_ = [(i, rng.choice("ABC"), t, rng.choice([1, -1, 2, None]), rng.choice([1.0, 2.5, None])) for i, t in enumerate(times(60))]
    q = spark.createDataFrame(quotes_, "quote_seq long, symbol string, ts_us long, bid_price double, bid_volume double, "
                                       "ask_price double, ask_volume double")
    o = spark.createDataFrame(orders_, "order_id long, symbol string, ts_us long, side int, quantity double")
    update = pnl_updates(os.path.join(out_dir, "events"), os.path.join(out_dir, "updates"), slot_us=10)
    for version in range(4):
        mine = lambda df, c: df.where(F.pmod(F.xxhash64(c), F.lit(4)) == version)
        update(pnl_events(mine(q, "quote_seq"), mine(o, "order_id")), version)
    got = spark.read.parquet(os.path.join(out_dir, "updates")).where("version = 3")
    want = trades_op.mark_to_market_pnl(trades_op.trade_ledger(q, o), trades_op.mark_price(q))
    rounded = lambda df: df.select("symbol", "n_fills", *[F.round(c, 6) + 0.0 for c in ("position", "cash", "mark", "pnl")])
    assert _same(rounded(got), rounded(want))


def test_a_late_quote_touches_only_its_own_slot(spark, out_dir):
    from bookframe.streaming.quotes import pnl_events, pnl_updates
    quote = "quote_seq long, symbol string, ts_us long, bid_price double, bid_volume double, ask_price double, ask_volume double"
    order = "order_id long, symbol string, ts_us long, side int, quantity double"
    update = pnl_updates(os.path.join(out_dir, "events"), os.path.join(out_dir, "updates"), slot_us=10)
    update(pnl_events(spark.createDataFrame([], quote), spark.createDataFrame([(1, "A", 55, 1, 2.0)], order)), 0)
    update(pnl_events(spark.createDataFrame([(1, "A", 12, 9.0, 1.0, 10.0, 1.0)], quote), spark.createDataFrame([], order)), 1)
    slots = spark.read.parquet(os.path.join(out_dir, "events-slots")).select("version", "slot").collect()
    assert sorted(map(tuple, slots)) == [(0, 5), (1, 1)]
    [last] = spark.read.parquet(os.path.join(out_dir, "updates")).where("version = 1").collect()
    assert (last.n_fills, last.cash, last.mark, last.pnl) == (1, -20.0, 9.5, -1.0)
