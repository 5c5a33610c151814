import pytest

from bookframe.operators import trades as tr
from bookframe.sources.tables import SCHEMAS


def _demo(spark):
    quotes = spark.createDataFrame([
        (1, "BTC", 1_000_000, 100.0, 10.0, 101.0, 5.0),
        (2, "BTC", 1_002_000, 100.5, 12.0, 101.0, 5.0),
        (3, "BTC", 1_005_000, 101.0, 8.0, 102.0, 15.0),
    ], SCHEMAS["quotes"])
    orders = spark.createDataFrame([(1, "BTC", 1_001_000, 1, 1.0), (2, "BTC", 1_004_000, -1, 1.0)],
                                   SCHEMAS["trade_orders"])
    return quotes, orders


def test_demo_backtest_pnl(spark):
    quotes, orders = _demo(spark)
    ledger = tr.trade_ledger(quotes, orders, 5000, 1 << 40)
    fills = {r.order_id: (r.price, r.fill_ts_us) for r in ledger.collect()}
    assert fills == {1: (101.0, 1_006_000), 2: (100.5, 1_009_000)}
    pnl = tr.mark_to_market_pnl(ledger, tr.mark_price(quotes)).first()
    assert pnl.mark == pytest.approx(101.5)
    assert pnl.position == 0 and pnl.pnl == pytest.approx(-0.5)


def test_order_before_quote_and_tie(spark):
    quotes, _ = _demo(spark)
    orders = spark.createDataFrame([(7, "BTC", 999_999, 1, 1.0), (8, "BTC", 1_002_000, -1, 2.0),
                                    (8, "BTC", 1_002_000, -1, 2.0)], SCHEMAS["trade_orders"])
    rows = {r.order_id: r for r in tr.trade_ledger(quotes, orders, 5000, 1 << 40).collect()}
    assert rows[7].price == 0.0 and not rows[7].has_quote
    assert rows[8].price == 100.5 and rows[8].has_quote
    assert len(rows) == 2


def test_running_position_across_buckets(spark):
    quotes, orders = _demo(spark)
    ledger = tr.trade_ledger(quotes, orders, 5000, 1 << 40)
    for span in (1, 1000, 1 << 40):
        rows = {r.order_id: (r.position, r.cash) for r in tr.position_cash(ledger, span).collect()}
        assert rows[1] == (1.0, -101.0)
        assert rows[2][0] == 0.0 and rows[2][1] == pytest.approx(-0.5)


def test_asof_is_the_same_for_any_bucket_width(spark):
    from conftest import sf_dir
    from bookframe.sources.tables import read_table
    root = sf_dir("odd")
    q, o = read_table(spark, root, "quotes"), read_table(spark, root, "trade_orders")
    a = tr.order_quote_asof(q, o, 3_600_000_000).collect()
    b = tr.order_quote_asof(q, o, 1 << 50).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr) and len(a) > 0
