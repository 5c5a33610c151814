"""Backtest jobs over ``quotes`` and ``trade_orders``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookframe.operators import ordering as o
from bookframe.operators import trades as tr
from bookframe.session import run_dir
from bookframe.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    quotes = read_table(spark, root, "quotes")
    return quotes, read_table(spark, root, "trade_orders"), o.bucket_span(quotes, "ts_us")


def event_timeline(spark: SparkSession, root: str) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.event_timeline(q, od, span)


def order_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.order_quote_asof(q, od, span)


def trade_ledger(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.trade_ledger(q, od, latency_us, span)


def position_cash(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.position_cash(tr.trade_ledger(q, od, latency_us, span), span)


def mark_price(spark: SparkSession, root: str) -> DataFrame:
    return tr.mark_price(read_table(spark, root, "quotes"))


def mark_to_market_pnl(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.mark_to_market_pnl(tr.trade_ledger(q, od, latency_us, span), tr.mark_price(q))


def backtest_equity_curve(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    """Equity and drawdown of the backtest, hour by hour."""
    q, od, span = _inputs(spark, root)
    return tr.equity_curve(tr.trade_ledger(q, od, latency_us, span), q)


def fill_slippage(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    q, od, span = _inputs(spark, root)
    return tr.fill_slippage(q, tr.trade_ledger(q, od, latency_us, span), span)


def order_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flag unpriceable orders and write them to a quarantine table."""
    q, od, span = _inputs(spark, root)
    out_dir = out_dir or run_dir(spark, "order_validation")
    path = os.path.join(out_dir, "quarantine")
    tr.order_validation(q, od, span).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def event_backtest(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US,
                   out_dir: str | None = None) -> DataFrame:
    """Price all orders, write the trade ledger, then write and return
    profit and loss per symbol (computed from the written ledger)."""
    q, od, span = _inputs(spark, root)
    out_dir = out_dir or run_dir(spark, "event_backtest")
    ledger_path, pnl_path = os.path.join(out_dir, "ledger"), os.path.join(out_dir, "pnl")
    tr.trade_ledger(q, od, latency_us, span).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    tr.mark_to_market_pnl(ledger, tr.mark_price(q)).write.mode("overwrite").parquet(pnl_path)
    return spark.read.parquet(pnl_path)


# Reference SQL (DuckDB, tables registered as views under their names).

MARK_PRICE_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts_us DESC, quote_seq DESC) AS rn FROM q)
SELECT symbol, ts_us AS last_ts_us, quote_seq AS last_quote_seq,
       CASE WHEN bid_price > 0 AND ask_price > 0 THEN (bid_price + ask_price) / 2
            WHEN bid_price > 0 THEN bid_price WHEN ask_price > 0 THEN ask_price ELSE 0 END AS mark
FROM r WHERE rn = 1"""

ORDER_QUOTE_ASOF_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes), o AS (SELECT DISTINCT * FROM trade_orders)
SELECT o.order_id, o.symbol, o.ts_us, x.quote_seq, x.bid_price, x.bid_volume, x.ask_price, x.ask_volume,
       x.quote_seq IS NOT NULL AS has_quote
FROM o LEFT JOIN LATERAL (
  SELECT * FROM q WHERE q.symbol = o.symbol AND q.ts_us <= o.ts_us
  ORDER BY q.ts_us DESC, q.quote_seq DESC LIMIT 1) x ON TRUE"""

TRADE_LEDGER_SQL = """
WITH a AS (""" + ORDER_QUOTE_ASOF_SQL + """),
o AS (SELECT DISTINCT * FROM trade_orders)
SELECT a.order_id, a.symbol, a.ts_us AS order_ts_us, a.ts_us + 5000 AS fill_ts_us, o.side, o.quantity,
       CASE WHEN NOT a.has_quote THEN 0.0
            WHEN o.side = 1 THEN CASE WHEN a.ask_price > 0 THEN a.ask_price ELSE a.bid_price END
            ELSE CASE WHEN a.bid_price > 0 THEN a.bid_price ELSE a.ask_price END END AS price,
       a.has_quote
FROM a JOIN o USING (order_id)
WHERE o.side IS NOT NULL AND o.quantity IS NOT NULL"""

MARK_TO_MARKET_PNL_SQL = """
WITH l AS (""" + TRADE_LEDGER_SQL + """),
m AS (""" + MARK_PRICE_SQL + """),
t AS (SELECT symbol, count(*) AS n_fills, sum(side * quantity) AS position,
             sum(-side * quantity * price) AS cash FROM l GROUP BY symbol)
SELECT coalesce(t.symbol, m.symbol) AS symbol, coalesce(n_fills, 0) AS n_fills,
       coalesce(position, 0.0) AS position, coalesce(cash, 0.0) AS cash, coalesce(mark, 0.0) AS mark,
       CASE WHEN coalesce(mark, 0.0) > 0 THEN coalesce(cash, 0.0) + coalesce(position, 0.0) * mark
            ELSE coalesce(cash, 0.0) END AS pnl
FROM t FULL OUTER JOIN m ON t.symbol = m.symbol"""

EVENT_TIMELINE_SQL = """
WITH e AS (
  SELECT DISTINCT symbol, ts_us, 'quote' AS kind, 0 AS k, quote_seq AS event_id FROM quotes
  UNION ALL
  SELECT DISTINCT symbol, ts_us, 'order' AS kind, 1 AS k, order_id AS event_id FROM trade_orders)
SELECT symbol, ts_us, kind, event_id,
       row_number() OVER (PARTITION BY symbol ORDER BY ts_us, k, event_id) AS event_rank
FROM e"""

POSITION_CASH_SQL = """
WITH l AS (""" + TRADE_LEDGER_SQL + """)
SELECT order_id, symbol, fill_ts_us,
       sum(side * quantity) OVER w AS position, sum(-side * quantity * price) OVER w AS cash
FROM l WINDOW w AS (PARTITION BY symbol ORDER BY fill_ts_us, order_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ORDER_VALIDATION_SQL = """
WITH q AS (SELECT DISTINCT * FROM quotes), o AS (SELECT DISTINCT * FROM trade_orders),
rep AS (SELECT order_id FROM trade_orders GROUP BY order_id HAVING count(*) > 1),
known AS (SELECT DISTINCT symbol FROM q),
a AS (SELECT o.order_id,
             EXISTS (SELECT 1 FROM q WHERE q.symbol = o.symbol AND q.ts_us <= o.ts_us) AS has_quote
      FROM o)
SELECT order_id, symbol, ts_us, 'repeated' AS reason FROM o WHERE order_id IN (SELECT order_id FROM rep)
UNION ALL
SELECT order_id, symbol, ts_us, 'bad_side' FROM o WHERE side IS NULL OR side NOT IN (1, -1)
UNION ALL
SELECT order_id, symbol, ts_us, 'bad_quantity' FROM o
WHERE quantity IS NULL OR NOT (quantity > 0) OR isnan(quantity)
UNION ALL
SELECT order_id, symbol, ts_us, 'unknown_symbol' FROM o WHERE symbol NOT IN (SELECT symbol FROM known)
UNION ALL
SELECT o.order_id, o.symbol, o.ts_us, 'no_quote' FROM o JOIN a USING (order_id)
WHERE o.symbol IN (SELECT symbol FROM known) AND NOT a.has_quote"""

FILL_SLIPPAGE_SQL = """
WITH l AS (""" + TRADE_LEDGER_SQL + """),
q AS (SELECT DISTINCT * FROM quotes)
SELECT l.order_id, l.symbol, l.side, l.price, mo.mid AS mid_order, mf.mid AS mid_fill,
       l.side * (l.price - mo.mid) AS slip_order, l.side * (l.price - mf.mid) AS slip_fill
FROM l
LEFT JOIN LATERAL (
  SELECT CASE WHEN bid_price > 0 AND ask_price > 0 THEN (bid_price + ask_price) / 2 END AS mid
  FROM q WHERE q.symbol = l.symbol AND q.ts_us <= l.order_ts_us
  ORDER BY q.ts_us DESC, q.quote_seq DESC LIMIT 1) mo ON TRUE
LEFT JOIN LATERAL (
  SELECT CASE WHEN bid_price > 0 AND ask_price > 0 THEN (bid_price + ask_price) / 2 END AS mid
  FROM q WHERE q.symbol = l.symbol AND q.ts_us <= l.fill_ts_us
  ORDER BY q.ts_us DESC, q.quote_seq DESC LIMIT 1) mf ON TRUE
WHERE l.has_quote"""
