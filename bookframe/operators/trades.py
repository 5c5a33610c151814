"""Backtest analytics: merge quotes and orders, price each order against the
prevailing quote (a backward as-of join), and report fills, running
positions, marks and profit and loss.

Orders never move quotes and no strategy reacts inside the loop, so an event
simulator reduces to relational steps.  The as-of join and the running
totals are per-symbol sequential in principle; they run with the two-pass
helpers so that a symbol holding a fifth of all quotes is still split into
bounded tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookframe.operators import ordering as o

DEFAULT_LATENCY_US = 5000
QUOTE_FIELDS = ["quote_seq", "bid_price", "bid_volume", "ask_price", "ask_volume"]


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with redelivered copies removed (copies share ``quote_seq``)."""
    return quotes.dropDuplicates(["quote_seq"])


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with resent copies removed (copies share ``order_id``)."""
    return orders.dropDuplicates(["order_id"])


def _timeline(quotes: DataFrame, probes: DataFrame, span: int, probe_cols: list[str]) -> DataFrame:
    """Quotes and probe rows (``symbol, ts_us, event_id`` plus ``probe_cols``)
    in one table, bucketed by time, with repeated copies removed inside the
    ``(symbol, bucket)`` shuffle.  Tie order: quotes first by ``quote_seq``,
    then probes by id."""
    q = quotes.select("symbol", "ts_us", F.lit(0).alias("kind_ord"), F.col("quote_seq").alias("event_id"),
                      F.struct(*QUOTE_FIELDS).alias("quote"))
    quote_type = q.schema["quote"].dataType
    for c in probe_cols:
        q = q.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    p = probes.select("symbol", "ts_us", F.lit(1).alias("kind_ord"), "event_id",
                      F.lit(None).cast(quote_type).alias("quote"), *probe_cols)
    t = o.with_bucket(q.unionByName(p), F.col("ts_us"), span)
    return o.distinct_in_buckets(t, ["symbol"], ["kind_ord", "event_id"])


def _span(quotes: DataFrame, span: int | None) -> int:
    return span or o.bucket_span(quotes, "ts_us")


def asof_quote(quotes: DataFrame, probes: DataFrame, span: int | None = None,
               probe_cols: list[str] | None = None) -> DataFrame:
    """For each distinct probe ``(symbol, ts_us, event_id)`` the latest quote
    of the same symbol at or before ``ts_us`` (a quote at the same
    microsecond counts), as struct column ``quote`` (null without one), with
    the probe's own ``probe_cols`` carried along."""
    cols = probe_cols or []
    t = _timeline(quotes, probes, _span(quotes, span), cols)
    order = [F.col("ts_us"), F.col("kind_ord"), F.col("event_id")]
    t = o.last_non_null(t, ["symbol"], order, F.col("quote"), "asof")
    return t.where(F.col("kind_ord") == 1).select("event_id", "symbol", "ts_us", F.col("asof").alias("quote"), *cols)


def event_timeline(quotes: DataFrame, orders: DataFrame, span: int | None = None) -> DataFrame:
    """Quotes and orders of each symbol in one ranked sequence."""
    q = quotes.select("symbol", "ts_us", F.lit("quote").alias("kind"), F.lit(0).alias("kind_ord"),
                      F.col("quote_seq").alias("event_id"))
    od = orders.select("symbol", "ts_us", F.lit("order").alias("kind"), F.lit(1).alias("kind_ord"),
                       F.col("order_id").alias("event_id"))
    t = o.with_bucket(q.unionByName(od), F.col("ts_us"), _span(quotes, span))
    t = o.distinct_in_buckets(t, ["symbol"], ["kind_ord", "event_id"])
    t = o.row_numbers(t, ["symbol"], [F.col("ts_us"), F.col("kind_ord"), F.col("event_id")], "event_rank", start=1)
    return t.select("symbol", "ts_us", "kind", "event_id", "event_rank")


def _order_probes(orders: DataFrame) -> DataFrame:
    return orders.select("symbol", "ts_us", F.col("order_id").alias("event_id"), "side", "quantity")


def order_quote_asof(quotes: DataFrame, orders: DataFrame, span: int | None = None) -> DataFrame:
    """Each distinct order with its prevailing quote's fields and ``has_quote``."""
    a = asof_quote(quotes, _order_probes(orders), span)
    return a.select(F.col("event_id").alias("order_id"), "symbol", "ts_us",
                    *[F.col(f"quote.{c}").alias(c) for c in QUOTE_FIELDS],
                    F.col("quote").isNotNull().alias("has_quote"))


def fill_price(side: Column, bid: Column, ask: Column) -> Column:
    """Buys take the ask if positive, else the bid; anything else takes the
    bid if positive, else the ask."""
    return (F.when(side == 1, F.when(ask > 0, ask).otherwise(bid))
            .otherwise(F.when(bid > 0, bid).otherwise(ask)))


def trade_ledger(quotes: DataFrame, orders: DataFrame, latency_us: int = DEFAULT_LATENCY_US,
                 span: int | None = None) -> DataFrame:
    """Fill every order with a side and quantity, in full, at the quote
    prevailing at order time; the fill is stamped ``latency_us`` later.
    Without a quote the price is 0 and ``has_quote`` is false."""
    valid = orders.where(F.col("side").isNotNull() & F.col("quantity").isNotNull())
    a = asof_quote(quotes, _order_probes(valid), span, ["side", "quantity"])
    has = F.col("quote").isNotNull()
    price = F.when(has, fill_price(F.col("side"), F.col("quote.bid_price"), F.col("quote.ask_price"))) \
        .otherwise(F.lit(0.0))
    return a.select(F.col("event_id").alias("order_id"), "symbol", F.col("ts_us").alias("order_ts_us"),
                    (F.col("ts_us") + F.lit(latency_us)).alias("fill_ts_us"), "side", "quantity",
                    price.alias("price"), has.alias("has_quote"))


def position_cash(ledger: DataFrame, span: int | None = None) -> DataFrame:
    """Running position and cash per symbol after each fill, in
    ``(fill_ts_us, order_id)`` order."""
    span = span or o.bucket_span(ledger, "fill_ts_us")
    df = o.with_bucket(ledger, F.col("fill_ts_us"), span)
    flow = F.col("side") * F.col("quantity")
    df = o.running_sums(df, ["symbol"], [F.col("fill_ts_us"), F.col("order_id")],
                        {"position": flow, "cash": -flow * F.col("price")})
    return df.select("order_id", "symbol", "fill_ts_us", "position", "cash")


def _last_quote() -> Column:
    return F.max_by(F.struct("ts_us", "quote_seq", "bid_price", "ask_price"), F.struct("ts_us", "quote_seq"))


def mark_of(quote: str) -> Column:
    """The mid of a quote, else its positive side, else 0."""
    b, a = F.col(f"{quote}.bid_price"), F.col(f"{quote}.ask_price")
    return F.when((b > 0) & (a > 0), (b + a) / 2).when(b > 0, b).when(a > 0, a).otherwise(F.lit(0.0))


def mark_price(quotes: DataFrame) -> DataFrame:
    """Mark per symbol from its last quote: the mid, else the positive side, else 0."""
    last = quotes.groupBy("symbol").agg(_last_quote().alias("l"))
    return last.select("symbol", F.col("l.ts_us").alias("last_ts_us"),
                       F.col("l.quote_seq").alias("last_quote_seq"), mark_of("l").alias("mark"))


def mark_to_market_pnl(ledger: DataFrame, marks: DataFrame) -> DataFrame:
    """Per symbol: fills, final position and cash, mark, and ``cash +
    position * mark`` (cash alone without a positive mark)."""
    flow = F.col("side") * F.col("quantity")
    totals = ledger.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_fills"), F.sum(flow).alias("position"),
                                          F.sum(-flow * F.col("price")).alias("cash"))
    m = marks.select("symbol", "mark")
    out = (totals.join(m, "symbol", "full")
           .select("symbol", F.coalesce("n_fills", F.lit(0)).alias("n_fills"),
                   F.coalesce("position", F.lit(0.0)).alias("position"),
                   F.coalesce("cash", F.lit(0.0)).alias("cash"),
                   F.coalesce("mark", F.lit(0.0)).alias("mark")))
    return out.withColumn("pnl", F.when(F.col("mark") > 0, F.col("cash") + F.col("position") * F.col("mark"))
                          .otherwise(F.col("cash")))


HOUR_US = 3_600_000_000


def equity_curve(ledger: DataFrame, quotes: DataFrame, interval_us: int = HOUR_US) -> DataFrame:
    """Position, cash, mark, equity and drawdown per symbol at the end of every
    interval in which it has a quote or a fill.

    Fills and quotes are first reduced to one row per symbol and interval, so the
    running totals, the last mark and the highest equity so far only pass over
    those.  Drawdown is measured from 0 or the highest equity, whichever is more."""
    slot = lambda ts: F.floor(F.col(ts) / F.lit(interval_us)).alias("slot")
    flow = F.col("side") * F.col("quantity")
    fills = ledger.groupBy("symbol", slot("fill_ts_us")).agg(
        F.sum(flow).alias("bought"), F.sum(-flow * F.col("price")).alias("received"))
    marks = quotes.groupBy("symbol", slot("ts_us")).agg(_last_quote().alias("l")).select("symbol", "slot", mark_of("l").alias("m"))
    so_far = Window.partitionBy("symbol").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0.0))
    at_end = fills.join(marks, ["symbol", "slot"], "full").select(
        "symbol", "slot", total("bought").alias("position"), total("received").alias("cash"),
        F.coalesce(F.last("m", ignorenulls=True).over(so_far), F.lit(0.0)).alias("mark"))
    equity = F.when(F.col("mark") > 0, F.col("cash") + F.col("position") * F.col("mark")).otherwise(F.col("cash"))
    return (at_end.withColumn("equity", equity)
            .withColumn("drawdown", F.greatest(F.lit(0.0), F.max("equity").over(so_far)) - F.col("equity"))
            .withColumn("hour_start", F.timestamp_micros(F.col("slot") * interval_us))
            .select("symbol", "hour_start", "position", "cash", "mark", "equity", "drawdown"))


def fill_slippage(quotes: DataFrame, ledger: DataFrame, span: int | None = None) -> DataFrame:
    """Signed cost of each priced fill against the mid at order time and at fill time."""
    fills = ledger.where(F.col("has_quote"))
    at_order = asof_quote(quotes, fills.select("symbol", F.col("order_ts_us").alias("ts_us"),
                                               F.col("order_id").alias("event_id"), "side", "price"),
                          span, ["side", "price"])
    at_fill = asof_quote(quotes, fills.select("symbol", F.col("fill_ts_us").alias("ts_us"),
                                              F.col("order_id").alias("event_id")), span)

    def mid(c: str) -> Column:
        b, a = F.col(f"{c}.bid_price"), F.col(f"{c}.ask_price")
        return F.when((b > 0) & (a > 0), (b + a) / 2)

    out = (at_order.select(F.col("event_id").alias("order_id"), "symbol", "side", "price", F.col("quote").alias("qo"))
           .join(at_fill.select(F.col("event_id").alias("order_id"), F.col("quote").alias("qf")), "order_id")
           .select("order_id", "symbol", "side", "price", mid("qo").alias("mid_order"), mid("qf").alias("mid_fill")))
    return (out.withColumn("slip_order", F.col("side") * (F.col("price") - F.col("mid_order")))
               .withColumn("slip_fill", F.col("side") * (F.col("price") - F.col("mid_fill"))))


def order_validation(quotes: DataFrame, orders: DataFrame, span: int | None = None) -> DataFrame:
    """Orders the backtest cannot price sensibly, one row per order and reason."""
    repeated = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("order_id", F.lit(True).alias("_repeated")))
    known = quotes.select("symbol").distinct().withColumn("_known", F.lit(True))
    asof = order_quote_asof(quotes, orders, span).select("order_id", "has_quote")
    od = (distinct_orders(orders).join(repeated, "order_id", "left").join(known, "symbol", "left")
          .join(asof, "order_id", "left"))
    reasons = F.array(
        F.when(F.col("_repeated").isNotNull(), F.lit("repeated")),
        F.when(F.col("side").isNull() | ~F.col("side").isin(1, -1), F.lit("bad_side")),
        F.when(F.col("quantity").isNull() | ~(F.col("quantity") > 0) | F.isnan("quantity"), F.lit("bad_quantity")),
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol")),
        F.when(F.col("_known").isNotNull() & ~F.col("has_quote"), F.lit("no_quote")),
    )
    return (od.select("order_id", "symbol", "ts_us", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))


def snapshot_quotes(ticked_snapshots: DataFrame) -> DataFrame:
    """Quotes from typed snapshots with their ``tick``: first levels, 0 for
    an empty side or a non-finite value, ``quote_seq`` = tick."""
    def val(c: Column) -> Column:
        return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)

    b, a = F.get(F.col("bids"), 0), F.get(F.col("asks"), 0)
    return ticked_snapshots.select(
        F.col("tick").alias("quote_seq"), "symbol", F.unix_micros("timestamp").alias("ts_us"),
        val(b["price"]).alias("bid_price"), val(b["volume"]).alias("bid_volume"),
        val(a["price"]).alias("ask_price"), val(a["volume"]).alias("ask_volume"))
