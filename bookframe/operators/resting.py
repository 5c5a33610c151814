"""Orders that rest in the book at the best price until the market comes to them.

An order fills when a trade goes through its price, or when as much has been traded
at its price as was queued there before it.  Both are the first of many later trades
that meets a condition, which a join on time would compare one by one:

* For the first trade beyond a price, a pair's trades are numbered and cut into blocks
  of 256, those into blocks of blocks, and so on, each with its lowest and highest
  price.  An order looks through the rest of its own block, then of the one around it,
  and goes down into the first block that has such a trade: a handful of equi-joins.
* For the queue, the volume traded at each price so far only rises, so the first trade
  that reaches an order's target is found by a lookup in that order.

A pair with a large share of all trades is spread over many tasks in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookframe.functions.quotes import is_finite
from bookframe.operators import ordering as o
from bookframe.session import materialize

BLOCK_BITS = 8  # a block has 2 ** 8 trades or blocks

# Volumes are sums of decimals: a target missed by less than this share of it is reached.
ROUNDING = 1e-12


def _with_state(orders: DataFrame, books: DataFrame, trades: DataFrame, span: int | None) -> DataFrame:
    """Trades and orders of every pair in time.  ``n`` numbers the trades from 0 and is
    the number of the first later trade for an order, which also gets its ``book``."""
    at = F.unix_micros("received_at").alias("ts_us")
    book = F.struct(F.get("bids", 0).alias("bid"), F.get("asks", 0).alias("ask")).alias("book")
    events = (books.select("pair", at, "msg_offset", book)
              .unionByName(trades.select("pair", at, "msg_offset", "trade_pos", F.struct("price", "volume").alias("trade")), True)
              .unionByName(orders.select("pair", "ts_us", F.struct("order_id", "symbol", "side", "quantity").alias("order")), True)
              .withColumn("is_order", F.col("order").isNotNull()).withColumn("is_trade", F.col("trade").isNotNull()))
    events = o.with_bucket(events, F.col("ts_us"), span or o.bucket_span(books, F.unix_micros("received_at")))
    order = [F.col(c) for c in ("ts_us", "is_order", "msg_offset", "trade_pos", "order")]
    events = o.running_sums(events, ["pair"], order, {"n": F.col("is_trade").cast("long")})
    events = o.last_non_null(events, ["pair"], order, F.col("book"), "latest")
    return (events.where(F.col("is_order") | F.col("is_trade"))
            .select("pair", "ts_us", "trade", "order", (F.col("n") - F.col("is_trade").cast("long")).alias("n"),
                    F.when(F.col("is_order"), F.col("latest")).alias("book")))


def _beyond(low: Column, high: Column) -> Column:
    """Whether prices from ``low`` to ``high`` go through an order's ``price``."""
    return F.when(F.col("side") == 1, low < F.col("price")).otherwise(high > F.col("price"))


def first_trades_beyond(orders: DataFrame, trades: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """``order_id`` and ``through``: for each order that has one, the number of the
    first trade of its ``pair`` from number ``n`` on that goes through its ``price``."""
    last = trades.agg(F.max("n")).first()[0]
    nodes, levels = trades.select("pair", "n", F.col("price").alias("low"), F.col("price").alias("high")), []
    while True:
        levels.append(materialize(nodes.groupBy(F.col("pair").alias("of"), F.shiftright("n", bits).alias("block")).agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sort_array(F.collect_list(F.struct("n", "low", "high"))).alias("parts"))))
        if (last or 0) >> bits * len(levels) == 0:
            break
        nodes = levels[-1].select(F.col("of").alias("pair"), F.col("block").alias("n"), "low", "high")

    def look(rows: DataFrame, level: int, block: Column, start: Column) -> DataFrame:
        parts = levels[level].select("of", "block", "parts")
        first = F.get(F.filter("parts", lambda x: (x["n"] >= start) & _beyond(x["low"], x["high"])), 0)["n"]
        return rows.join(parts, (F.col("pair") == F.col("of")) & (block == F.col("block")), "left").withColumn("hit", first).drop(*parts.columns)

    rows = orders.select("order_id", "pair", "side", "price", F.col("n").alias("start"), F.lit(None).cast("long").alias("found"),
                         F.lit(None).cast("int").alias("level"))
    for level in range(len(levels)):
        looked = look(rows, level, F.when(F.col("found").isNull(), F.shiftright("start", bits)), F.col("start"))
        rows = looked.select("order_id", "pair", "side", "price", (F.shiftright("start", bits) + 1).alias("start"),
                             F.coalesce("found", "hit").alias("found"), F.coalesce("level", F.when(F.col("hit").isNotNull(), level)).alias("level"))
    rows = rows.where(F.col("found").isNotNull())
    for level in range(len(levels) - 1, 0, -1):
        looked = look(rows, level - 1, F.when(F.col("level") == level, F.col("found")), F.lit(0))
        rows = looked.select("order_id", "pair", "side", "price", F.coalesce("hit", "found").alias("found"),
                             F.when(F.col("level") == level, level - 1).otherwise(F.col("level")).alias("level"))
    return rows.select("order_id", F.col("found").alias("through"))


def queues_traded(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """``order_id`` and ``queue``: for each order that has one, the number of the trade
    that brings the volume traded at its ``price`` to its ``queue_ahead`` and ``quantity``."""
    needed = F.col("queue_ahead") + F.col("quantity")
    waiting = orders.where((needed > 0) & is_finite(needed)).select("pair", "price", "n", "order_id", needed.alias("needed"))
    events = (trades.select("pair", "price", "n", "volume").unionByName(waiting, True)
              .withColumn("is_trade", F.col("order_id").isNull()))
    events = o.with_bucket(events, F.col("n"), o.DEFAULT_ROWS_PER_BUCKET)
    keys = ["pair", "price"]
    traded = o.running_sums(events, keys, [F.col("n"), F.col("is_trade"), F.col("order_id")], {"traded": F.col("volume")}).drop(o.BUCKET)
    # From the highest volume down, the last trade before a target is the first in time to reach it.
    target = F.when(F.col("is_trade"), F.col("traded")).otherwise((F.col("traded") + F.col("needed")) * (1 - ROUNDING))
    ranked = materialize(traded.select(*keys, "order_id", (-target).alias("place"), F.when(F.col("is_trade"), F.col("n")).alias("trade_n"),
                                       (-F.col("n")).alias("newest")))
    ranked = o.with_bucket(ranked, F.col("place"), o.bucket_span(ranked, "place"))
    order = [F.col("place"), F.col("order_id").isNotNull(), F.col("newest"), F.col("order_id")]
    return (o.last_non_null(ranked, keys, order, F.col("trade_n"), "queue")
            .where(F.col("order_id").isNotNull() & F.col("queue").isNotNull()).select("order_id", "queue"))


def resting_order_fills(orders: DataFrame, routes: DataFrame, books: DataFrame, trades: DataFrame,
                        span: int | None = None, bits: int = BLOCK_BITS) -> DataFrame:
    """When each order would fill that waits at the best price of its own side.

    ``orders`` with side 1 or -1, a finite quantity above 0 and a symbol that ``routes``
    leads to a pair are placed at the latest of ``books`` at or before their time, behind
    the volume there.  ``reason`` is ``through`` or ``queue``, null while an order waits;
    without a book it has no price either.  Orders do not affect each other."""
    usable = F.col("side").isin(1, -1) & (F.col("quantity") > 0) & is_finite(F.col("quantity"))
    placed = (orders.where(usable).dropDuplicates(["order_id"])
              .join(routes.select(F.col("code").alias("symbol"), "pair"), "symbol"))
    events = materialize(_with_state(placed, books, trades, span))
    best = F.when(F.col("order.side") == 1, F.col("book.bid")).otherwise(F.col("book.ask"))
    waiting = (events.where(F.col("order").isNotNull()).withColumn("best", best)
               .select("pair", "n", "order.*", F.col("best.price").alias("price"), F.col("best.volume").alias("queue_ahead")))
    dealt = events.where(F.col("trade").isNotNull()).select("pair", "n", "ts_us", "trade.*")
    priced = waiting.where(F.col("price").isNotNull())
    filled = (waiting.join(first_trades_beyond(priced, dealt, bits), "order_id", "left").join(queues_traded(priced, dealt), "order_id", "left")
              .withColumn("n", F.least("through", "queue"))
              .withColumn("reason", F.when(F.col("n") == F.col("through"), "through").when(F.col("n") == F.col("queue"), "queue")))
    return (filled.join(dealt.select("pair", "n", "ts_us"), ["pair", "n"], "left")
            .select("order_id", "symbol", "pair", "side", "quantity", "price", "queue_ahead", "reason",
                    F.timestamp_micros("ts_us").alias("fill_ts")))
