"""Whole stored books through time: market orders filled level by level, and the
best prices over all venues.

Both look up the latest state at or before a moment.  The lookups run in time
buckets with a carry from earlier ones, so a symbol with a large share of the rows
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookframe.functions.quotes import INF
from bookframe.operators import ordering as o

MAX_AGE_US = 60_000_000


def _usable(value: str) -> str:
    """Finite and above 0; Spark orders NaN above infinity."""
    return f"({value} > 0 AND {value} < {INF})"


def books_at_orders(snapshots: DataFrame, orders: DataFrame, span: int | None = None) -> DataFrame:
    """Each distinct order that can be filled (side 1 or -1, a finite quantity above
    0) with ``book``, the last row of its symbol's series at or before its time."""
    wanted = orders.where(F.col("side").isin(1, -1) & F.expr(_usable("quantity")))
    probes = wanted.select("symbol", "ts_us", F.struct("order_id", "side", "quantity").alias("wanted"))
    series = ["sequence", "exchange", "bids", "asks"]
    books = snapshots.select("symbol", F.unix_micros("timestamp").alias("ts_us"), *series,
                             F.struct("timestamp", "bids", "asks").alias("book"))
    events = books.unionByName(probes, allowMissingColumns=True).withColumn("is_order", F.col("wanted").isNotNull())
    events = o.with_bucket(events, F.col("ts_us"), span or o.bucket_span(books, "ts_us"))
    order = [F.col(c) for c in ("ts_us", "is_order", *series, "wanted")]
    found = o.last_non_null(events, ["symbol"], order, F.col("book"), "latest").where("is_order")
    return (found.select("wanted.order_id", "symbol", "wanted.side", "wanted.quantity", F.col("latest").alias("book"))
            .dropDuplicates(["order_id"]))


def depth_fills(snapshots: DataFrame, orders: DataFrame, span: int | None = None) -> DataFrame:
    """Fill each order through its book: levels in stored order, until the quantity is
    reached or the side ends.  Levels without a usable price and volume are skipped.

    ``impact`` is what the average price costs against the best one.  An order does
    not change the book for those after it."""
    levels = F.expr(f"""filter(if(side = 1, book.asks, book.bids),
        x -> {_usable('x.price')} AND {_usable('x.volume')})""")
    fill = F.expr("""aggregate(levels, struct(0D AS filled, 0D AS paid), (a, x) -> struct(
        a.filled + least(x.volume, quantity - a.filled) AS filled,
        a.paid + least(x.volume, quantity - a.filled) * x.price AS paid))""")
    some = F.col("filled") > 0
    average = F.when(some, F.col("fill.paid") / F.nullif("filled", F.lit(0.0)))
    return (books_at_orders(snapshots, orders, span).withColumn("levels", levels).withColumn("fill", fill)
            .withColumn("filled", F.coalesce("fill.filled", F.lit(0.0)))
            .withColumn("best_price", F.when(some, F.get("levels", 0)["price"])).withColumn("avg_price", average)
            .select("order_id", "symbol", "side", "quantity", F.col("book.timestamp").alias("book_ts"), "filled",
                    "best_price", "avg_price", (F.col("side") * (F.col("avg_price") - F.col("best_price"))).alias("impact")))


def consolidated_quotes(snapshots: DataFrame, max_age_us: int = MAX_AGE_US, span: int | None = None) -> DataFrame:
    """Best bid and ask over all exchanges at every time at which a symbol has a row,
    and who quotes them.

    An exchange's last row counts until it is more than ``max_age_us`` old.  At equal
    prices the exchange whose name comes first is named."""
    first = lambda side: F.when(F.expr(_usable(f"get({side}, 0).price")), F.get(side, 0)["price"])
    last = F.max_by(F.struct("timestamp", first("bids").alias("bid"), first("asks").alias("ask")),
                    F.struct("sequence", "bids", "asks"))
    states = snapshots.groupBy("symbol", "timestamp", "exchange").agg(last.alias("state"))
    moments = states.groupBy("symbol", "timestamp").agg(F.map_from_entries(F.collect_list(F.struct("exchange", "state"))).alias("new"))
    venues = snapshots.groupBy("symbol").agg(F.collect_set("exchange").alias("venues"))
    # One row per moment and exchange of the symbol, with the exchange's new state if it has one.
    rows = (moments.join(venues, "symbol").select("symbol", "timestamp", "new", F.explode("venues").alias("exchange"))
            .select("symbol", "timestamp", "exchange", F.col("new")[F.col("exchange")].alias("state")))
    micros = F.unix_micros("timestamp")
    rows = o.with_bucket(rows, micros, span or o.bucket_span(snapshots, micros))
    current = o.last_non_null(rows, ["symbol", "exchange"], [F.col("timestamp")], F.col("state"), "current")
    fresh = micros - F.unix_micros("current.timestamp") <= max_age_us
    offer = lambda side, rank: F.min(F.when(fresh & F.col(f"current.{side}").isNotNull(), F.struct(
        rank.alias("rank"), "exchange", F.col("current.timestamp").alias("ts"), F.col(f"current.{side}").alias("price"))))
    best = current.groupBy("symbol", "timestamp").agg(
        offer("bid", -F.col("current.bid")).alias("b"), offer("ask", F.col("current.ask")).alias("a"))
    return best.select(
        "symbol", "timestamp", F.col("b.price").alias("best_bid"), F.col("b.exchange").alias("bid_exchange"),
        F.col("b.ts").alias("bid_ts"), F.col("a.price").alias("best_ask"), F.col("a.exchange").alias("ask_exchange"),
        F.col("a.ts").alias("ask_ts"), F.coalesce(F.col("b.price") >= F.col("a.price"), F.lit(False)).alias("is_crossed"))
