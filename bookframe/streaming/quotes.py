"""Running profit and loss per symbol from growing tables of quotes and orders,
and streaming state per writer for live sequence alerts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bookframe.operators import trades


def pnl_events(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Quotes and orders as one stream, told apart by ``kind``."""
    return quotes.withColumn("kind", F.lit("quote")).unionByName(orders.withColumn("kind", F.lit("order")),
                                                                 allowMissingColumns=True)


SLOT_US = 3_600_000_000


def slot_sums(events: DataFrame) -> DataFrame:
    """What each ``symbol`` and ``slot`` of time adds to profit and loss: fills,
    position, the cash of orders that have a quote in the slot, the signed size of
    buys and of other orders before its first quote, and its last quote.

    Orders before the first quote all take the same earlier quote, so their sizes are
    enough to price them once it is known.  Copies of quotes and orders count once."""
    valid = F.col("kind").eqNullSafe("quote") | (F.col("side").isNotNull() & F.col("quantity").isNotNull())
    is_order = F.col("kind") == "order"
    quote = F.when(~is_order, F.struct("ts_us", "quote_seq", "bid_price", "ask_price"))
    rows = (events.where(valid).withColumn("id", F.coalesce("order_id", "quote_seq"))
            .dropDuplicates(["symbol", "slot", "kind", "id"]).withColumn("is_order", is_order).withColumn("quote", quote))
    before = (Window.partitionBy("symbol", "slot").orderBy("ts_us", "is_order", "id")
              .rowsBetween(Window.unboundedPreceding, 0))
    flow = F.when(F.col("is_order"), F.col("side") * F.col("quantity"))
    open_ = F.col("taken").isNull()
    price = trades.fill_price(F.col("side"), F.col("taken.bid_price"), F.col("taken.ask_price"))
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))
    return (rows.withColumn("taken", F.last("quote", ignorenulls=True).over(before)).withColumn("flow", flow)
            .groupBy("symbol", "slot").agg(
                F.count("flow").alias("n_fills"), total(F.col("is_order"), F.col("flow")).alias("position"),
                total(~open_, -F.col("flow") * price).alias("cash"),
                total(open_ & (F.col("side") == 1), F.col("flow")).alias("open_buys"),
                total(open_ & (F.col("side") != 1), F.col("flow")).alias("open_others"),
                F.max("quote").alias("last_quote")))


def pnl_of_slots(slots: DataFrame) -> DataFrame:
    """Profit and loss per symbol from the newest ``version`` of its ``slot_sums``."""
    newest = slots.groupBy("symbol", "slot").agg(F.max_by(F.struct(*slots.columns), "version").alias("s")).select("s.*")
    earlier = Window.partitionBy("symbol").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quote = F.last("last_quote", ignorenulls=True).over(earlier)
    price = lambda side: F.coalesce(trades.fill_price(F.lit(side), F.col("q.bid_price"), F.col("q.ask_price")), F.lit(0.0))
    cash = F.col("cash") - F.col("open_buys") * price(1) - F.col("open_others") * price(-1)
    last = F.max("last_quote").alias("quote")
    return (newest.withColumn("q", quote).withColumn("cash", cash).groupBy("symbol")
            .agg(F.sum("n_fills").alias("n_fills"), F.sum("position").alias("position"), F.sum("cash").alias("cash"), last)
            .select("symbol", "n_fills", "position", "cash", trades.mark_of("quote").alias("mark"))
            .withColumn("pnl", F.when(F.col("mark") > 0, F.col("cash") + F.col("position") * F.col("mark"))
                        .otherwise(F.col("cash"))))


def pnl_updates(events: str, updates: str, slot_us: int = SLOT_US) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps profit and loss current: it appends
    every symbol's to the table ``updates``, with the number of the micro-batch as
    ``version``.

    State is kept per symbol and slot of time: its quotes and orders below ``events``,
    and what they add up to in ``slots`` beside it.  A micro-batch works out again only
    the slots it has rows in.  A late quote thus corrects the orders after it, those in
    later slots too, without their being read.  A micro-batch that is repeated after
    a failure changes nothing."""
    sums = f"{events}-slots"

    def update(batch: DataFrame, version: int) -> None:
        spark = batch.sparkSession
        slotted = batch.withColumn("slot", F.floor(F.col("ts_us") / F.lit(slot_us)))
        touched = [r.slot for r in slotted.select("slot").distinct().collect()]  # as many as the batch has hours
        if not touched:
            return
        slotted.write.mode("append").partitionBy("slot").parquet(events)
        seen = (spark.read.schema(slotted.schema).option("basePath", events)
                .parquet(*[f"{events}/slot={slot}" for slot in touched]))
        slot_sums(seen).withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(sums)
        (pnl_of_slots(spark.read.parquet(sums)).withColumn("version", F.lit(version).cast("long"))
         .write.mode("append").parquet(updates))

    return update


SEQ_STATE = "last_ts timestamp, last_sequence long"
SEQ_OUT = ("exchange string, symbol string, timestamp timestamp, sequence long, prev_sequence long, "
           "fault string, n_missing long")


def _sequence_step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    exchange, symbol = key
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["timestamp", "sequence"], kind="mergesort")
    prev = state.get[1] if state.exists else None
    rows = []
    for ts, seq in zip(pdf["timestamp"], pdf["sequence"]):
        seq = int(seq)
        if prev is not None:
            step = seq - prev
            fault = None
            if step > 1:
                fault = "gap"
            elif step == 0:
                fault = "repeat"
            elif step < 0:
                fault = "restart" if (seq == 1 and prev > 1) else "backward"
            if fault:
                rows.append((exchange, symbol, ts, seq, prev, fault, step - 1 if fault == "gap" else 0))
        prev = seq
    if len(pdf):
        state.update((pdf["timestamp"].iloc[-1], prev))
    yield pd.DataFrame(rows, columns=["exchange", "symbol", "timestamp", "sequence", "prev_sequence", "fault",
                                      "n_missing"])


def stream_sequence_alerts(snapshots: DataFrame) -> DataFrame:
    """One alert row per sequence fault (gap, repeat, restart, backward step)
    as snapshots arrive, checked against each writer's previous row."""
    return (snapshots.select("exchange", "symbol", "timestamp", "sequence").groupBy("exchange", "symbol")
            .applyInPandasWithState(_sequence_step, SEQ_OUT, SEQ_STATE, "append", GroupStateTimeout.NoTimeout))
