"""Capture-quality monitoring over typed snapshots: write rates, freshness,
sequence faults, book defects, spread statistics and daily coverage.

Aggregations group by ``(exchange, symbol)`` or by symbol and time bucket and
use partial (map-side) aggregation, so a hot symbol costs one combined row
per task before the shuffle.  The sequence audit needs each row's
predecessor; it uses the two-pass helpers so a hot symbol is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookframe.functions import quotes as q
from bookframe.operators import ordering as o
from bookframe.operators.snapshots import side_volume
from bookframe.session import materialize

INF = float("inf")


def _as_of_column(snapshots: DataFrame, as_of) -> Column:
    """``as_of`` as a timestamp column; None means the newest timestamp seen."""
    if as_of is None:
        return snapshots.select(F.max("timestamp")).scalar()
    return F.lit(as_of).cast("timestamp")


def snapshot_rate(snapshots: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Snapshots per exchange, symbol and epoch-aligned tumbling interval."""
    return (snapshots.groupBy("exchange", "symbol", F.window("timestamp", interval).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"))
            .select("exchange", "symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_snapshots"))


def snapshot_freshness(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Newest snapshot at or before ``as_of`` per exchange and symbol, and its age."""
    as_of_c = _as_of_column(snapshots, as_of)
    return (snapshots.where(F.col("timestamp") <= as_of_c)
            .groupBy("exchange", "symbol").agg(F.max("timestamp").alias("latest_timestamp"))
            .withColumn("age_us", F.greatest(F.lit(0), F.unix_micros(as_of_c) - F.unix_micros("latest_timestamp"))))


def snapshot_gaps(snapshots: DataFrame, threshold_us: int = 900_000_000) -> DataFrame:
    """Stretches longer than ``threshold_us`` in which an exchange and symbol has no
    snapshot, between the first and the last snapshot of all.

    Time is cut into pieces of the threshold's length.  No such stretch fits inside
    a piece, so the first and last snapshot of every piece are enough: the rows put
    in order per symbol are bounded by the capture period, not by its snapshots."""
    key = ["exchange", "symbol"]
    piece = F.floor(F.unix_micros("timestamp") / F.lit(threshold_us))
    pieces = (snapshots.groupBy(*key, piece.alias("piece"))
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    period = snapshots.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    ends = (snapshots.select(*key).distinct().join(F.broadcast(period))  # one row
            .select(*key, F.explode(F.array(*[F.struct(F.col(c).alias("first"), F.lit(rank).alias("rank"))
                                              for c, rank in (("lo", 0), ("hi", 2))])).alias("e")))
    marks = (pieces.where(F.col("first").isNotNull()).select(*key, "first", "last", F.lit(1).alias("rank"))
             .unionByName(ends.select(*key, "e.first", F.col("e.first").alias("last"), "e.rank")))
    order = Window.partitionBy(*key).orderBy("first", "rank")
    gap = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    place = F.when(F.col("before") == 0, "start").when(F.col("rank") == 2, "end").otherwise("middle")
    return (marks.select(*key, F.lag("last").over(order).alias("gap_start"), F.col("first").alias("gap_end"),
                         F.lag("rank").over(order).alias("before"), "rank")
            .where(gap > threshold_us)
            .select(*key, "gap_start", "gap_end", gap.alias("gap_us"), place.alias("place")))


def sequence_steps(snapshots: DataFrame, span: int | None = None) -> DataFrame:
    """Each snapshot with ``prev_sequence``: the sequence of the row before it
    in ``(timestamp, sequence)`` order within its exchange and symbol."""
    ts = F.unix_micros("timestamp")
    span = span or o.bucket_span(snapshots, ts)
    df = o.with_bucket(snapshots.select("exchange", "symbol", "timestamp", "sequence"), ts, span)
    return o.previous_value(df, ["exchange", "symbol"], [F.col("timestamp"), F.col("sequence")],
                            F.col("sequence"), "prev_sequence").drop(o.BUCKET)


def _step_counts(steps: DataFrame) -> list[Column]:
    step = F.col("sequence") - F.col("prev_sequence")
    has_prev = F.col("prev_sequence").isNotNull()
    restart = has_prev & (F.col("sequence") == 1) & (F.col("prev_sequence") > 1)
    return [
        F.count_if(has_prev & (step > 1)).alias("n_gaps"),
        F.coalesce(F.sum(F.when(has_prev & (step > 1), step - 1)), F.lit(0)).cast("long").alias("n_missing"),
        F.count_if(has_prev & (step == 0)).alias("n_repeats"),
        F.count_if(restart).alias("n_restarts"),
        F.count_if(has_prev & (step < 0) & ~restart).alias("n_backward"),
    ]


def sequence_audit(snapshots: DataFrame, span: int | None = None) -> DataFrame:
    """Gaps, repeats, restarts and backward steps of each writer's counter."""
    steps = sequence_steps(snapshots, span)
    order = F.struct("timestamp", "sequence")
    return steps.groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("sequence", order).alias("first_sequence"),
        F.max_by("sequence", order).alias("last_sequence"),
        *_step_counts(steps),
    )


def _bad_value(field: str) -> str:
    return f"exists(concat(bids, asks), x -> NOT (x.{field} > 0 AND x.{field} < double('Infinity')))"


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Book defects per exchange and symbol: empty sides, invalid prices and
    volumes, crossed books, and rows without a reference price at depth 10."""
    ref, _ = q.reference_price_parts(10)
    return snapshots.groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.size("bids") == 0).alias("n_empty_bids"),
        F.count_if(F.size("asks") == 0).alias("n_empty_asks"),
        F.count_if(F.expr(_bad_value("price"))).alias("n_bad_price"),
        F.count_if(F.expr(_bad_value("volume"))).alias("n_bad_volume"),
        F.count_if(q.is_crossed()).alias("n_crossed"),
        F.count_if(ref.isNull()).alias("n_no_ref_price"),
    )


def valid_spreads(snapshots: DataFrame, *more: Column) -> DataFrame:
    """Rows with two finite positive best prices, with ``spread``, ``rel_spread``
    and the columns in ``more``."""
    b, a = q.bid_price(), q.ask_price()

    def ok(c):
        return c.isNotNull() & (c > 0) & (c < F.lit(INF))

    return (snapshots.where(ok(b) & ok(a))
            .select("exchange", "symbol", "timestamp", (a - b).alias("spread"),
                    ((a - b) / ((a + b) / 2)).alias("rel_spread"), *more))


def spread_stats_hourly(snapshots: DataFrame) -> DataFrame:
    """Hourly spread statistics per symbol over rows with two valid best prices."""
    return (valid_spreads(snapshots)
            .groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("spread").alias("avg_spread"),
                 F.min("spread").alias("min_spread"), F.max("spread").alias("max_spread"),
                 F.avg("rel_spread").alias("avg_rel_spread")))


def spread_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of relative spread per symbol.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so memory does not grow with a symbol's rows; rank
    error is at most ``1 / accuracy`` of the count.
    """
    pct = F.percentile_approx("rel_spread", [0.5, 0.9, 0.99], accuracy)
    return (valid_spreads(snapshots).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select("symbol", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def spread_regimes(snapshots: DataFrame, depth: int = 10, rows_per_bucket: int = o.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """10th, 50th and 90th percentiles of relative spread and of the volume within
    ``depth`` levels, per symbol, exchange and UTC day: how expensive and how deep
    a venue's books are.

    Percentiles are exact: the least value that at least so many percent of the
    rows do not exceed.  Equal values are counted first, then summed up in ranges
    of values, so a symbol with very many rows is split over tasks."""
    rows = valid_spreads(snapshots, (side_volume("bids", depth) + side_volume("asks", depth)).alias("depth"),
                         F.to_date("timestamp").alias("day"))
    measures = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).alias("value"))
                                   for name, c in (("spread", "rel_spread"), ("depth", "depth"))]))
    counted = materialize(rows.select(F.struct("symbol", "exchange", "day").alias("group"), measures.alias("m"))
                          .groupBy(F.struct("group", "m.name").alias("key"), "m.value").agg(F.count("*").alias("n")))
    edges = o.quantile_edges(counted, "value", -(-counted.count() // rows_per_bucket))
    summed = o.running_sums(counted.withColumn(o.BUCKET, o.edge_bucket(F.col("value"), edges)), ["key"], [F.col("value")],
                            {"up_to": F.col("n")}, key_totals=True)
    percentiles = [F.min(F.when((F.col("key.name") == name) & (100 * F.col("up_to") >= p * F.col("up_to_key_total")),
                                F.col("value"))).alias(f"{name}_p{p}") for name in ("spread", "depth") for p in (10, 50, 90)]
    n = F.max("up_to_key_total").alias("n")
    return (summed.groupBy("key.group").agg(n, *percentiles)
            .select("group.*", "n", *[f"{name}_p{p}" for name in ("spread", "depth") for p in (10, 50, 90)]))


def symbol_daily_summary(snapshots: DataFrame) -> DataFrame:
    """Daily coverage per exchange and symbol (UTC days)."""
    one_sided = (F.size("bids") == 0) != (F.size("asks") == 0)
    return (snapshots.groupBy("exchange", "symbol", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.min("sequence").alias("min_sequence"), F.max("sequence").alias("max_sequence"),
                 F.count_distinct(F.struct("exchange", "symbol", "timestamp", "bids", "asks", "sequence"))
                 .alias("n_distinct"),
                 F.count_if(one_sided).alias("n_one_sided")))


def ingest_health(snapshots: DataFrame, as_of=None, span: int | None = None) -> DataFrame:
    """One health row per exchange and symbol: volume, peak minute rate,
    freshness, sequence faults and book defects."""
    keys = ["exchange", "symbol"]
    peak = (snapshot_rate(snapshots).groupBy(*keys)
            .agg(F.max("n_snapshots").alias("peak_per_minute")))
    fresh = snapshot_freshness(snapshots, as_of)
    seq = sequence_audit(snapshots, span).select(*keys, "n_gaps", "n_restarts", "n_backward")
    one_side_empty = (F.size("bids") == 0) | (F.size("asks") == 0)
    ref, _ = q.reference_price_parts(10)
    base = snapshots.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(one_side_empty).alias("n_empty_side"),
        F.count_if(q.is_crossed()).alias("n_crossed"),
        F.count_if(ref.isNull()).alias("n_no_ref_price"),
    )
    return (base.join(peak, keys, "left").join(fresh, keys, "left").join(seq, keys, "left")
            .select(*keys, "n_snapshots", "peak_per_minute", "latest_timestamp", "age_us",
                    "n_gaps", "n_restarts", "n_backward", "n_empty_side", "n_crossed", "n_no_ref_price"))


# --- feed monitoring -------------------------------------------------------

def late_levels(event_times: DataFrame, threshold_us: int = 1_000_000) -> DataFrame:
    """Per pair: messages with level times, those lagging more than
    ``threshold_us``, the worst lag and the first offset showing it."""
    e = event_times.where(F.col("has_level_time"))
    return e.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag_us") > threshold_us).alias("n_late"),
        F.max("lag_us").alias("max_lag_us"),
        F.max_by("msg_offset", F.struct(F.col("lag_us"), -F.col("msg_offset"))).alias("worst_offset"))


def event_lag_quantiles(event_times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of capture lag per pair."""
    e = event_times.where(F.col("has_level_time"))
    return (e.groupBy("pair").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("lag_us", [0.5, 0.99], accuracy).alias("p"))
            .select("pair", "n", F.col("p")[0].cast("long").alias("p50_lag_us"),
                    F.col("p")[1].cast("long").alias("p99_lag_us")))


def distinct_price_levels(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Level writes per pair and UTC day, and an HyperLogLog estimate of the
    distinct prices they touched (relative standard error ``rsd``)."""
    lv = (messages.select("pair", F.to_date("received_at").alias("day"), F.explode("levels").alias("l"))
          .where(F.col("l.price").isNotNull())
          .select("pair", "day", (F.col("l.price") + F.lit(0.0)).alias("price")))
    return lv.groupBy("pair", "day").agg(F.count(F.lit(1)).alias("n_levels"),
                                         F.approx_count_distinct("price", rsd).cast("double").alias("n_prices_est"))


def heavy_pairs(messages: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Pairs carrying at least ``threshold`` of all accepted messages.

    Counting per pair is a combinable aggregate (each task ships one partial
    count per pair it saw), so the counts are exact at no extra cost; the
    share uses the total over the small per-pair table.
    """
    counts = messages.groupBy("pair").agg(F.count(F.lit(1)).cast("double").alias("est_messages"))
    total = F.sum("est_messages").over(Window.partitionBy())
    return (counts.withColumn("_m", total)
            .where(F.col("est_messages") >= F.lit(threshold) * F.col("_m"))
            .select("pair", "est_messages", (F.col("est_messages") / F.col("_m")).alias("share_est")))


def pair_book_split(symbols: DataFrame) -> DataFrame:
    """Symbols fed by two or more venue pairs (from ``symbol_normalize`` rows)."""
    return (symbols.groupBy("symbol")
            .agg(F.count(F.lit(1)).cast("int").alias("n_pairs"), F.sort_array(F.collect_list("pair")).alias("pairs"),
                 F.sum("n_messages").alias("n_messages"))
            .where(F.col("n_pairs") >= 2))


def feed_message_rate(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accepted messages, emitted snapshots and rejects per pair and minute of capture."""
    emitted = snapshots.select("pair", "msg_offset", F.lit(True).alias("_emitted"))
    m = messages.select("pair", "msg_offset", "received_at", "rejected").join(emitted, ["pair", "msg_offset"], "left")
    return (m.groupBy("pair", F.window("received_at", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("_emitted").isNotNull()).alias("n_snapshots"),
                 F.count_if(F.col("rejected")).alias("n_rejected"))
            .select("pair", F.col("w.start").alias("window_start"), "n_messages", "n_snapshots", "n_rejected"))
