"""Jobs over captured frames: message acceptance, level changes, rejects,
event times, symbol mapping, subscriptions and book reconstruction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookframe.operators import book, feed
from bookframe.operators import ordering as o
from bookframe.session import materialize, run_dir
from bookframe.sources.tables import read_table


def _frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_frames")


def decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every frame decoded, redelivered copies included.  Jobs remove copies
    after narrowing to their own columns, so the deduplicating shuffle moves
    small rows rather than level arrays."""
    return feed.decode(_frames(spark, root), dedupe=False)


def _narrow_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages' scalar fields, each offset once."""
    return (feed.book_messages(decoded(spark, root))
            .select("msg_offset", "received_at", "pair", "channel", "n_payloads", "rejected", "event_time",
                    "has_level_time")
            .dropDuplicates(["msg_offset"]))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted book messages with their levels, each offset once, decoded
    once and stored: the jobs read them several times."""
    return materialize(feed.book_messages(feed.decode(_frames(spark, root))))


def raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted book messages with redelivered copies still in, stored once.
    The book rebuild removes copies inside its own numbering shuffle."""
    return materialize(feed.book_messages(feed.decode(_frames(spark, root), dedupe=False)))


def offset_span(spark: SparkSession, root: str) -> int:
    """Bucket width for per-pair ordering, from the offset column alone."""
    return o.bucket_span(read_table(spark, root, "book_frames", spread=False), "msg_offset")


def book_message_filter(spark: SparkSession, root: str) -> DataFrame:
    return _narrow_messages(spark, root).select("msg_offset", "received_at", "pair", "channel", "n_payloads")


def book_delta_explode(spark: SparkSession, root: str) -> DataFrame:
    return feed.book_delta_explode(messages(spark, root))


def frame_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write frames that yield no clean book message to a quarantine table, with the
    reason, and return that table."""
    path = os.path.join(out_dir or run_dir(spark, "frame_rejects"), "quarantine")
    feed.frame_rejects(decoded(spark, root)).dropDuplicates(["msg_offset"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_event_time(spark: SparkSession, root: str) -> DataFrame:
    return feed.message_event_time(_narrow_messages(spark, root))


def symbol_normalize(spark: SparkSession, root: str) -> DataFrame:
    return feed.symbol_normalize(_narrow_messages(spark, root), read_table(spark, root, "pair_aliases"))


def subscription_filter(spark: SparkSession, root: str) -> DataFrame:
    return feed.subscription_filter(_narrow_messages(spark, root), read_table(spark, root, "watchlists"),
                                    read_table(spark, root, "symbol_routes"))


def numbered_messages(spark: SparkSession, root: str) -> DataFrame:
    return book.number_messages(raw_messages(spark, root), offset_span(spark, root))


def book_reset_epochs(spark: SparkSession, root: str) -> DataFrame:
    return book.book_reset_epochs(numbered_messages(spark, root))


def book_level_state(spark: SparkSession, root: str) -> DataFrame:
    return book.book_level_state(book.level_intervals(numbered_messages(spark, root)))


def book_top_levels(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    return book.book_top_levels(book_level_state(spark, root), depth)


def book_snapshots(spark: SparkSession, root: str, depth: int = 10, exchange: str = "kraken") -> DataFrame:
    numbered = numbered_messages(spark, root)
    return book.book_snapshots(numbered, book.level_intervals(numbered), read_table(spark, root, "pair_aliases"),
                               depth=depth, exchange=exchange)


def book_at_time(spark: SparkSession, root: str, as_of=None, depth: int = 10) -> DataFrame:
    """Books as of ``as_of``; by default the middle of the capture period."""
    from pyspark.sql import functions as F
    m = raw_messages(spark, root)
    if as_of is None:
        bounds = m.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
        as_of = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return book.book_at_time(m, read_table(spark, root, "pair_aliases"), as_of, depth, offset_span(spark, root))


def late_levels(spark: SparkSession, root: str, threshold_us: int = 1_000_000) -> DataFrame:
    from bookframe.operators.monitoring import late_levels as op
    return op(feed.message_event_time(_narrow_messages(spark, root)), threshold_us)


def event_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from bookframe.operators.monitoring import event_lag_quantiles as op
    return op(feed.message_event_time(_narrow_messages(spark, root)))


def distinct_price_levels(spark: SparkSession, root: str) -> DataFrame:
    from bookframe.operators.monitoring import distinct_price_levels as op
    return op(messages(spark, root))


def heavy_pairs(spark: SparkSession, root: str, threshold: float = 0.02) -> DataFrame:
    from bookframe.operators.monitoring import heavy_pairs as op
    return op(_narrow_messages(spark, root), threshold)


def pair_book_split(spark: SparkSession, root: str) -> DataFrame:
    from bookframe.operators.monitoring import pair_book_split as op
    return op(symbol_normalize(spark, root))


def feed_message_rate(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    from bookframe.operators.monitoring import feed_message_rate as op
    numbered = book.number_messages(raw_messages(spark, root), offset_span(spark, root))
    snaps = book.book_snapshots(numbered, book.level_intervals(numbered), read_table(spark, root, "pair_aliases"),
                                depth=depth)
    return op(_narrow_messages(spark, root), snaps)


def subscribed_snapshots(spark: SparkSession, root: str, list_name: str = "default", depth: int = 10,
                         exchange: str = "kraken") -> DataFrame:
    """Snapshots of the pairs one watchlist requests.  Books are per pair, so
    filtering messages to those pairs first gives the same rows and
    sequences as the full rebuild, for a fraction of the work."""
    from pyspark.sql import functions as F
    wanted = (feed.requested_pairs(read_table(spark, root, "watchlists"), read_table(spark, root, "symbol_routes"))
              .where(F.col("list_name") == list_name).select("pair").distinct())
    m = raw_messages(spark, root).join(wanted, "pair", "left_semi")
    numbered = book.number_messages(m, offset_span(spark, root))
    return book.book_snapshots(numbered, book.level_intervals(numbered), read_table(spark, root, "pair_aliases"),
                               depth=depth, exchange=exchange)


def trade_tape(spark: SparkSession, root: str) -> DataFrame:
    """The trades of the capture: what was dealt, which the order book does not show."""
    return feed.trade_tape(read_table(spark, root, "book_frames"), read_table(spark, root, "pair_aliases"))


def resting_order_fills(spark: SparkSession, root: str) -> DataFrame:
    """Backtest orders that wait at the best price instead of crossing the spread,
    against the books and trades of the capture."""
    from bookframe.operators.resting import resting_order_fills as op
    numbered = materialize(numbered_messages(spark, root))
    books = book.book_snapshots(numbered, book.level_intervals(numbered), read_table(spark, root, "pair_aliases"), depth=1)
    timed = books.select("pair", "msg_offset", "bids", "asks").join(numbered.select("msg_offset", "received_at"), "msg_offset")
    return op(read_table(spark, root, "trade_orders"), read_table(spark, root, "symbol_routes"), materialize(timed),
              materialize(trade_tape(spark, root)))
