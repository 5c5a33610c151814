"""Feed normalization: accept book messages, flatten them into level changes,
quarantine bad frames, stamp event times and map pairs to symbols.

``decode`` parses each frame once (a narrow map) and removes redelivered
frames; every other operator here derives from its output.  Redelivered
copies share a ``msg_offset``, so the deduplication shuffles decoded rows by
offset; clean book messages drop their text first, so the shuffle carries
typed levels rather than JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookframe.functions.frames import FRAME_STATUS_BOOK, decode_frames, decode_trades
from bookframe.functions.quotes import INF


def decode(frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct ``msg_offset`` with the decoded message fields.

    On a stream pass ``dedupe=False``: redelivered offsets are then dropped
    by per-pair offset state instead of an ever-growing set of offsets.

    Columns: msg_offset, received_at, status, pair, channel, n_payloads,
    rejected, payload_resets, levels, event_time, has_level_time and value
    (kept only for frames that are not clean book messages).
    """
    d = decode_frames(frames.select("msg_offset", "received_at", "value"))
    clean = (F.col("msg.status") == FRAME_STATUS_BOOK) & ~F.col("msg.rejected")
    max_ts = F.array_max(F.transform(F.col("msg.levels"), lambda e: e["level_ts"]))
    out = (d.select(
        "msg_offset", "received_at",
        F.col("msg.status").alias("status"), F.col("msg.pair").alias("pair"),
        F.col("msg.channel").alias("channel"), F.col("msg.n_payloads").alias("n_payloads"),
        F.col("msg.rejected").alias("rejected"), F.col("msg.payload_resets").alias("payload_resets"),
        F.col("msg.levels").alias("levels"),
        F.coalesce(max_ts, F.col("received_at")).alias("event_time"),
        max_ts.isNotNull().alias("has_level_time"),
        F.when(~clean, F.col("value")).alias("value")))
    return out.dropDuplicates(["msg_offset"]) if dedupe else out


def book_messages(decoded: DataFrame) -> DataFrame:
    """Accepted book messages (rejected ones included)."""
    return decoded.where(F.col("status") == FRAME_STATUS_BOOK).drop("status", "value")


def book_message_filter(decoded: DataFrame) -> DataFrame:
    """Well-formed book messages: offset, capture time, pair, channel and payload count."""
    return book_messages(decoded).select("msg_offset", "received_at", "pair", "channel", "n_payloads")


def book_delta_explode(messages: DataFrame) -> DataFrame:
    """One row per emitted level change, in application order, plus one row
    with null level fields for a payload that emitted no level."""
    return (messages
            .select("pair", "msg_offset", "rejected", F.explode("levels").alias("l"))
            .select("pair", "msg_offset", F.col("l.payload_pos").alias("payload_pos"),
                    F.col("l.is_reset").alias("is_reset"), F.col("l.side").alias("side"),
                    F.col("l.level_pos").alias("level_pos"), F.col("l.price").alias("price"),
                    F.col("l.volume").alias("volume"), F.col("l.level_ts").alias("level_ts"),
                    "rejected"))


def frame_rejects(decoded: DataFrame) -> DataFrame:
    """Frames that yield no clean book message, with the reason."""
    reason = (F.when(F.col("status") != FRAME_STATUS_BOOK, F.col("status"))
              .when(F.col("rejected"), F.lit("bad_number")))
    return (decoded.select("msg_offset", "received_at", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def message_event_time(messages: DataFrame) -> DataFrame:
    """Event time of each clean book message: its latest level time, else its capture time."""
    return (messages.where(~F.col("rejected"))
            .select("msg_offset", "pair", "received_at", "event_time", "has_level_time",
                    (F.unix_micros("received_at") - F.unix_micros("event_time")).alias("lag_us")))


def symbol_normalize(messages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical symbol of each pair seen among accepted messages.

    ``aliases`` is the fixed venue reference table (one row per pair); the
    per-pair counts are aggregated before the join, so the join is tiny.
    """
    counts = messages.groupBy("pair").agg(F.count(F.lit(1)).alias("n_messages"))
    a = aliases.select(F.col("pair"), F.col("symbol").alias("alias_symbol"))
    return (counts.join(a, "pair", "left")
            .select("pair", F.coalesce("alias_symbol", "pair").alias("symbol"),
                    F.col("alias_symbol").isNotNull().alias("known"), "n_messages"))


def with_symbol(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``symbol``: the alias of ``pair``, or the pair itself.

    The alias table is a short reference list; the planner broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    a = aliases.select("pair", F.col("symbol").alias("_alias"))
    return df.join(a, "pair", "left").withColumn("symbol", F.coalesce("_alias", "pair")).drop("_alias")


def requested_pairs(watchlists: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct ``(list_name, pair)`` requested by each watchlist.

    Entries are trimmed and upper-cased; names with ``/`` are pairs as they
    stand, other names resolve through ``routes.code``; unknown codes drop.
    """
    e = (watchlists.select("list_name", F.upper(F.regexp_replace("entry", r"^\s+|\s+$", "")).alias("entry"))
         .where(F.col("entry").isNotNull() & (F.col("entry") != "")))
    direct = e.where(F.col("entry").contains("/")).select("list_name", F.col("entry").alias("pair"))
    routed = (e.where(~F.col("entry").contains("/"))
              .join(routes.select(F.col("code").alias("entry"), "pair"), "entry")
              .select("list_name", "pair"))
    return direct.unionByName(routed).distinct()


def subscription_filter(messages: DataFrame, watchlists: DataFrame, routes: DataFrame) -> DataFrame:
    """Accepted messages of the pairs each watchlist requests.

    The requested-pair table comes from user watchlists; the planner
    broadcasts it when its measured size allows, and shuffles otherwise.
    """
    wanted = requested_pairs(watchlists, routes)
    return messages.select("msg_offset", "pair").join(wanted, "pair").select("list_name", "msg_offset", "pair")


def trade_tape(frames: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed trades from the feed's trade messages, each with its place in its message.

    Trades without a finite positive price and volume, a time and a side are left out.
    Redelivered frames count once; equal trades in different frames all stay."""
    found = decode_trades(frames.select("msg_offset", "received_at", "value"))
    whole = F.expr(f"""trade.price > 0 AND trade.price < {INF} AND trade.volume > 0 AND trade.volume < {INF}
        AND trade.trade_ts IS NOT NULL AND trade.side IS NOT NULL""")
    trades = found.where(whole).select("msg_offset", "trade_pos", "pair", "received_at", "trade.*")
    return with_symbol(trades.dropDuplicates(["msg_offset", "trade_pos"]), aliases).select(
        "msg_offset", "trade_pos", "pair", "symbol", "received_at", "trade_ts", "side", "price", "volume")
