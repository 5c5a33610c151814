"""Decoding of captured exchange frames into typed book messages.

A frame is JSON text.  A book message is an array of four or more items whose
second-last item is a channel string starting ``book-``, whose last item is
the pair string, and which holds at least one JSON object (a payload) between
the first item and the last two.  A payload carries bid levels under ``bs``
(a full image) or ``b`` (updates) and ask levels under ``as`` or ``a``.  A
level is ``[price, volume, epoch_seconds?, ...]`` with decimal strings; any
other shape is skipped.  A price, volume or time that is not a decimal number
rejects the message: levels before it still apply, later ones do not.

Everything here is one Spark SQL expression over the frame text, parsed once
into a VARIANT, so decoding is a narrow map inside whole-stage execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number as written in frames: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The parser stops at the end of the first JSON value.  A frame is therefore
# parsed as the first of two items, and only counts when the second is reached.
AFTER_FRAME = "end of frame"

FRAME_STATUS_NOT_JSON = "not_json"
FRAME_STATUS_NOT_BOOK = "not_book"
FRAME_STATUS_BOOK = "book"


def _num(item: str) -> str:
    """A level item (string) when it is a decimal number, else null."""
    return f"CASE WHEN regexp_like({item}, '{DECIMAL_PATTERN}') THEN {item} END"


def _side_entries(side: str, levels: str, pos: str, reset: str) -> str:
    """Entries of one side; ``levels`` is ``array<array<string>>`` with a
    null element for a level that is not an array."""
    return f"""transform({levels}, (lv, j) -> named_struct(
        'payload_pos', {pos}, 'is_reset', {reset}, 'side', '{side}', 'level_pos', j,
        'shape_ok', coalesce(size(lv) >= 2, false),
        'p_s', {_num('get(lv, 0)')}, 'v_s', {_num('get(lv, 1)')},
        'has_t', coalesce(size(lv) >= 3, false), 't_s', {_num('get(lv, 2)')}))"""


def _as_levels(v: str) -> str:
    """A side value as ``array<array<string>>``: one cast for a clean side,
    else level by level (a level that is not an array becomes null, an item
    that is not a scalar becomes its JSON text or null)."""
    fast = f"try_variant_get({v}, '$', 'array<array<string>>')"
    slow = (f"transform(try_variant_get({v}, '$', 'array<variant>'), l -> transform("
            f"try_variant_get(l, '$', 'array<variant>'), it -> try_variant_get(it, '$', 'string')))")
    return f"coalesce({fast}, {slow})"


def _side_levels(m: str, image_key: str, update_key: str) -> str:
    img = _as_levels(f"{m}['{image_key}']")
    upd = _as_levels(f"{m}['{update_key}']")
    return f"CASE WHEN size({img}) > 0 THEN {img} ELSE coalesce({upd}, array()) END"


def with_items(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_v``, the frame as a variant (null unless all of its text is JSON), and
    ``_arr``, its items when it is an array."""
    wrapped = f"""try_variant_get(try_parse_json(concat('[', {value}, ',"{AFTER_FRAME}"]')), '$', 'array<variant>')"""
    return (frames
            .withColumn("_w", F.expr(wrapped))
            .withColumn("_v", F.expr(f"CASE WHEN size(_w) = 2 AND try_variant_get(_w[1], '$', 'string') = '{AFTER_FRAME}' "
                                     "THEN _w[0] END"))
            .withColumn("_arr", F.expr("try_variant_get(_v, '$', 'array<variant>')")))


def decode_trades(frames: DataFrame, value: str = "value") -> DataFrame:
    """One row per item in the list of every trade message, with ``pair``, ``trade_pos``
    and ``trade``: price, volume, time and side, or null where the item is not a trade.

    A trade message is ``[id, [trade, ...], "trade", pair]``, and a trade
    ``[price, volume, epoch_seconds, "b" or "s", ...]`` with decimal text or numbers."""
    text = lambda v: f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN try_variant_get({v}, '$', 'string') END"
    number = lambda i: _num(f"try_variant_get(get(_trade, {i}), '$', 'string')")
    # Most frames are not about trades, and their text shows it before it is parsed: the
    # word stands there as it is, unless characters are written as escapes.
    spelled = F.contains(F.col(value), F.lit('"trade"')) | F.contains(F.col(value), F.lit("\\u"))
    messages = (with_items(frames.where(spelled), value)
                .where(F.expr(f"size(_arr) = 4 AND {text('get(_arr, 2)')} = 'trade'"))
                .withColumn("pair", F.expr(text("get(_arr, 3)"))).where(F.col("pair").isNotNull()))
    items = messages.select(*frames.columns, "pair", F.posexplode(
        F.expr("try_variant_get(get(_arr, 1), '$', 'array<variant>')")).alias("trade_pos", "_item"))
    trade = F.expr(f"""CASE WHEN size(_trade) >= 4 THEN struct(
        cast({number(0)} AS double) AS price, cast({number(1)} AS double) AS volume,
        timestamp_micros(try_cast(try_cast({number(2)} AS decimal(38, 9)) * 1000000 AS bigint)) AS trade_ts,
        decode({text('get(_trade, 3)')}, 'b', 'buy', 's', 'sell') AS side) END""")
    return (items.withColumn("_trade", F.expr("try_variant_get(_item, '$', 'array<variant>')"))
            .withColumn("trade", trade).drop("_item", "_trade"))


def decode_frames(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add a struct column ``msg`` describing each frame.

    Fields: ``status`` (``not_json``, ``not_book`` or ``book``), ``pair``,
    ``channel``, ``n_payloads``, ``rejected``, ``payload_resets`` (reset flag
    of each payload the decoder reached, by position) and ``levels``: the
    emitted level changes in application order (payload, bids, asks, level),
    plus one placeholder with null side for a reached payload that emitted no
    level.  Intermediate arrays are separate projections; Spark keeps each as
    its own column instead of inlining it where it is used several times.
    """
    n = "size(_arr)"
    second_last = f"get(_arr, {n} - 2)"
    last = f"get(_arr, {n} - 1)"
    is_book = f"""coalesce({n} >= 4
        AND schema_of_variant({second_last}) = 'STRING'
        AND startswith(try_variant_get({second_last}, '$', 'string'), 'book-')
        AND schema_of_variant({last}) = 'STRING', false)"""
    payloads = f"""CASE WHEN {is_book} THEN filter(transform(slice(_arr, 2, greatest({n} - 3, 0)),
        x -> try_variant_get(x, '$', 'map<string,variant>')), m -> m IS NOT NULL) END"""
    reset = "(map_contains_key(m, 'bs') OR map_contains_key(m, 'as'))"
    marker = ("array(named_struct('payload_pos', i, 'is_reset', " + reset + ", 'side', CAST(NULL AS STRING), "
              "'level_pos', CAST(NULL AS INT), 'shape_ok', false, 'p_s', CAST(NULL AS STRING), "
              "'v_s', CAST(NULL AS STRING), 'has_t', false, 't_s', CAST(NULL AS STRING)))")
    entries = f"""flatten(transform(_payloads, (m, i) -> concat({marker},
        {_side_entries('bid', _side_levels('m', 'bs', 'b'), 'i', reset)},
        {_side_entries('ask', _side_levels('m', 'as', 'a'), 'i', reset)})))"""
    bad = "e -> e.shape_ok AND (e.p_s IS NULL OR e.v_s IS NULL OR (e.has_t AND e.t_s IS NULL))"
    first_bad = f"array_position(transform(_entries, {bad}), true)"
    kept = "CASE WHEN _first_bad > 0 THEN slice(_entries, 1, _first_bad - 1) ELSE _entries END"
    emitted = """filter(_kept, e -> (e.side IS NOT NULL AND e.shape_ok) OR (e.side IS NULL AND NOT exists(
        _kept, k -> k.payload_pos = e.payload_pos AND k.side IS NOT NULL AND k.shape_ok)))"""
    typed = """transform(_emitted, e -> named_struct(
        'payload_pos', e.payload_pos, 'is_reset', e.is_reset, 'side', e.side, 'level_pos', e.level_pos,
        'price', CAST(e.p_s AS DOUBLE), 'volume', CAST(e.v_s AS DOUBLE),
        'level_ts', CASE WHEN e.has_t THEN timestamp_micros(try_cast(try_cast(e.t_s AS DECIMAL(38, 9)) * 1000000 AS BIGINT)) END))"""
    resets = "transform(filter(_kept, e -> e.side IS NULL), e -> e.is_reset)"
    msg = f"""
      CASE WHEN _v IS NULL THEN named_struct('status', '{FRAME_STATUS_NOT_JSON}', 'pair', CAST(NULL AS STRING),
             'channel', CAST(NULL AS STRING), 'n_payloads', CAST(NULL AS INT), 'rejected', CAST(NULL AS BOOLEAN),
             'payload_resets', CAST(NULL AS ARRAY<BOOLEAN>), 'levels', NULL)
           WHEN _payloads IS NULL OR size(_payloads) = 0 THEN named_struct('status', '{FRAME_STATUS_NOT_BOOK}',
             'pair', CAST(NULL AS STRING), 'channel', CAST(NULL AS STRING), 'n_payloads', CAST(NULL AS INT),
             'rejected', CAST(NULL AS BOOLEAN), 'payload_resets', CAST(NULL AS ARRAY<BOOLEAN>), 'levels', NULL)
           ELSE named_struct('status', '{FRAME_STATUS_BOOK}',
             'pair', try_variant_get({last}, '$', 'string'),
             'channel', try_variant_get({second_last}, '$', 'string'),
             'n_payloads', size(_payloads), 'rejected', _first_bad > 0,
             'payload_resets', {resets}, 'levels', {typed}) END"""
    cols = frames.columns
    return (with_items(frames, value)
            .withColumn("_payloads", F.expr(payloads))
            .withColumn("_entries", F.expr(entries))
            .withColumn("_first_bad", F.expr(first_bad))
            .withColumn("_kept", F.expr(kept))
            .withColumn("_emitted", F.expr(emitted))
            # A one-row generator: filters on the decoded fields cannot be
            # pushed below it, so the decoding runs once per frame.
            .select(*cols, F.explode(F.array(F.expr(msg))).alias("msg")))
