"""Quote and feature expressions over snapshot columns ``bids`` and ``asks``
(arrays of ``struct<price double, volume double>``, best level first).

All are built-in Spark expressions, so they run inside the JVM; none needs a
Python UDF.  Spark orders NaN above every number (``NaN > 0`` is true), so
tests for positive or finite values spell out the NaN case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = "double('Infinity')"


def first_level(side: str) -> Column:
    """First stored level of a side, or null for an empty side (no re-sorting)."""
    return F.get(F.col(side), 0)


def bid_price() -> Column:
    return first_level("bids")["price"]


def bid_volume() -> Column:
    return first_level("bids")["volume"]


def ask_price() -> Column:
    return first_level("asks")["price"]


def ask_volume() -> Column:
    return first_level("asks")["volume"]


def spread() -> Column:
    """Ask minus bid of the first stored levels; null when a side is empty."""
    return ask_price() - bid_price()


def mid() -> Column:
    """Mean of the first stored bid and ask; null when a side is empty."""
    return (bid_price() + ask_price()) / F.lit(2.0)


def weighted_mid() -> Column:
    """Volume-weighted price over every stored level of both sides.

    Falls back to ``mid()`` when the total volume is 0 or negative; a NaN
    price or volume gives NaN.
    """
    return F.expr(f"""
      CASE WHEN aggregate(concat(bids, asks), 0D, (acc, x) -> acc + x.volume) > 0
           THEN aggregate(concat(bids, asks), 0D, (acc, x) -> acc + x.price * x.volume)
                / aggregate(concat(bids, asks), 0D, (acc, x) -> acc + x.volume)
           ELSE (get(bids, 0).price + get(asks, 0).price) / 2 END""")


def is_crossed() -> Column:
    """Both sides present and first bid at or above first ask (NaN compares false)."""
    return F.expr("""coalesce(size(bids) > 0 AND size(asks) > 0
        AND NOT isnan(get(bids, 0).price) AND NOT isnan(get(asks, 0).price)
        AND get(bids, 0).price >= get(asks, 0).price, false)""")


def _valid_price(x: str) -> str:
    return f"({x} > 0 AND {x} < {INF})"


def _positive_volume(x: str) -> str:
    return f"({x} > 0 AND NOT isnan({x}))"


def padded(side: str, field: str, depth: int) -> Column:
    """First ``depth`` values of ``field`` on a side, zero-padded to ``depth``."""
    return F.expr(f"slice(concat(transform({side}, x -> x.{field}), array_repeat(0D, {depth})), 1, {depth})")


def reference_price_parts(depth: int) -> tuple[Column, Column]:
    """``(ref_price, used_fallback)`` of the depth-limited reference price.

    A level within ``depth`` counts when its price is finite and above 0 and
    weighs its volume when that is above 0.  With positive total weight the
    price is the weighted mean; otherwise the mean of two valid best prices
    (``used_fallback``); otherwise null.
    """
    lv = f"concat(slice(bids, 1, {depth}), slice(asks, 1, {depth}))"
    w = f"CASE WHEN {_valid_price('x.price')} AND {_positive_volume('x.volume')} THEN x.volume ELSE 0D END"
    total = f"aggregate({lv}, 0D, (acc, x) -> acc + {w})"
    num = f"aggregate({lv}, 0D, (acc, x) -> acc + CASE WHEN {_valid_price('x.price')} AND {_positive_volume('x.volume')} THEN x.price * x.volume ELSE 0D END)"
    b0, a0 = "get(bids, 0).price", "get(asks, 0).price"
    fallback_ok = f"({b0} IS NOT NULL AND {a0} IS NOT NULL AND {_valid_price(b0)} AND {_valid_price(a0)})"
    ref = F.expr(f"""CASE WHEN {total} > 0 THEN {num} / {total}
                      WHEN {fallback_ok} THEN ({b0} + {a0}) / 2 END""")
    used = F.expr(f"CASE WHEN {total} > 0 THEN false WHEN {fallback_ok} THEN true END")
    return ref, used


def level_features(depth: int, ref: str = "ref_price") -> Column:
    """Raw feature vector of ``4 * depth`` doubles: bid price features, bid
    volume features, ask price features, ask volume features.

    Price feature: ``price / ref - 1`` for a finite positive price, else 0.
    Volume feature: ``ln(1 + volume)`` for a positive volume, else 0.  Any
    non-finite result becomes 0.
    """
    def fin(e: str) -> str:
        return f"CASE WHEN isnan({e}) OR abs({e}) = {INF} THEN 0D ELSE {e} END"

    def prices(side: str) -> str:
        return (f"transform(slice(concat(transform({side}, x -> x.price), array_repeat(0D, {depth})), 1, {depth}), "
                f"p -> {fin(f'CASE WHEN {_valid_price('p')} THEN p / {ref} - 1 ELSE 0D END')})")

    def volumes(side: str) -> str:
        return (f"transform(slice(concat(transform({side}, x -> x.volume), array_repeat(0D, {depth})), 1, {depth}), "
                f"v -> {fin(f'CASE WHEN {_positive_volume('v')} THEN ln(1 + v) ELSE 0D END')})")

    return F.expr(f"concat({prices('bids')}, {volumes('bids')}, {prices('asks')}, {volumes('asks')})")


def snapshot_vector(depth: int, ref: str = "ref_price") -> Column:
    """Feature vector priced on ``ref`` with no masking: ``price / ref - 1``
    (a zero price gives -1, NaN stays NaN) and ``ln(1 + max(volume, 0))``;
    each block holds the first ``depth`` stored levels, zero-padded."""
    def block(side: str, body: str) -> str:
        return (f"slice(concat(transform(slice({side}, 1, {depth}), x -> {body}), "
                f"array_repeat(0D, {depth})), 1, {depth})")

    pb = block("bids", f"x.price / {ref} - 1")
    vb = block("bids", "ln(1 + greatest(x.volume, 0D))")
    pa = block("asks", f"x.price / {ref} - 1")
    va = block("asks", "ln(1 + greatest(x.volume, 0D))")
    return F.expr(f"concat({pb}, {vb}, {pa}, {va})")


def is_finite(c: Column) -> Column:
    return (~F.isnan(c)) & (F.abs(c) != F.lit(float("inf")))
