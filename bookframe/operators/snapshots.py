"""Per-snapshot projections: best levels, spread, mids, depth padding,
reference prices and feature vectors.

Each is a narrow projection over ``l2_snapshots``-shaped rows (one output row
per input row, repeats kept), so it runs inside the scan's stage with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookframe.functions import quotes as q

KEY_COLS = ["exchange", "symbol", "timestamp", "sequence"]
ON_INVALID = ("error", "drop")


def _check_depth(depth: int) -> None:
    if depth <= 0:
        raise ValueError(f"depth must be positive, got {depth}")


def top_of_book(snapshots: DataFrame) -> DataFrame:
    """First stored bid and ask of each snapshot, as stored (null for an empty side)."""
    return snapshots.select(
        *KEY_COLS,
        q.bid_price().alias("bid_price"), q.bid_volume().alias("bid_volume"),
        q.ask_price().alias("ask_price"), q.ask_volume().alias("ask_volume"),
    )


def spread_mid(snapshots: DataFrame) -> DataFrame:
    """Spread and mid of the first stored levels; null when a side is empty."""
    return snapshots.select(*KEY_COLS, q.spread().alias("spread"), q.mid().alias("mid"))


def weighted_mid(snapshots: DataFrame) -> DataFrame:
    """Volume-weighted mid over all stored levels, falling back to the mid."""
    return snapshots.select(*KEY_COLS, q.weighted_mid().alias("weighted_mid"))


def quote_metrics(snapshots: DataFrame) -> DataFrame:
    """Best levels, spread, mid, weighted mid and crossed flag in one row."""
    return snapshots.select(
        *KEY_COLS,
        q.bid_price().alias("bid_price"), q.bid_volume().alias("bid_volume"),
        q.ask_price().alias("ask_price"), q.ask_volume().alias("ask_volume"),
        q.spread().alias("spread"), q.mid().alias("mid"),
        q.weighted_mid().alias("weighted_mid"), q.is_crossed().alias("is_crossed"),
    )


def crossed_books(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose first bid is at or above the first ask."""
    return (snapshots
            .where(q.is_crossed())
            .select(*KEY_COLS, q.bid_price().alias("best_bid"), q.ask_price().alias("best_ask"))
            .withColumn("cross", F.col("best_bid") - F.col("best_ask")))


def side_volume(side: str, depth: int) -> Column:
    """Volume within the first ``depth`` stored levels of a side.  Volumes that are
    not finite and above 0 count as 0."""
    counted = F.transform(F.slice(side, 1, depth), lambda lv: F.when(
        q.is_finite(lv["volume"]) & (lv["volume"] > 0), lv["volume"]).otherwise(0.0))
    return F.coalesce(F.aggregate(counted, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))


def book_imbalance(snapshots: DataFrame, depth: int = 10) -> DataFrame:
    """Volume on each side within the first ``depth`` stored levels, and their
    difference over their sum: 1 for bids only, -1 for asks only, null for neither."""
    _check_depth(depth)
    both = F.col("bid_depth") + F.col("ask_depth")
    return (snapshots.select(*KEY_COLS, side_volume("bids", depth).alias("bid_depth"),
                             side_volume("asks", depth).alias("ask_depth"))
            .withColumn("imbalance", F.when(both > 0, (F.col("bid_depth") - F.col("ask_depth")) / both)))


def depth_pad(snapshots: DataFrame, depth: int = 10) -> DataFrame:
    """Cut or zero-pad each side to ``depth`` as four arrays of doubles."""
    _check_depth(depth)
    return snapshots.select(
        *KEY_COLS,
        q.padded("bids", "price", depth).alias("bid_prices"),
        q.padded("bids", "volume", depth).alias("bid_volumes"),
        q.padded("asks", "price", depth).alias("ask_prices"),
        q.padded("asks", "volume", depth).alias("ask_volumes"),
    )


def _apply_on_invalid(df: DataFrame, ref: str, on_invalid: str, what: str) -> DataFrame:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    if on_invalid == "drop":
        return df.where(F.col(ref).isNotNull())
    message = f"{what}: a snapshot has no usable reference price"
    # A condition on rows is checked whichever columns the reader selects.
    return df.where(F.when(F.col(ref).isNull(), F.raise_error(F.lit(message)).cast("boolean")).otherwise(True))


def with_reference_price(snapshots: DataFrame, depth: int = 10, on_invalid: str = "error") -> DataFrame:
    """Add ``ref_price`` and ``used_fallback`` to every snapshot column."""
    _check_depth(depth)
    ref, used = q.reference_price_parts(depth)
    out = snapshots.withColumn("ref_price", ref).withColumn("used_fallback", used)
    return _apply_on_invalid(out, "ref_price", on_invalid, "reference_price")


def reference_price(snapshots: DataFrame, depth: int = 10, on_invalid: str = "error") -> DataFrame:
    """Depth-limited volume-weighted price over valid levels, else the mid of
    valid best prices; invalid rows raise or are dropped per ``on_invalid``."""
    return with_reference_price(snapshots, depth, on_invalid).select(*KEY_COLS, "ref_price", "used_fallback")


def with_level_features(snapshots: DataFrame, depth: int = 10, on_invalid: str = "error") -> DataFrame:
    """Add ``ref_price`` and the raw ``features`` vector to every snapshot column."""
    out = with_reference_price(snapshots, depth, on_invalid)
    return out.withColumn("features", q.level_features(depth))


def level_features(snapshots: DataFrame, depth: int = 10, on_invalid: str = "error") -> DataFrame:
    """Relative price and log-volume features per level, in four blocks."""
    return with_level_features(snapshots, depth, on_invalid).select(*KEY_COLS, "ref_price", "features")


def snapshot_feature_vector(snapshots: DataFrame, depth: int = 10, on_invalid: str = "error") -> DataFrame:
    """Feature vector priced on the all-level weighted mid (then the mid),
    with no price masking."""
    _check_depth(depth)
    wm, m = q.weighted_mid(), q.mid()

    def usable(c):
        return c.isNotNull() & q.is_finite(c) & (c > 0)

    ref = F.when(usable(wm), wm).when(usable(m), m)
    out = _apply_on_invalid(snapshots.withColumn("ref_price", ref), "ref_price", on_invalid,
                            "snapshot_feature_vector")
    return out.select(*KEY_COLS, "ref_price", q.snapshot_vector(depth).alias("features"))
