"""Jobs over typed snapshots: quote views, features and monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookframe.operators import monitoring as mon
from bookframe.operators import ordering as o
from bookframe.operators import snapshots as snap
from bookframe.sources.tables import read_table


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "l2_snapshots")


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    return snap.top_of_book(_snapshots(spark, root))


def spread_mid(spark: SparkSession, root: str) -> DataFrame:
    return snap.spread_mid(_snapshots(spark, root))


def weighted_mid(spark: SparkSession, root: str) -> DataFrame:
    return snap.weighted_mid(_snapshots(spark, root))


def quote_metrics(spark: SparkSession, root: str) -> DataFrame:
    return snap.quote_metrics(_snapshots(spark, root))


def crossed_books(spark: SparkSession, root: str) -> DataFrame:
    return snap.crossed_books(_snapshots(spark, root))


def depth_pad(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    return snap.depth_pad(_snapshots(spark, root), depth)


def reference_price(spark: SparkSession, root: str, depth: int = 10, on_invalid: str = "drop") -> DataFrame:
    """Reference prices; the capture holds rows without one, so rows are
    dropped by default here (``on_invalid='error'`` raises on them)."""
    return snap.reference_price(_snapshots(spark, root), depth, on_invalid)


def level_features(spark: SparkSession, root: str, depth: int = 10, on_invalid: str = "drop") -> DataFrame:
    return snap.level_features(_snapshots(spark, root), depth, on_invalid)


def snapshot_feature_vector(spark: SparkSession, root: str, depth: int = 10,
                            on_invalid: str = "drop") -> DataFrame:
    return snap.snapshot_feature_vector(_snapshots(spark, root), depth, on_invalid)


def book_imbalance(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    return snap.book_imbalance(_snapshots(spark, root), depth)


def snapshot_gap_report(spark: SparkSession, root: str, threshold_us: int = 900_000_000) -> DataFrame:
    """Outages: where in the capture period an exchange and symbol has no snapshot."""
    return mon.snapshot_gaps(_snapshots(spark, root), threshold_us)


def snapshot_rate(spark: SparkSession, root: str, interval: str = "1 minute") -> DataFrame:
    return mon.snapshot_rate(_snapshots(spark, root), interval)


def snapshot_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return mon.snapshot_freshness(_snapshots(spark, root), as_of)


def sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    plain = read_table(spark, root, "l2_snapshots", spread=False)
    return mon.sequence_audit(_snapshots(spark, root), o.bucket_span(plain, F.unix_micros("timestamp")))


def snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    return mon.snapshot_quality(_snapshots(spark, root))


def spread_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    return mon.spread_stats_hourly(_snapshots(spark, root))


def spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mon.spread_quantiles(_snapshots(spark, root))


def spread_regime_report(spark: SparkSession, root: str, depth: int = 10) -> DataFrame:
    """Daily spread and depth percentiles per symbol and exchange, to compare venues."""
    return mon.spread_regimes(_snapshots(spark, root), depth)


def symbol_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return mon.symbol_daily_summary(_snapshots(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some of the jobs above return.

TOP_OF_BOOK_SQL = """
SELECT exchange, symbol, timestamp, sequence,
       bids[1].price AS bid_price, bids[1].volume AS bid_volume,
       asks[1].price AS ask_price, asks[1].volume AS ask_volume
FROM l2_snapshots"""

SPREAD_MID_SQL = """
SELECT exchange, symbol, timestamp, sequence,
       asks[1].price - bids[1].price AS spread, (bids[1].price + asks[1].price) / 2 AS mid
FROM l2_snapshots"""

CROSSED_BOOKS_SQL = """
SELECT exchange, symbol, timestamp, sequence, bids[1].price AS best_bid, asks[1].price AS best_ask,
       bids[1].price - asks[1].price AS cross
FROM l2_snapshots
WHERE len(bids) > 0 AND len(asks) > 0 AND NOT isnan(bids[1].price) AND NOT isnan(asks[1].price)
  AND bids[1].price >= asks[1].price"""

SNAPSHOT_RATE_SQL = """
SELECT exchange, symbol, time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end, count(*) AS n_snapshots
FROM l2_snapshots GROUP BY ALL"""

SPREAD_STATS_HOURLY_SQL = """
WITH v AS (
  SELECT symbol, date_trunc('hour', timestamp) AS hour_start, bids[1].price AS b, asks[1].price AS a
  FROM l2_snapshots
  WHERE len(bids) > 0 AND len(asks) > 0 AND bids[1].price > 0 AND asks[1].price > 0
    AND isfinite(bids[1].price) AND isfinite(asks[1].price))
SELECT symbol, hour_start, count(*) AS n, avg(a - b) AS avg_spread, min(a - b) AS min_spread,
       max(a - b) AS max_spread, avg((a - b) / ((a + b) / 2)) AS avg_rel_spread
FROM v GROUP BY ALL"""

SPREAD_REGIME_SQL = """
WITH v AS (
  SELECT symbol, exchange, CAST(timestamp AS DATE) AS day,
         (asks[1].price - bids[1].price) / ((asks[1].price + bids[1].price) / 2) AS spread,
         coalesce(list_sum([x.volume FOR x IN bids[1:10] IF x.volume > 0 AND isfinite(x.volume)]), 0)
         + coalesce(list_sum([x.volume FOR x IN asks[1:10] IF x.volume > 0 AND isfinite(x.volume)]), 0) AS depth
  FROM l2_snapshots
  WHERE bids[1].price > 0 AND asks[1].price > 0 AND isfinite(bids[1].price) AND isfinite(asks[1].price)),
r AS (
  SELECT *, 100 * row_number() OVER (PARTITION BY symbol, exchange, day ORDER BY spread) AS s,
         100 * row_number() OVER (PARTITION BY symbol, exchange, day ORDER BY depth) AS d,
         count(*) OVER (PARTITION BY symbol, exchange, day) AS rows
  FROM v)
SELECT symbol, exchange, day, count(*) AS n,
       min(spread) FILTER (WHERE s >= 10 * rows) AS spread_p10, min(spread) FILTER (WHERE s >= 50 * rows) AS spread_p50,
       min(spread) FILTER (WHERE s >= 90 * rows) AS spread_p90, min(depth) FILTER (WHERE d >= 10 * rows) AS depth_p10,
       min(depth) FILTER (WHERE d >= 50 * rows) AS depth_p50, min(depth) FILTER (WHERE d >= 90 * rows) AS depth_p90
FROM r GROUP BY ALL"""

SEQUENCE_AUDIT_SQL = """
WITH s AS (
  SELECT exchange, symbol, timestamp, sequence,
         lag(sequence) OVER (PARTITION BY exchange, symbol ORDER BY timestamp, sequence) AS prev
  FROM l2_snapshots)
SELECT exchange, symbol, count(*) AS n_rows,
       arg_min(sequence, (timestamp, sequence)) AS first_sequence,
       arg_max(sequence, (timestamp, sequence)) AS last_sequence,
       count(*) FILTER (WHERE sequence - prev > 1) AS n_gaps,
       coalesce(sum(sequence - prev - 1) FILTER (WHERE sequence - prev > 1), 0) AS n_missing,
       count(*) FILTER (WHERE sequence = prev) AS n_repeats,
       count(*) FILTER (WHERE sequence = 1 AND prev > 1) AS n_restarts,
       count(*) FILTER (WHERE sequence < prev AND NOT (sequence = 1 AND prev > 1)) AS n_backward
FROM s GROUP BY ALL"""

WEIGHTED_MID_SQL = """
WITH t AS (
  SELECT *, coalesce(list_sum(list_transform(list_concat(bids, asks), lambda x: x.volume)), 0) AS tot,
         coalesce(list_sum(list_transform(list_concat(bids, asks), lambda x: x.price * x.volume)), 0) AS num
  FROM l2_snapshots)
SELECT exchange, symbol, timestamp, sequence,
       CASE WHEN tot > 0 THEN num / tot ELSE (bids[1].price + asks[1].price) / 2 END AS weighted_mid
FROM t"""

QUOTE_METRICS_SQL = """
WITH t AS (
  SELECT *, coalesce(list_sum(list_transform(list_concat(bids, asks), lambda x: x.volume)), 0) AS tot,
         coalesce(list_sum(list_transform(list_concat(bids, asks), lambda x: x.price * x.volume)), 0) AS num
  FROM l2_snapshots)
SELECT exchange, symbol, timestamp, sequence,
       bids[1].price AS bid_price, bids[1].volume AS bid_volume, asks[1].price AS ask_price, asks[1].volume AS ask_volume,
       asks[1].price - bids[1].price AS spread, (bids[1].price + asks[1].price) / 2 AS mid,
       CASE WHEN tot > 0 THEN num / tot ELSE (bids[1].price + asks[1].price) / 2 END AS weighted_mid,
       coalesce(len(bids) > 0 AND len(asks) > 0 AND NOT isnan(bids[1].price) AND NOT isnan(asks[1].price)
                AND bids[1].price >= asks[1].price, false) AS is_crossed
FROM t"""

DEPTH_PAD_SQL = """
SELECT exchange, symbol, timestamp, sequence,
       list_resize(list_transform(bids, lambda x: x.price), 10, 0.0) AS bid_prices,
       list_resize(list_transform(bids, lambda x: x.volume), 10, 0.0) AS bid_volumes,
       list_resize(list_transform(asks, lambda x: x.price), 10, 0.0) AS ask_prices,
       list_resize(list_transform(asks, lambda x: x.volume), 10, 0.0) AS ask_volumes
FROM l2_snapshots"""

REFERENCE_PRICE_SQL = """
WITH lv AS (
  SELECT *, list_concat(list_slice(bids, 1, 10), list_slice(asks, 1, 10)) AS l FROM l2_snapshots),
w AS (
  SELECT *,
    coalesce(list_sum(list_transform(l, lambda x: CASE WHEN isfinite(x.price) AND x.price > 0
                                                   AND x.volume > 0 AND NOT isnan(x.volume)
                                              THEN x.volume ELSE 0.0 END)), 0) AS tot,
    coalesce(list_sum(list_transform(l, lambda x: CASE WHEN isfinite(x.price) AND x.price > 0
                                                   AND x.volume > 0 AND NOT isnan(x.volume)
                                              THEN x.price * x.volume ELSE 0.0 END)), 0) AS num,
    len(bids) > 0 AND len(asks) > 0 AND isfinite(bids[1].price) AND bids[1].price > 0
      AND isfinite(asks[1].price) AND asks[1].price > 0 AS fb_ok
  FROM lv)
SELECT exchange, symbol, timestamp, sequence,
       CASE WHEN tot > 0 THEN num / tot ELSE (bids[1].price + asks[1].price) / 2 END AS ref_price,
       NOT (tot > 0) AS used_fallback
FROM w WHERE tot > 0 OR fb_ok"""

SNAPSHOT_QUALITY_SQL = """
WITH lv AS (
  SELECT *, list_concat(list_slice(bids, 1, 10), list_slice(asks, 1, 10)) AS l FROM l2_snapshots),
w AS (
  SELECT *,
    coalesce(list_sum(list_transform(l, lambda x: CASE WHEN isfinite(x.price) AND x.price > 0
                                                   AND x.volume > 0 AND NOT isnan(x.volume)
                                              THEN x.volume ELSE 0.0 END)), 0) AS tot,
    len(bids) > 0 AND len(asks) > 0 AND isfinite(bids[1].price) AND bids[1].price > 0
      AND isfinite(asks[1].price) AND asks[1].price > 0 AS fb_ok
  FROM lv)
SELECT exchange, symbol, count(*) AS n_rows,
       count(*) FILTER (WHERE len(bids) = 0) AS n_empty_bids,
       count(*) FILTER (WHERE len(asks) = 0) AS n_empty_asks,
       count(*) FILTER (WHERE list_bool_or(list_transform(list_concat(bids, asks),
                                   lambda x: NOT (isfinite(x.price) AND x.price > 0)))) AS n_bad_price,
       count(*) FILTER (WHERE list_bool_or(list_transform(list_concat(bids, asks),
                                   lambda x: NOT (isfinite(x.volume) AND x.volume > 0)))) AS n_bad_volume,
       count(*) FILTER (WHERE len(bids) > 0 AND len(asks) > 0 AND NOT isnan(bids[1].price)
                          AND NOT isnan(asks[1].price) AND bids[1].price >= asks[1].price) AS n_crossed,
       count(*) FILTER (WHERE NOT (tot > 0 OR fb_ok)) AS n_no_ref_price
FROM w GROUP BY ALL"""

SYMBOL_DAILY_SUMMARY_SQL = """
SELECT exchange, symbol, CAST(timestamp AS DATE) AS day, count(*) AS n_snapshots,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, min(sequence) AS min_sequence,
       max(sequence) AS max_sequence,
       count(DISTINCT (exchange, symbol, timestamp, bids, asks, sequence)) AS n_distinct,
       count(*) FILTER (WHERE (len(bids) = 0) <> (len(asks) = 0)) AS n_one_sided
FROM l2_snapshots GROUP BY ALL"""

SNAPSHOT_FRESHNESS_SQL = """
WITH a AS (SELECT max(timestamp) AS as_of FROM l2_snapshots)
SELECT exchange, symbol, max(timestamp) AS latest_timestamp,
       greatest(0, epoch_us(any_value(a.as_of)) - epoch_us(max(timestamp))) AS age_us
FROM l2_snapshots, a WHERE timestamp <= a.as_of GROUP BY exchange, symbol"""
