"""Research jobs over typed snapshots: series, z-scores, samples and splits."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookframe.operators import depth as dp
from bookframe.operators import ordering as o
from bookframe.operators import series as se
from bookframe.operators import splits as sp
from bookframe.operators import trades as tr
from bookframe.operators.training import PENALTIES
from bookframe.session import materialize, run_dir
from bookframe.sources.tables import read_table

W, H, DEPTH, FRAME = 100, 10, 10, 256


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "l2_snapshots")


def _span(df: DataFrame) -> int:
    """Bucket width of the snapshot time, from the plain scan of the table
    (or from ``df`` itself when it is not a table scan)."""
    return o.bucket_span(df, F.unix_micros("timestamp"))


def _table_span(spark: SparkSession, root: str) -> int:
    return o.bucket_span(read_table(spark, root, "l2_snapshots", spread=False), F.unix_micros("timestamp"))


def _series(spark: SparkSession, root: str, depth: int = DEPTH) -> DataFrame:
    return se.feature_series(_snapshots(spark, root), depth, _table_span(spark, root))


def tick_index(spark: SparkSession, root: str) -> DataFrame:
    snaps = _snapshots(spark, root)
    return se.tick_index(snaps, _table_span(spark, root)).select("symbol", "tick", "timestamp", "sequence", "exchange", "n_rows")


def rolling_zscore(spark: SparkSession, root: str, frame: int = FRAME, depth: int = DEPTH) -> DataFrame:
    return se.rolling_zscore(_series(spark, root, depth), frame).select("symbol", "tick", "timestamp", "z")


def expanding_zscore(spark: SparkSession, root: str, depth: int = DEPTH) -> DataFrame:
    return se.expanding_zscore(_series(spark, root, depth)).select("symbol", "tick", "timestamp", "z")


def forward_return(spark: SparkSession, root: str, horizon: int = H) -> DataFrame:
    return se.forward_return(_snapshots(spark, root), horizon, _table_span(spark, root))


def sliding_windows(spark: SparkSession, root: str, window: int = W, frame: int = FRAME,
                    depth: int = DEPTH) -> DataFrame:
    s = materialize(_series(spark, root, depth))
    return se.sliding_windows(se.rolling_zscore(s, frame), s, window, n=s.count())


def sample_counts(spark: SparkSession, root: str, window: int = W, horizon: int = H,
                  depth: int = DEPTH) -> DataFrame:
    return se.sample_counts(_series(spark, root, depth), window, horizon)


def training_samples(spark: SparkSession, root: str, window: int = W, horizon: int = H, depth: int = DEPTH,
                     frame: int = FRAME) -> DataFrame:
    se.check_window(window, horizon, depth)
    s = materialize(_series(spark, root, depth))
    return se.samples(se.rolling_zscore(s, frame), s, window, horizon, n=s.count())


def _samples_index(spark: SparkSession, root: str, window: int = W, horizon: int = H) -> DataFrame:
    return sp.sample_index(_series(spark, root), window, horizon)


def holdout_split(spark: SparkSession, root: str, val_fraction: float = 0.2, test_fraction: float = 0.1) -> DataFrame:
    index = materialize(_samples_index(spark, root))
    sp.check_training_samples(index, val_fraction, test_fraction)
    return sp.holdout_split(index, val_fraction, test_fraction).select("symbol", "tick", "position", "split")


def holdout_split_by_symbol(spark: SparkSession, root: str, val_fraction: float = 0.2,
                            test_fraction: float = 0.1) -> DataFrame:
    return sp.holdout_split_by_symbol(_samples_index(spark, root), val_fraction, test_fraction)


def batch_assign(spark: SparkSession, root: str, batch_size: int = 64, seed: int = 0) -> DataFrame:
    return sp.batch_assign(sp.holdout_split(_samples_index(spark, root)), batch_size, seed)


def walk_forward_split(spark: SparkSession, root: str, folds: int = 5, horizon: int = H) -> DataFrame:
    return sp.walk_forward_split(_samples_index(spark, root, W, horizon), folds, horizon)


def purged_kfold_split(spark: SparkSession, root: str, folds: int = 5, embargo: int | None = None) -> DataFrame:
    return sp.purged_kfold_split(_samples_index(spark, root), folds, W, H, embargo)


def target_stats(spark: SparkSession, root: str) -> DataFrame:
    s = materialize(_series(spark, root))
    return sp.target_stats(se.sample_targets(s, W, H), sp.holdout_split(sp.sample_index(s, W, H)))


def feature_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which features move with the forward return, on each symbol's training period."""
    s = materialize(_series(spark, root))
    train = sp.holdout_split_by_symbol(sp.sample_index(s, W, H)).where(F.col("split") == "train").select("symbol", "tick")
    targets = se.sample_targets(s, W, H).join(train, ["symbol", "tick"])
    return se.feature_target_correlation(se.rolling_zscore(s, FRAME).select("symbol", "tick", "z"), targets)


def linear_baseline(spark: SparkSession, root: str, penalty: float = 1.0, folds: int = 5) -> DataFrame:
    """How well a linear model of each sample's newest features predicts its target on
    purged folds: the yardstick for the window model."""
    from bookframe.operators import training
    s = materialize(_series(spark, root))
    samples = (se.rolling_zscore(s, FRAME).select("symbol", "tick", se.model_inputs().alias("x"))
               .join(se.sample_targets(s, W, H), ["symbol", "tick"]))
    roles = sp.purged_kfold_split(sp.sample_index(s, W, H), folds, W, H)
    return training.linear_baseline(materialize(samples), roles, penalty)


def lead_lag_correlation(spark: SparkSession, root: str, bar_us: int = se.BAR_US, max_lag: int = 3) -> DataFrame:
    """Which symbols' moves come first: returns against those of others some bars later."""
    return se.lead_lag_correlation(se.bar_returns(_snapshots(spark, root), bar_us, DEPTH), max_lag)


def consolidated_quotes(spark: SparkSession, root: str, max_age_us: int = dp.MAX_AGE_US) -> DataFrame:
    return dp.consolidated_quotes(_snapshots(spark, root), max_age_us, _table_span(spark, root))


def depth_fills(spark: SparkSession, root: str) -> DataFrame:
    """Orders filled through the stored books, to see what fills at the best price hide."""
    return dp.depth_fills(_snapshots(spark, root), read_table(spark, root, "trade_orders"), _table_span(spark, root))


def snapshot_quote_backtest(spark: SparkSession, root: str, latency_us: int = tr.DEFAULT_LATENCY_US) -> DataFrame:
    """Backtest ``trade_orders`` against quotes read off the stored snapshots."""
    snaps = _snapshots(spark, root)
    quotes = materialize(tr.snapshot_quotes(se.tick_index(snaps, _table_span(spark, root))))
    orders = read_table(spark, root, "trade_orders")
    span = o.bucket_span(quotes, "ts_us")
    return tr.mark_to_market_pnl(tr.trade_ledger(quotes, orders, latency_us, span), tr.mark_price(quotes))


def feature_table_build(spark: SparkSession, root: str, out_dir: str | None = None, frame: int = FRAME,
                        depth: int = DEPTH) -> DataFrame:
    """Write raw and normalized feature rows partitioned by symbol and UTC
    day.  Dynamic partition overwrite makes a rerun replace exactly the
    partitions it writes."""
    out_dir = out_dir or run_dir(spark, "feature_table")
    s = materialize(_series(spark, root, depth))
    z = se.rolling_zscore(s, frame).select("symbol", "tick", "z")
    rows = (s.join(z, ["symbol", "tick"]).withColumn("day", F.to_date("timestamp"))
            .select("symbol", "tick", "timestamp", "ref_price", "features", "z", "day"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("symbol", "day").parquet(out_dir)
    return spark.read.parquet(out_dir).select("symbol", "tick", "timestamp", "ref_price", "features", "z")


def write_run_record(spark: SparkSession, path: str, record: dict) -> None:
    """Store a small JSON record (parameters, split sizes) beside an output."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(os.path.join(path, "_run_record"))


def score_windows(spark: SparkSession, root: str, weights_path: str | None = None) -> DataFrame:
    """Score every training window with the window model: the weights from
    ``weights_path``, else those of ``train_window_model`` on the same snapshots."""
    from bookframe.operators import scoring
    if weights_path:
        w = scoring.load_weights(weights_path)
    else:
        out_dir = run_dir(spark, "score_windows")
        train_window_model(spark, root, out_dir=out_dir)
        w = read_weights(spark, os.path.join(out_dir, "weights"))
    return scoring.score_windows(training_samples(spark, root), w).select(
        "symbol", "tick", "timestamp", "target", "prediction")


def _weights_table(spark: SparkSession, weights: dict, path: str) -> None:
    rows = [(k, [float(x) for x in v.ravel()], list(v.shape)) for k, v in weights.items()]
    spark.createDataFrame(rows, "name string, values array<double>, shape array<int>") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def read_weights(spark: SparkSession, path: str) -> dict:
    """Weights stored by ``train_window_model`` (a small table, one row per array)."""
    import numpy as np
    return {r.name: np.array(r["values"], dtype=float).reshape(r.shape)
            for r in spark.read.parquet(path).collect()}


def train_window_model(spark: SparkSession, root: str, penalties=PENALTIES,
                       weights_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit the window model's output layer on the training split for each
    ridge penalty, keep the one with the lowest validation loss, and store
    its weights under ``out_dir``.  Returns one row per penalty."""
    from bookframe.operators import scoring, training
    out_dir = out_dir or run_dir(spark, "train_window_model")
    base = scoring.load_weights(weights_path) if weights_path else scoring.init_weights()
    s = materialize(_series(spark, root))
    samples = se.samples(se.rolling_zscore(s, FRAME), s, W, H, n=s.count())
    split = sp.holdout_split(sp.sample_index(s, W, H)).select("symbol", "tick", "split")
    fitted, rows, best = training.fit_output_layer(samples, split, base, penalties)
    _weights_table(spark, fitted, os.path.join(out_dir, "weights"))
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "penalty double, train_mse double, val_mse double, n_train long, n_val long, chosen boolean")


def model_size_sweep(spark: SparkSession, root: str, sizes=(8, 16, 32, 64)) -> DataFrame:
    """Train the window model at several widths on the same samples, to choose one by
    its validation loss.  ``val_mse_zero`` is the loss of always predicting 0."""
    from bookframe.operators import scoring, training
    s = materialize(_series(spark, root))
    # Normalized rows are stored, not windows, which take a hundred times their room.
    samples = se.samples(materialize(se.rolling_zscore(s, FRAME)), s, W, H, n=s.count())
    split = materialize(sp.holdout_split(sp.sample_index(s, W, H)).select("symbol", "tick", "split"))
    square = F.pow(F.col("target").cast("double"), 2)
    zero = se.sample_targets(s, W, H).join(split.where("split = 'val'"), ["symbol", "tick"]).agg(F.avg(square)).first()[0]
    models, rows = [scoring.init_weights(hidden=hidden) for hidden in sizes], []
    for hidden, weights, (_, tried, best) in zip(sizes, models, training.fit_output_layers(samples, split, models)):
        if tried:
            rows.append((hidden, sum(w.size for w in weights.values()), *tried[best], zero))
    chosen = min(rows, key=lambda r: r[4], default=None)
    return spark.createDataFrame(
        [(*r, r is chosen) for r in rows], "hidden int, n_weights long, penalty double, train_mse double, "
        "val_mse double, n_train long, n_val long, val_mse_zero double, chosen boolean")


def prediction_backtest(spark: SparkSession, root: str, min_return: float = 1e-4, quantity: float = 1.0) -> DataFrame:
    """Trade on the window model's predictions and report what that earns per symbol.

    The model learns from each symbol's earliest samples, and only its latest ones are
    traded.  Where the predicted return exceeds ``min_return`` either way, an order
    follows it at the snapshot's time, and one the other way closes the position when
    the predicted horizon ends.  Orders are filled at the quotes of the snapshots."""
    from bookframe.operators import scoring, training
    s = materialize(_series(spark, root))
    z, n = materialize(se.rolling_zscore(s, FRAME)), s.count()
    split = materialize(sp.holdout_split_by_symbol(sp.sample_index(s, W, H)))
    known, unseen = (se.samples(z, s, W, H, n=n, labels=split.where(part).select("symbol", "tick"))
                     for part in ("split != 'test'", "split = 'test'"))
    weights, _, _ = training.fit_output_layer(known, split, scoring.init_weights())
    signals = materialize(scoring.score_windows(unseen, weights).where(F.abs("prediction") > min_return)
                          .select("symbol", "tick", F.signum("prediction").cast("int").alias("side"), "prediction", "target"))
    orders = prediction_orders(signals, s, H, quantity)
    quotes = materialize(tr.snapshot_quotes(se.tick_index(_snapshots(spark, root), _table_span(spark, root))))
    ledger = tr.trade_ledger(quotes, orders, span=o.bucket_span(quotes, "ts_us"))
    right = F.avg((F.signum("prediction") == F.signum("target")).cast("double"))
    made = signals.groupBy("symbol").agg(F.count("*").alias("n_signals"), right.alias("share_right"))
    return (tr.mark_to_market_pnl(ledger, tr.mark_price(quotes)).join(made, "symbol", "left")
            .select("symbol", F.coalesce("n_signals", F.lit(0)).alias("n_signals"), "share_right", "n_fills", "position",
                    "cash", "mark", "pnl"))


def prediction_orders(signals: DataFrame, series: DataFrame, horizon: int, quantity: float) -> DataFrame:
    """An order at each signal's tick and one the other way ``horizon`` ticks later."""
    times = series.select("symbol", "tick", F.unix_micros("timestamp").alias("ts_us"))
    legs = F.array(F.struct(F.lit(0).alias("leg"), F.col("tick").alias("at"), F.col("side").alias("way")),
                   F.struct(F.lit(1).alias("leg"), (F.col("tick") + horizon).alias("at"), (-F.col("side")).alias("way")))
    return (signals.select("symbol", "tick", F.explode(legs).alias("l"))
            .select("symbol", (F.col("tick") * 2 + F.col("l.leg")).alias("order_id"), F.col("l.at").alias("tick"),
                    F.col("l.way").alias("side"), F.lit(quantity).alias("quantity"))
            .join(times, ["symbol", "tick"]).drop("tick"))


def walk_forward_training(spark: SparkSession, root: str, folds: int = 5, penalty: float = 1e-3,
                          weights_path: str | None = None) -> DataFrame:
    """Refit the output layer on each walk-forward fold's training samples
    and report in- and out-of-sample error per fold, beside the error of
    predicting zero."""
    from bookframe.operators import scoring, training
    base = scoring.load_weights(weights_path) if weights_path else scoring.init_weights()
    s = materialize(_series(spark, root))
    samples = se.samples(se.rolling_zscore(s, FRAME), s, W, H, n=s.count())
    roles = sp.walk_forward_split(sp.sample_index(s, W, H), folds, H)
    encoded = materialize(training.encode_windows(samples, base))
    stats = {(r.fold, r.role): training.unpack(r.stats) for r in
             training.window_stats(encoded.join(roles, ["symbol", "tick"]), ["fold", "role"]).collect()}
    rows = []
    for k in range(1, folds + 1):
        tr_, te = stats.get((k, "train")), stats.get((k, "test"))
        if tr_ is None or te is None or tr_[3] == 0:
            rows.append((k, tr_[3] if tr_ else 0, te[3] if te else 0, None, None, None))
            continue
        coef = training.solve(tr_[0], tr_[1], penalty)
        rows.append((k, tr_[3], te[3], training.mse(coef, *tr_), training.mse(coef, *te), te[2] / te[3]))
    return spark.createDataFrame(rows, "fold int, n_train long, n_test long, train_mse double, test_mse double, "
                                       "test_mse_zero double")


# Reference SQL (DuckDB, tables registered as views under their names).

SAMPLE_COUNTS_SQL = """
WITH lv AS (
  SELECT *, list_concat(list_slice(bids, 1, 10), list_slice(asks, 1, 10)) AS l FROM l2_snapshots),
w AS (
  SELECT symbol,
    coalesce(list_sum(list_transform(l, lambda x: CASE WHEN isfinite(x.price) AND x.price > 0
                                                       AND x.volume > 0 AND NOT isnan(x.volume)
                                                  THEN x.volume ELSE 0.0 END)), 0) AS tot,
    len(bids) > 0 AND len(asks) > 0 AND isfinite(bids[1].price) AND bids[1].price > 0
      AND isfinite(asks[1].price) AND asks[1].price > 0 AS fb_ok
  FROM lv)
SELECT symbol, count(*) AS n_rows, greatest(count(*) - 100 - 10 + 1, 0) AS n_samples
FROM w WHERE tot > 0 OR fb_ok GROUP BY symbol"""

HOLDOUT_SPLIT_SQL = """
WITH c AS (""" + SAMPLE_COUNTS_SQL + """),
s AS (
  SELECT symbol, n_samples,
         coalesce(sum(n_samples) OVER (ORDER BY symbol ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
         sum(n_samples) OVER () AS total
  FROM c WHERE n_samples > 0),
x AS (SELECT symbol, off, CAST(total AS BIGINT) AS total, unnest(range(n_samples)) AS i FROM s),
y AS (
  SELECT symbol, 99 + i AS tick, off + i AS position, total,
         CAST(floor(CAST(total AS DOUBLE) * CAST(0.2 AS DOUBLE)) AS BIGINT) AS n_val,
         CAST(floor(CAST(total AS DOUBLE) * CAST(0.1 AS DOUBLE)) AS BIGINT) AS n_test
  FROM x)
SELECT symbol, tick, position,
       CASE WHEN position < total - n_val - n_test THEN 'train'
            WHEN position < total - n_test THEN 'val' ELSE 'test' END AS split
FROM y"""

HOLDOUT_SPLIT_BY_SYMBOL_SQL = """
WITH c AS (""" + SAMPLE_COUNTS_SQL + """),
x AS (SELECT symbol, n_samples AS n, unnest(range(n_samples)) AS i FROM c WHERE n_samples > 0),
y AS (SELECT symbol, i, n,
             CAST(floor(CAST(n AS DOUBLE) * CAST(0.2 AS DOUBLE)) AS BIGINT) AS n_val,
             CAST(floor(CAST(n AS DOUBLE) * CAST(0.1 AS DOUBLE)) AS BIGINT) AS n_test
      FROM x)
SELECT symbol, 99 + i AS tick,
       CASE WHEN i < n - n_val - n_test THEN 'train' WHEN i < n - n_test THEN 'val' ELSE 'test' END AS split
FROM y"""

WALK_FORWARD_SPLIT_SQL = """
WITH c AS (""" + SAMPLE_COUNTS_SQL + """),
x AS (SELECT symbol, n_samples AS n, unnest(range(n_samples)) AS i FROM c WHERE n_samples > 0),
f AS (SELECT symbol, n, i, unnest(range(1, 6)) AS fold FROM x),
b AS (SELECT *, len(list_filter(range(1, 6), lambda k: i >= floor(k * n / 6))) AS block,
             99 + CAST(floor(fold * n / 6) AS BIGINT) AS first_test_tick
      FROM f)
SELECT CAST(fold AS INTEGER) AS fold, symbol, 99 + i AS tick,
       CASE WHEN block = fold THEN 'test' ELSE 'train' END AS role
FROM b
WHERE block = fold OR (block < fold AND 99 + i + 10 < first_test_tick)"""

PURGED_KFOLD_SPLIT_SQL = """
WITH c AS (""" + SAMPLE_COUNTS_SQL + """),
x AS (SELECT symbol, n_samples AS n, unnest(range(n_samples)) AS i FROM c WHERE n_samples > 0),
f AS (SELECT symbol, n, i, unnest(range(0, 5)) AS fold FROM x),
b AS (SELECT *, CAST(floor(fold * n / 5) AS BIGINT) AS lo, CAST(floor((fold + 1) * n / 5) AS BIGINT) - 1 AS hi,
             CAST(floor(CAST(n AS DOUBLE) * 0.01) AS BIGINT) AS e
      FROM f),
r AS (SELECT *,
        CASE WHEN i BETWEEN lo AND hi THEN 'test'
             WHEN hi < lo THEN 'train'
             WHEN NOT ((99 + i) - 99 <= (99 + hi) + 10 AND (99 + i) + 10 >= (99 + lo) - 99)
                  AND NOT (i > hi AND i <= hi + e) THEN 'train' END AS role
      FROM b)
SELECT CAST(fold AS INTEGER) AS fold, symbol, 99 + i AS tick, role FROM r WHERE role IS NOT NULL"""
