"""Research series: tick numbering, rolling and expanding z-scores, forward
returns, sliding windows and training samples.

A series is all snapshots of one symbol in ``(timestamp, sequence, exchange,
bids, asks)`` order; ``tick`` numbers its rows from 0.  Windows and horizons
count ticks.  Symbols are few and long, so nothing here partitions by symbol
alone: ticks use the two-pass numbering, and the vector computations run per
``(symbol, chunk)`` of ``chunk`` ticks with the halo rows they need copied in
(``N - 1`` rows before for a rolling frame, ``W - 1`` before and ``H`` after
for windows and targets), or with a carry of earlier chunks' moments for the
expanding frame.  Each chunk is one ``applyInArrow`` (or ``applyInPandas``) call on NumPy
arrays, so Python runs once per chunk, never per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookframe.functions import quotes as q
from bookframe.functions.statistics import correlation
from bookframe.operators import ordering as o
from bookframe.operators.snapshots import with_level_features, with_reference_price
from bookframe.session import materialize

DEFAULT_CHUNK = 4096
SD_FLOOR = 1e-8
ORDER_COLS = ["timestamp", "sequence", "exchange", "bids", "asks"]


def check_window(window: int, horizon: int | None = None, depth: int | None = None) -> None:
    if window <= 1:
        raise ValueError(f"window must exceed 1, got {window}")
    if horizon is not None and horizon <= 0:
        raise ValueError(f"horizon must be positive, got {horizon}")
    if depth is not None and depth <= 0:
        raise ValueError(f"depth must be positive, got {depth}")


def tick_index(snapshots: DataFrame, span: int | None = None) -> DataFrame:
    """Add ``tick`` (0-based row number in the symbol's series order) and
    ``n_rows`` (the series length) to every snapshot row."""
    ts = F.unix_micros("timestamp")
    span = span or o.bucket_span(snapshots, ts)
    df = o.with_bucket(snapshots, ts, span)
    df = o.row_numbers(df, ["symbol"], [F.col(c) for c in ORDER_COLS], "tick")
    n = df.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    return df.drop(o.BUCKET).join(n, "symbol")


def feature_series(snapshots: DataFrame, depth: int = 10, span: int | None = None) -> DataFrame:
    """Rows kept by the level features (invalid reference prices dropped),
    numbered into series: symbol, tick, timestamp, ref_price, features, n_rows."""
    rows = with_level_features(snapshots, depth, "drop")
    return tick_index(rows, span).select("symbol", "tick", "timestamp", "ref_price", "features", "n_rows")


# --- Arrow helpers --------------------------------------------------------

def _matrix(col) -> np.ndarray:
    """A list column of equal-length double lists as an ``n x width`` array."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(arr) == 0:
        return np.zeros((0, 0))
    width = len(arr[0])
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(len(arr), width)


def rows_list(mat: np.ndarray, dtype=np.float64) -> pa.ListArray:
    """Rows of a 2-D array as an Arrow list column."""
    n, width = mat.shape
    offsets = pa.array(np.arange(0, n * width + 1, max(width, 1), dtype=np.int32)[: n + 1])
    return pa.ListArray.from_arrays(offsets, pa.array(mat.astype(dtype).ravel()))


def _windows_list(mat: np.ndarray, ends: np.ndarray, window: int, dtype) -> pa.ListArray:
    """For each end index, rows ``end - window + 1 .. end`` as a list of lists."""
    width = mat.shape[1]
    idx = ends[:, None] - (window - 1) + np.arange(window)[None, :]
    values = mat[idx].astype(dtype).ravel()
    n = len(ends)
    inner = pa.ListArray.from_arrays(pa.array(np.arange(0, n * window + 1, dtype=np.int64) * width, pa.int32()),
                                     pa.array(values))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n + 1, dtype=np.int64) * window, pa.int32()), inner)


def _sorted_by_tick(t: pa.Table) -> tuple[pa.Table, np.ndarray]:
    ticks = t.column("tick").to_numpy()
    order = np.argsort(ticks, kind="stable")
    return t.take(pa.array(order)), ticks[order]


# --- z-scores -----------------------------------------------------------

def _running_moments(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and centred sum of squares of rows ``0 .. i`` of every block, for each
    ``i``.  Values are only ever added, so an earlier large one leaves no error."""
    mean, m2 = np.zeros_like(blocks), np.zeros_like(blocks)
    m, s = np.zeros_like(blocks[:, 0]), np.zeros_like(blocks[:, 0])
    for i in range(blocks.shape[1]):
        delta = blocks[:, i] - m
        m = m + delta / (i + 1)
        s = s + delta * (blocks[:, i] - m)
        mean[:, i], m2[:, i] = m, s
    return mean, m2


def _rolling_z(values: np.ndarray, frame: int) -> np.ndarray:
    """Z-score of each row against the last ``frame`` rows (itself included),
    population deviation, 0 where the deviation is at most ``SD_FLOOR``.

    Rows are cut into blocks of ``frame``.  A row's frame is the start of its own
    block and the end of the one before, whose moments are merged: rows that have
    left the frame were never part of them, so nothing is subtracted."""
    n, width = values.shape
    if not n:
        return values
    size = min(frame, n)
    blocks = np.zeros((-(-n // size) * size, width))
    blocks[:n] = values
    blocks = blocks.reshape(-1, size, width)
    mean, m2 = (m.reshape(-1, width)[:n] for m in _running_moments(blocks))
    ends = [m[:, ::-1].reshape(-1, width) for m in _running_moments(blocks[:, ::-1])]
    row = np.arange(n)
    count = (row % size + 1.0)[:, None]
    older = np.flatnonzero((row >= size) & (count[:, 0] < size))  # frames that reach into the block before
    if len(older):
        own = count[older]
        before = size - own
        gap = ends[0][older - size + 1] - mean[older]
        m2[older] += ends[1][older - size + 1] + gap * gap * (before * own / size)
        mean[older] += gap * (before / size)
        count[older] = size
    sd = np.sqrt(m2 / count)
    z = np.zeros_like(values)
    ok = sd > SD_FLOOR
    z[ok] = (values[ok] - mean[ok]) / sd[ok]
    return z


def _z_schema() -> str:
    return "symbol string, tick long, timestamp timestamp, ref_price double, z array<double>"


def _chunk_copies(df: DataFrame, chunk: int, before: int, after: int) -> DataFrame:
    """Copy each row to every chunk whose own rows need it as halo: a row at
    tick t serves chunks ``(t - after) div chunk`` to ``(t + before) div chunk``."""
    lo = F.floor(F.greatest(F.col("tick") - F.lit(after), F.lit(0)) / F.lit(chunk))
    last = F.col("tick") + F.lit(before)
    if "n_rows" in df.columns:
        last = F.least(last, F.col("n_rows") - 1)
    return df.withColumn("chunk", F.explode(F.sequence(lo, F.floor(last / F.lit(chunk)))))


def rolling_zscore(series: DataFrame, frame: int = 256, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Z-score every feature over the last ``frame`` rows of its series
    (``frame <= 0`` means all rows so far)."""
    if frame <= 0:
        return expanding_zscore(series, chunk)
    halo = frame - 1

    def kernel(t: pa.Table) -> pa.Table:
        t, ticks = _sorted_by_tick(t)
        c = t.column("chunk")[0].as_py()
        z = _rolling_z(_matrix(t.column("features")), frame)
        own = pa.array(np.nonzero(ticks // chunk == c)[0])
        return pa.table({"symbol": t.column("symbol").take(own), "tick": t.column("tick").take(own),
                         "timestamp": t.column("timestamp").take(own), "ref_price": t.column("ref_price").take(own),
                         "z": rows_list(z[own.to_numpy()])})

    rows = _chunk_copies(series.select("symbol", "tick", "timestamp", "ref_price", "features", "n_rows"),
                         chunk, halo, 0).drop("n_rows")
    return rows.groupBy("symbol", "chunk").applyInArrow(kernel, _z_schema())


def _moments(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    n = values.shape[0]
    mean = values.mean(axis=0)
    m2 = ((values - mean) ** 2).sum(axis=0)
    return n, mean, m2


def expanding_zscore(series: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Z-score every feature over all rows of its series up to and including
    the row.  Chunks report count, mean and centered sum of squares; each
    chunk then starts from the merged moments of all earlier chunks."""
    rows = series.select("symbol", "tick", "timestamp", "ref_price", "features",
                         F.floor(F.col("tick") / F.lit(chunk)).alias("chunk"))

    def stats(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, m2 = _moments(np.stack(pdf["features"].to_numpy()))
        return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "chunk": [int(pdf["chunk"].iloc[0])],
                             "n": [n], "mean": [mean.tolist()], "m2": [m2.tolist()]})

    per_chunk = rows.groupBy("symbol", "chunk").applyInPandas(
        stats, "symbol string, chunk long, n long, mean array<double>, m2 array<double>")

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        n_acc, mean_acc, m2_acc = 0, None, None
        out_n, out_mean, out_m2 = [], [], []
        for n, mean, m2 in zip(pdf["n"], pdf["mean"], pdf["m2"]):
            out_n.append(n_acc)
            out_mean.append(None if mean_acc is None else mean_acc.tolist())
            out_m2.append(None if m2_acc is None else m2_acc.tolist())
            mean, m2 = np.asarray(mean), np.asarray(m2)
            if n_acc == 0:
                n_acc, mean_acc, m2_acc = n, mean, m2
            else:
                tot = n_acc + n
                delta = mean - mean_acc
                mean_acc = mean_acc + delta * (n / tot)
                m2_acc = m2_acc + m2 + delta ** 2 * (n_acc * n / tot)
                n_acc = tot
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "chunk": pdf["chunk"].to_numpy(),
                             "c_n": out_n, "c_mean": out_mean, "c_m2": out_m2})

    carries = per_chunk.groupBy("symbol").applyInPandas(
        carry, "symbol string, chunk long, c_n long, c_mean array<double>, c_m2 array<double>")

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("tick")
        x = np.stack(pdf["features"].to_numpy())
        c_n = int(pdf["c_n"].iloc[0])
        if c_n > 0:
            k, c_m2 = np.asarray(pdf["c_mean"].iloc[0]), np.asarray(pdf["c_m2"].iloc[0])
        else:
            k, c_m2 = x[0], np.zeros(x.shape[1])
        y = x - k
        s1, s2 = np.cumsum(y, axis=0), np.cumsum(y * y, axis=0)
        n_tot = (c_n + np.arange(1, len(x) + 1))[:, None]
        mean = k + s1 / n_tot
        var = np.maximum((c_m2 + s2 - s1 * s1 / n_tot) / n_tot, 0.0)
        sd = np.sqrt(var)
        z = np.zeros_like(x)
        ok = sd > SD_FLOOR
        z[ok] = (x[ok] - mean[ok]) / sd[ok]
        out = pdf[["symbol", "tick", "timestamp", "ref_price"]].copy()
        out["z"] = z.tolist()
        return out

    return rows.join(carries, ["symbol", "chunk"]).groupBy("symbol", "chunk").applyInPandas(kernel, _z_schema())


# --- windows and targets -------------------------------------------------

def _window_kernel(window: int, horizon: int | None, chunk: int, as_float: bool, labels: list[str] | None = None):
    def kernel(t: pa.Table) -> pa.Table:
        t, ticks = _sorted_by_tick(t)
        c = t.column("chunk")[0].as_py()
        z = _matrix(t.column("z"))
        n_rows = t.column("n_rows")[0].as_py()
        last_anchor = n_rows - 1 - (horizon or 0)
        wanted = (ticks // chunk == c) & (ticks >= window - 1) & (ticks <= last_anchor)
        if labels is not None:
            wanted &= t.column("labels").is_valid().to_numpy()
        anchors = np.nonzero(wanted)[0]
        if as_float:
            z = np.where(np.isfinite(z), z, 0.0)
        dtype = np.float32 if as_float else np.float64
        if len(anchors) == 0:
            z = np.zeros((0, max(z.shape[1], 1)))
        ends = anchors
        cols = {"symbol": t.column("symbol").take(pa.array(anchors)), "tick": t.column("tick").take(pa.array(anchors)),
                "timestamp": t.column("timestamp").take(pa.array(anchors)),
                "window": _windows_list(z, ends, window, dtype) if len(anchors) else
                pa.array([], pa.list_(pa.list_(pa.from_numpy_dtype(dtype))))}
        if horizon is not None:
            ref = t.column("ref_price").to_numpy()
            p0, p1 = ref[anchors], ref[anchors + horizon]
            with np.errstate(divide="ignore", invalid="ignore"):
                tgt = p1 / p0 - 1.0
            tgt = np.where(np.isfinite(p0) & np.isfinite(p1) & (p0 != 0) & np.isfinite(tgt), tgt, 0.0)
            cols["target"] = pa.array(tgt.astype(np.float32))
        else:
            cols["target"] = pa.nulls(len(anchors), pa.float32())
        if labels:
            given = t.column("labels").take(pa.array(anchors)).combine_chunks()
            cols |= {name: pc.struct_field(given, name) for name in labels}
        return pa.table(cols)
    return kernel


WINDOW_CHUNK = 1024


def _window_rows(zrows: DataFrame, series: DataFrame, window: int, horizon: int, chunk: int, n: int | None) -> DataFrame:
    """Z rows dealt to the chunks that need them, with the length of their series.

    Windows take ``window`` times the room of their rows, so tasks sized by their input
    would each make gigabytes.  With ``n`` rows known, a task gets about one chunk.  A
    file written from it also holds few enough different values for Parquet to keep
    them in a dictionary, which makes it several times smaller."""
    lengths = series.groupBy("symbol").agg(F.max("n_rows").alias("n_rows"))
    rows = _chunk_copies(zrows.join(F.broadcast(lengths), "symbol"), chunk, window - 1, horizon)
    return rows.repartition(-(-n // chunk), "symbol", "chunk") if n else rows


def sliding_windows(zrows: DataFrame, series: DataFrame, window: int = 100,
                    chunk: int = WINDOW_CHUNK, n: int | None = None) -> DataFrame:
    """Every run of ``window`` consecutive z rows of a symbol, oldest first.  ``n`` is
    the number of rows, if known (see ``_window_rows``)."""
    check_window(window)
    out = _window_rows(zrows, series, window, 0, chunk, n).groupBy("symbol", "chunk").applyInArrow(
        _window_kernel(window, None, chunk, False),
        "symbol string, tick long, timestamp timestamp, window array<array<double>>, target float")
    return out.drop("target")


def samples(zrows: DataFrame, series: DataFrame, window: int = 100, horizon: int = 10,
            chunk: int = WINDOW_CHUNK, n: int | None = None, labels: DataFrame | None = None) -> DataFrame:
    """Float32 windows of finite z rows with forward-return targets, one per
    anchor tick ``t`` in ``[window - 1, L - horizon - 1]``.  ``n`` is the number of
    rows, if known (see ``_window_rows``).

    ``labels`` has at most one row per ``symbol`` and ``tick``: only labelled anchors get a
    sample, with the other columns of their label.  Labels meet the short rows, so
    windows need not be joined or shuffled."""
    check_window(window, horizon)
    schema = "symbol string, tick long, timestamp timestamp, window array<array<float>>, target float"
    names = None
    if labels is not None:
        fields = [f for f in labels.schema.fields if f.name not in ("symbol", "tick")]
        names = [f.name for f in fields]
        schema += "".join(f", {f.name} {f.dataType.simpleString()}" for f in fields)
        marked = labels.select("symbol", "tick", F.struct(F.lit(True).alias("_"), *names).alias("labels"))
        zrows = zrows.join(marked, ["symbol", "tick"], "left")
    return _window_rows(zrows, series, window, horizon, chunk, n).groupBy("symbol", "chunk").applyInArrow(
        _window_kernel(window, horizon, chunk, True, names), schema)


def training_samples(snapshots: DataFrame, window: int = 100, horizon: int = 10, depth: int = 10,
                     frame: int = 256, span: int | None = None, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Snapshots to training samples: features, z-scores, windows, targets."""
    check_window(window, horizon, depth)
    series = feature_series(snapshots, depth, span)
    return samples(rolling_zscore(series, frame, chunk), series, window, horizon, chunk)


def sample_targets(series: DataFrame, window: int = 100, horizon: int = 10) -> DataFrame:
    """Targets of the training samples without building windows: one row per
    anchor tick with ``target`` as float (0 when undefined)."""
    check_window(window, horizon)
    nxt = series.select("symbol", (F.col("tick") - F.lit(horizon)).alias("tick"), F.col("ref_price").alias("_p1"))
    base = series.where((F.col("tick") >= window - 1) & (F.col("tick") <= F.col("n_rows") - horizon - 1))
    p0, p1 = F.col("ref_price"), F.col("_p1")
    raw = F.try_divide(p1, p0) - 1
    ok = q.is_finite(p0) & q.is_finite(p1) & (p0 != 0) & raw.isNotNull() & q.is_finite(raw)
    return (base.join(nxt, ["symbol", "tick"], "left")
            .select("symbol", "tick", "timestamp", F.when(ok, raw).otherwise(F.lit(0.0)).cast("float").alias("target")))


def model_inputs(z: str = "z") -> Column:
    """A row of z-scores as the 32-bit values a model is given, 0 where not finite."""
    return F.transform(z, lambda v: F.when(q.is_finite(v), v).otherwise(F.lit(0.0)).cast("float").cast("double"))


BAR_US = 300_000_000


def bar_returns(snapshots: DataFrame, bar_us: int = BAR_US, depth: int = 10) -> DataFrame:
    """``symbol``, ``bar`` and ``ret``: the change of the reference price from the end
    of one bar to the next, null in a symbol's first bar.

    A bar without snapshots keeps the price before it, up to the last bar in which any
    symbol has one.  Snapshots are reduced to one price per symbol and bar first."""
    kept = with_reference_price(snapshots, depth, "drop")
    closes = materialize(kept.groupBy("symbol", F.floor(F.unix_micros("timestamp") / F.lit(bar_us)).alias("bar"))
                         .agg(F.max_by("ref_price", F.struct(*ORDER_COLS)).alias("price")))
    last = closes.agg(F.max("bar")).first()[0]
    series = Window.partitionBy("symbol").orderBy("bar")
    until = F.coalesce(F.lead("bar").over(series) - 1, F.lit(last).cast("long"))
    change = F.col("price") / F.lag("price").over(series) - 1
    return (closes.select("symbol", "bar", until.alias("until"), change.alias("change"))
            .select("symbol", "change", F.posexplode(F.sequence("bar", "until")).alias("place", "bar"))
            .select("symbol", "bar", F.when(F.col("place") == 0, F.col("change")).otherwise(F.lit(0.0)).alias("ret")))


def lead_lag_correlation(returns: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlation of every symbol's returns with every other's ``lag`` bars later.

    Symbols meet per bar, which holds one row of each, and the products are added up
    before they are shuffled, so work grows with the bars times the square of the
    number of symbols, not with the snapshots.  Pairs that share fewer than two bars,
    or where one side never changes, have no correlation."""
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, got {max_lag}")
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    known = returns.where(F.col("ret").isNotNull())
    first = known.select(F.col("symbol").alias("leader"), "bar", F.col("ret").alias("x"), lags).withColumn("bar", F.col("bar") + F.col("lag"))
    later = known.select(F.col("symbol").alias("follower"), "bar", F.col("ret").alias("y"))
    found = (first.join(later, "bar").where(F.col("leader") != F.col("follower")).groupBy("leader", "follower", "lag")
             .agg(F.count("*").alias("n"), correlation("x", "y").alias("correlation")))
    symbols = returns.agg(F.collect_set("symbol").alias("symbols"))
    every = (symbols.select("symbols", F.explode("symbols").alias("leader")).select("leader", F.explode("symbols").alias("follower"))
             .where(F.col("leader") != F.col("follower")).select("leader", "follower", lags))
    return (every.join(found, ["leader", "follower", "lag"], "left")
            .select("leader", "follower", "lag", F.coalesce("n", F.lit(0)).alias("n"), "correlation"))


def feature_target_correlation(zrows: DataFrame, targets: DataFrame) -> DataFrame:
    """Pearson correlation of every feature with the target, per symbol.

    ``zrows`` has the z-scores of each tick and ``targets`` the ticks to count, with
    their ``target``.  Both are compared as the 32-bit values a model is given.
    Means and products are kept around running means and merged across tasks, so
    rows of a symbol need not meet.  Null when either side has a single value."""
    value = F.when(q.is_finite(F.col("v")), F.col("v")).otherwise(F.lit(0.0)).cast("float").cast("double")
    pairs = (targets.select("symbol", "tick", F.col("target").cast("double").alias("y")).join(zrows, ["symbol", "tick"])
             .select("symbol", "y", F.posexplode("z").alias("feature", "v")).withColumn("x", value))
    return pairs.groupBy("symbol", "feature").agg(F.count("*").alias("n"), correlation("x", "y").alias("correlation"))


def sample_counts(series: DataFrame, window: int = 100, horizon: int = 10) -> DataFrame:
    """Kept rows and training samples per symbol: ``max(L - W - H + 1, 0)``."""
    check_window(window, horizon)
    return (series.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("n_samples", F.greatest(F.col("n_rows") - window - horizon + 1, F.lit(0)).cast("long")))


def forward_return(snapshots: DataFrame, horizon: int = 10, span: int | None = None) -> DataFrame:
    """Return of the weighted mid over the next ``horizon`` ticks (all rows)."""
    if horizon <= 0:
        raise ValueError(f"horizon must be positive, got {horizon}")
    t = tick_index(snapshots.withColumn("price", q.weighted_mid()), span)
    nxt = t.select("symbol", (F.col("tick") - F.lit(horizon)).alias("tick"), F.col("price").alias("_p1"))
    p0, p1 = F.col("price"), F.col("_p1")
    fr = (F.when(p1.isNull() | p0.isNull() | (p0 == 0), F.lit(None).cast("double"))
          .otherwise(p1 / p0 - 1))
    return (t.join(nxt, ["symbol", "tick"], "left")
            .select("symbol", "tick", "timestamp", "price", fr.alias("forward_return")))
