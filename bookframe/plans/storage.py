"""Jobs that read or write snapshot stores: file scans and audits, the
JSON-lines sink, the keyed Parquet store, batch ingest of captured frames,
the research dataset export and the ingest health report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookframe.operators import book, feed
from bookframe.operators import monitoring as mon
from bookframe.operators import ordering as o
from bookframe.operators import series as se
from bookframe.operators import splits as sp
from bookframe.plans.research import write_run_record
from bookframe.session import materialize, run_dir
from bookframe.sources import sinks
from bookframe.sources import snapshot_files as sf
from bookframe.sources.tables import read_table


def snapshot_scan(spark: SparkSession, root: str, on_bad_line: str = "quarantine",
                  out_dir: str | None = None) -> DataFrame:
    """Typed snapshots from the stored snapshot lines.  The capture holds bad
    lines, so this job quarantines them (written under ``out_dir``);
    ``on_bad_line='fail'`` raises on the first one instead."""
    good, bad = sf.snapshot_scan(read_table(spark, root, "snapshot_lines"), on_bad_line)
    if on_bad_line == "quarantine":
        out_dir = out_dir or run_dir(spark, "snapshot_scan")
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return good


def snapshot_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return sf.snapshot_file_audit(read_table(spark, root, "snapshot_lines"))


def snapshot_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every snapshot as a JSON line into a sharded store, then return
    one row per written line, read back from the store."""
    out_dir = out_dir or run_dir(spark, "snapshot_sink")
    sinks.write_snapshot_lines(read_table(spark, root, "l2_snapshots"), out_dir, mode="append")
    return stored_line_keys(spark, out_dir)


def stored_line_keys(spark: SparkSession, store: str) -> DataFrame:
    """``(exchange, symbol_key, day, timestamp, sequence)`` of every stored line."""
    good, _ = sf.snapshot_scan(sf.read_snapshot_files(spark, store), "fail")
    return good.select("exchange", sinks.partition_value("symbol_key").alias("symbol_key"),
                       sinks.partition_value("day").alias("day"), "timestamp", "sequence")


def snapshot_store_upsert(spark: SparkSession, root: str, out_dir: str | None = None, n_batches: int = 3) -> DataFrame:
    """Merge the snapshots into a keyed Parquet store in ``n_batches`` batches
    (split by a hash of the row), then merge the first batch again; the final
    store holds one row per key."""
    out_dir = out_dir or run_dir(spark, "snapshot_store")
    snaps = read_table(spark, root, "l2_snapshots").withColumn(
        "_b", F.pmod(F.xxhash64("exchange", "symbol", "timestamp", "sequence", "bids", "asks"), F.lit(n_batches)))
    store = os.path.join(out_dir, "store")
    for b in [*range(n_batches), 0]:
        sinks.merge_into_store(snaps.where(F.col("_b") == b).drop("_b"), store)
    return spark.read.parquet(store).select(*sinks.STORE_KEY, "bids", "asks")


def l2_ingest_batch(spark: SparkSession, root: str, exchange: str = "kraken", depth: int = 10,
                    out_dir: str | None = None, capture: str | None = None) -> DataFrame:
    """Captured frames to numbered snapshots: decode once, quarantine bad
    frames with their reason, rebuild the books, and write the snapshots as
    JSON lines partitioned by exchange, symbol key and UTC day.

    Lines are added to those of other captures in ``out_dir``; ingesting a capture
    again replaces its own.  ``capture`` names it; by default the name is computed
    from the frames' offsets and times, so pass one for a capture that still grows."""
    out_dir = out_dir or run_dir(spark, "l2_ingest")
    frames = read_table(spark, root, "book_frames")
    capture = capture or capture_name(frames)
    decoded = materialize(feed.decode(frames, dedupe=False))
    feed.frame_rejects(decoded).dropDuplicates(["msg_offset"]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine", f"capture={capture}"))
    msgs = feed.book_messages(decoded)
    return _store_books(msgs, o.bucket_span(frames, "msg_offset"), read_table(spark, root, "pair_aliases"),
                        exchange, depth, os.path.join(out_dir, "store"), capture)


def capture_name(frames: DataFrame) -> str:
    """A name that the same frames always get, whatever their order."""
    n, mixed = frames.select("msg_offset", "received_at").distinct().agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("msg_offset", "received_at")))).first()
    return f"{n}-{mixed}"


def _store_books(messages: DataFrame, span: int, aliases: DataFrame, exchange: str, depth: int, store: str,
                 capture: str) -> DataFrame:
    """Rebuild the books of one capture's messages and store their snapshots."""
    numbered = book.number_messages(messages, span)
    snaps = materialize(book.book_snapshots(numbered, book.level_intervals(numbered), aliases, depth=depth,
                                            exchange=exchange))
    sinks.write_capture_lines(snaps, store, capture)
    return snaps


def l2_capture_append(spark: SparkSession, root: str, exchange: str = "kraken", depth: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Ingest one capture per quote currency (the text after the pair's last ``/``),
    one after another, into one store, and return the stored snapshots."""
    store = os.path.join(out_dir or run_dir(spark, "l2_capture_append"), "store")
    frames = read_table(spark, root, "book_frames")
    quote = F.element_at(F.split("pair", "/"), -1)
    messages = materialize(feed.book_messages(feed.decode(frames, dedupe=False)).withColumn("quote", quote))
    span = o.bucket_span(frames, "msg_offset")
    for row in messages.select("quote").distinct().orderBy("quote").collect():  # currencies: a short list
        _store_books(messages.where(F.col("quote") == row.quote).drop("quote"), span,
                     read_table(spark, root, "pair_aliases"), exchange, depth, store, f"quote-{row.quote}")
    return sf.load_snapshot_files(spark, store)


def ingest_health_report(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write and return the per exchange and symbol health report."""
    out_dir = out_dir or run_dir(spark, "ingest_health")
    snaps = read_table(spark, root, "l2_snapshots")
    plain = read_table(spark, root, "l2_snapshots", spread=False)
    report = mon.ingest_health(snaps, as_of, o.bucket_span(plain, F.unix_micros("timestamp")))
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def research_dataset_build(spark: SparkSession, root: str, window: int = 100, horizon: int = 10, depth: int = 10,
                           frame: int = 256, val_fraction: float = 0.2, test_fraction: float = 0.1,
                           batch_size: int = 64, seed: int = 0, on_bad_line: str = "quarantine",
                           out_dir: str | None = None) -> DataFrame:
    """Stored snapshot files to split, batched training samples, written
    partitioned by split with a record of parameters and split sizes."""
    out_dir = out_dir or run_dir(spark, "research_dataset")
    good, bad = sf.snapshot_scan(read_table(spark, root, "snapshot_lines"), on_bad_line)
    if on_bad_line == "quarantine":
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    snaps = materialize(good.drop("file_name", "line_no"))
    series = materialize(se.feature_series(snaps, depth, o.bucket_span(snaps, F.unix_micros("timestamp"))))
    split = sp.holdout_split(sp.sample_index(series, window, horizon), val_fraction, test_fraction)
    batches = materialize(sp.batch_assign(split, batch_size, seed).select("symbol", "tick", "split", "batch"))
    z, n = materialize(se.rolling_zscore(series, frame)), series.count()
    path = os.path.join(out_dir, "samples")
    for part in ("train", "val", "test"):
        # One write per split: a write partitioned by a column would sort the windows first.
        # Neighbouring windows share all rows but one, which Zstandard finds and Snappy does not.
        (se.samples(z, series, window, horizon, n=n, labels=batches.where(F.col("split") == part).drop("split"))
         .select("symbol", "tick", "timestamp", "batch", "window", "target")
         .write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(path, f"split={part}")))
    result = spark.read.parquet(path)
    sizes = {r["split"]: r["n"] for r in result.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    write_run_record(spark, out_dir, {"window": window, "horizon": horizon, "depth": depth, "frame": frame,
                                      "val_fraction": val_fraction, "test_fraction": test_fraction,
                                      "batch_size": batch_size, "seed": seed, "split_sizes": sizes})
    return result.select("symbol", "tick", "timestamp", "split", "batch", "window", "target")


def window_scoring_job(spark: SparkSession, root: str, weights_path: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Stored snapshot files to windows, scored by the window model, written
    as predictions beside targets partitioned by split.  Without ``weights_path`` the
    model is trained on the samples of the training split first."""
    from bookframe.operators import scoring, training
    out_dir = out_dir or run_dir(spark, "window_scoring")
    samples = research_dataset_build(spark, root, out_dir=os.path.join(out_dir, "dataset"))
    if weights_path:
        w = scoring.load_weights(weights_path)
    else:
        # Training changes only the output layer, so windows are encoded once for it and for scoring.
        samples = materialize(training.encode_windows(samples, scoring.init_weights()))
        w = training.fit_output_layer(samples, samples, scoring.init_weights())[0]
    scored = scoring.score_windows(samples, w).select("symbol", "tick", "timestamp", "split", "batch", "target",
                                                      "prediction")
    path = os.path.join(out_dir, "predictions")
    scored.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path)
