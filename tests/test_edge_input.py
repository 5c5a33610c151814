"""Input at the edges: text after a frame's JSON, guards under column pruning,
several captures in one store, late offsets in a stream, gaps in capture time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bookframe.functions.frames import decode_frames
from bookframe.operators import monitoring, snapshots
from bookframe.plans import feed, storage
from bookframe.sources.tables import LEVELS_DDL, read_table
from conftest import sf_dir

SNAPSHOT = f"exchange string, symbol string, timestamp timestamp, bids {LEVELS_DDL}, asks {LEVELS_DDL}, sequence long"


def test_text_after_a_frame_makes_it_no_json(spark):
    # Made up for the test.
    frame = '[1,{"b":[["1.0","2.0","3.0"]]},"book-10","A/B"]'
    texts = {frame: "book", f" {frame}\n": "book", frame + " x": "not_json", frame + "],[1": "not_json", "1,2": "not_json",
             "null": "not_book", "": "not_json", "{}": "not_book"}
    rows = decode_frames(spark.createDataFrame([(t,) for t in texts], "value string")).select("value", "msg.status").collect()
    assert {r.value: r.status for r in rows} == texts


def test_captures_of_one_day_share_a_store(spark, out_dir):
    root = sf_dir("sf0.001")
    columns = ["exchange", "symbol", F.unix_micros("timestamp"), F.to_json("bids"), F.to_json("asks"), "sequence"]
    rows = lambda df: sorted(map(tuple, df.select(*columns).collect()))
    want = rows(feed.book_snapshots(spark, root))
    assert rows(storage.l2_capture_append(spark, root, out_dir=out_dir)) == want
    assert rows(storage.l2_capture_append(spark, root, out_dir=out_dir)) == want
    storage.l2_ingest_batch(spark, root, out_dir=out_dir)
    assert storage.stored_line_keys(spark, os.path.join(out_dir, "store")).count() == 2 * len(want)


def test_gaps_equal_a_walk_over_all_times(spark):
    snaps = read_table(spark, sf_dir("odd"), "l2_snapshots")
    threshold = 900_000_000
    times = {}
    for r in snaps.select("exchange", "symbol", F.unix_micros("timestamp").alias("t")).distinct().collect():
        times.setdefault((r.exchange, r.symbol), set()).update({r.t} - {None})
    every = set().union(*times.values())
    want = []
    for key, own in times.items():
        marks = sorted(own | {min(every), max(every)})
        for a, b in zip(marks, marks[1:]):
            if b - a > threshold:
                place = "start" if not any(t <= a for t in own) else "end" if not any(t >= b for t in own) else "middle"
                want.append((*key, a, b, b - a, place))
    got = monitoring.snapshot_gaps(snaps, threshold).select(
        "exchange", "symbol", F.unix_micros("gap_start"), F.unix_micros("gap_end"), "gap_us", "place")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr) != []


def test_imbalance_counts_usable_volumes_within_depth(spark):
    nan, inf = float("nan"), float("inf")
    level = lambda *volumes: [(1.0, v) for v in volumes]
    rows = [(level(3.0, nan, -1.0, 5.0), level(1.0, None, inf)), (level(), level(2.0)), (None, level(0.0))]
    snaps = spark.createDataFrame([("x", "A", dt.datetime(2026, 3, 2), b, a, i) for i, (b, a) in enumerate(rows)], SNAPSHOT)
    got = snapshots.book_imbalance(snaps, 3).orderBy("sequence").select("bid_depth", "ask_depth", "imbalance").collect()
    assert list(map(tuple, got)) == [(3.0, 1.0, 0.5), (0.0, 2.0, -1.0), (0.0, 0.0, None)]
