import os

from pyspark.sql import functions as F

from bookframe.plans import storage
from conftest import sf_dir


def _canon(df):
    return df.select("exchange", "symbol", F.unix_micros("timestamp").alias("ts"), "sequence",
                     F.to_json("bids").alias("b"), F.to_json("asks").alias("a"))


def test_reruns_leave_the_same_outputs(spark, out_dir):
    from bookframe.plans import research
    root = sf_dir("sf0.001")
    first = research.feature_table_build(spark, root, out_dir=os.path.join(out_dir, "features")).count()
    again = research.feature_table_build(spark, root, out_dir=os.path.join(out_dir, "features")).count()
    assert first == again > 0
    ingest = os.path.join(out_dir, "ingest")
    snaps = storage.l2_ingest_batch(spark, root, out_dir=ingest).count()
    storage.l2_ingest_batch(spark, root, out_dir=ingest)
    lines = storage.stored_line_keys(spark, os.path.join(ingest, "store"))
    assert lines.count() == snaps > 0
