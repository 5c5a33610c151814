"""Explicit schemas and readers for the capture tables.

Schemas are never inferred: a reader states the columns it expects, so a
changed file fails loudly instead of drifting silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookframe.session import configure

LEVEL = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])
LEVELS = T.ArrayType(LEVEL)
LEVELS_DDL = "array<struct<price:double,volume:double>>"

SCHEMAS: dict[str, T.StructType] = {
    # raw websocket frames, one row per frame
    "book_frames": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    # lines of stored snapshot files
    "snapshot_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    # typed snapshots
    "l2_snapshots": T.StructType([
        T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("bids", LEVELS),
        T.StructField("asks", LEVELS),
        T.StructField("sequence", T.LongType()),
    ]),
    "quotes": T.StructType([
        T.StructField("quote_seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("bid_price", T.DoubleType()),
        T.StructField("bid_volume", T.DoubleType()),
        T.StructField("ask_price", T.DoubleType()),
        T.StructField("ask_volume", T.DoubleType()),
    ]),
    "trade_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("quantity", T.DoubleType()),
    ]),
    "pair_aliases": T.StructType([
        T.StructField("pair", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("book_depth", T.IntegerType()),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "symbol_routes": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("pair", T.StringType()),
    ]),
    "watchlists": T.StructType([
        T.StructField("watch_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


# Tables whose rows carry heavy per-row work (JSON decoding, array features).
CPU_HEAVY = {"book_frames", "snapshot_lines", "l2_snapshots"}


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer
    partitions than there are task slots.

    A small file of few row groups is scanned by as many tasks as it has row
    groups, which leaves cores idle during per-row parsing.  A large input
    already has more splits than slots, so it is left as it is and no
    shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read one capture table with its declared schema.  ``spread`` deals a small
    file of a table with heavy per-row work over all task slots first."""
    configure(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return spread_partitions(df) if (spread and name in CPU_HEAVY) else df
