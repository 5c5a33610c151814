"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from bookframe.sources.tables import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 10, tzinfo=UTC)


def frames_df(spark: SparkSession, values: list[str], start: int = 1) -> DataFrame:
    rows = [(start + i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["book_frames"])


def aliases_df(spark: SparkSession, pairs: dict[str, str]) -> DataFrame:
    return spark.createDataFrame([(p, s, 10, T0) for p, s in pairs.items()], SCHEMAS["pair_aliases"])


def level(price: float, volume: float) -> dict:
    return {"price": float(price), "volume": float(volume)}


def ramp_rows(n: int, replace_last_with: int | None = None):
    """Ramp snapshots: row i has mid 100 + i and ten levels a side."""
    rows = []
    for i in range(n):
        k = replace_last_with if (replace_last_with is not None and i == n - 1) else i
        mid = 100.0 + k
        bids = [level(mid - 0.1 - 0.1 * lv, 1 + lv) for lv in range(10)]
        asks = [level(mid + 0.1 + 0.1 * lv, 1.5 + lv) for lv in range(10)]
        rows.append(("kraken", "BTC", T0 + dt.timedelta(seconds=k), bids, asks, k))
    return rows


def snapshots_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS["l2_snapshots"])
