"""Bounded samples of texts to train on, in which copies count but take no room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def draw_texts(rows: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """At most ``max_rows`` of ``rows``, one for each drawn value of ``keys``, and
    their ``weight``.  Rows with equal keys must be equal.

    The chance to be drawn grows with the number of copies until it is certain;
    copies beyond that add to the weight.  So each value counts by its share of
    the rows, and none stands for more than it has.  When all rows fit, every
    value is drawn and its weight is its number of copies."""
    counted = materialize(rows.groupBy(*keys).agg(F.count("*").alias("copies")))
    share = min(1.0, max_rows / max(counted.agg(F.sum("copies")).first()[0] or 0, 1))
    rank = (F.xxhash64(*keys) / F.lit(2.0 ** 64) + 0.5) / F.col("copies")
    drawn = (counted.withColumn("rank", rank).where(F.col("rank") <= share).orderBy("rank", *keys).limit(max_rows)
             .select(*keys, F.greatest(F.lit(1.0), F.col("copies") * share).alias("weight")))
    # Broadcast, so that copies of a common text are dropped where they are and do not meet in one task.
    return rows.join(F.broadcast(drawn), keys).dropDuplicates(keys)
