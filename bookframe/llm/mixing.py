"""Mix the sources of a corpus to target weights.

Every source may be repeated at most ``max_epochs`` times.  Sources whose
weighted share of the mix would exceed that are clamped there, and what they
leave over is shared among the others by weight until no source is above its
limit.  A source is then read whole as often as its target allows, and once
more in part: documents in a seeded random order up to the remaining words, the
last one cut there, so each source meets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import configure, materialize
from .text import words

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` per source.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order (null
    last) take the weights in turn; together they get ``share`` times all sizes.

    Redistributing until nothing is above its limit clamps sources in order of
    limit over weight.  So one pass in that order suffices: a source is clamped
    when its limit is below what it would get once all before it are clamped.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = ratio.rowsBetween(Window.unboundedPreceding, -1)
    later = ratio.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = (per_source
              .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)])
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
              .withColumn("level", level))
    # Past the first source that is not clamped the levels fall, so it has the highest.
    free = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.when(free.isNull(), F.col("limit")).otherwise(F.least("limit", free * F.col("weight")))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``; the result adds
    ``source_size``, ``target`` (its source's) and ``taken``, repeats counted.
    Documents without words take nothing.  The order within a source depends on
    seed, id and size alone, so reruns agree; repeated rows count each.

    The running size per source is built in buckets of the random order, about
    as many as a bucket has rows, so a source with most rows is many tasks.
    """
    sizes = materialize(docs.select("doc_id", "source", "size"))
    targets = materialize(source_targets(sizes, weights, share, max_epochs))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    buckets = F.ceil(F.sqrt("documents")).cast("long")
    joined = (sizes.withColumnRenamed("source", "own")
              .join(targets, F.col("own").eqNullSafe(F.col("source")))
              .select("doc_id", "source", "size", "source_size", "target", draw.alias("draw"),
                      F.pmod(draw, buckets).alias("bucket")))
    rows = materialize(joined)
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
             .select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                     F.coalesce(F.sum("in_bucket").over(so_far), F.lit(0)).alias("carry")))
    inside = (Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("carry") + F.coalesce(F.col("inside"), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (rows.withColumn("inside", F.sum("size").over(inside))
            .join(carry, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (whole * F.col("size") + part).cast("long").alias("taken")))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when the sources are mixed 3 : 1 : 2 in
    turn to one and a half times the corpus, with at most two epochs each."""
    configure(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")
