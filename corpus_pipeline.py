"""Prepare a corpus for training: drop poor documents, keep one of each group of
near copies, remove passages that earlier documents have, mix the sources to their
weights, and encode what is left.

Every stage takes ``(spark, docs, root)`` and returns documents with the columns it
was given; the last returns piece ids.  ``run`` writes each stage's result to the
shared folder and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookframe.llm import mixing, near_copies, pieces, quality_model, repeats
from bookframe.llm.text import words
from bookframe.session import configure, materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, accepts."""
    configure(spark)
    weights, bias = quality_model.train(docs)
    return docs.where(quality_model.quality(F.col("text"), weights, bias) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of every group of near copies.

    Repeated rows become one; rows without an id are in no group and stay."""
    configure(spark)
    dropped = materialize(near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def remove_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has.  Texts that have none
    stay as they are; one that had nothing else is left empty."""
    configure(spark)
    cut = F.col("n_removed") > 0
    changed = {"text": F.when(cut, F.col("kept")).otherwise(F.col("row.text")),
               "n_chars": F.when(cut, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return repeats.without_repeats(docs).select(
        *[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix takes it, the last time perhaps only its
    first words.  Repeated rows are each taken as often as the fullest of them."""
    configure(spark)
    key = F.struct("doc_id", F.xxhash64("text"))
    sized = docs.select(key.alias("doc_id"), "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    taken = materialize(mixing.mix(sized).where(F.col("taken") > 0).groupBy(F.col("doc_id").alias("key"))
                        .agg(F.max("taken").alias("taken"), F.max("size").alias("size")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    times = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    copies = (docs.select(row.alias("row"), key.alias("own")).join(taken, F.col("own") == F.col("key"))
              .select("row", "size", "taken", times.alias("time")))
    part = F.col("time") * F.col("size") > F.col("taken")
    first_words = F.array_join(F.slice(words(F.col("row.text")), F.lit(1), (F.col("taken") % F.col("size")).cast("int")), " ")
    text = F.when(part, first_words).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return copies.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document, and whether the ids
    decode to its text."""
    configure(spark)
    both = pieces.encode_and_decode(F.col("text"), pieces.default_model())
    return (docs.select("doc_id", "text", both.alias("e"))
            .select("doc_id", "e.ids", F.size("e.ids").cast("long").alias("n_tokens"),
                    (F.col("e.decoded") == F.coalesce("text", F.lit(""))).alias("same_text")))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    configure(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
