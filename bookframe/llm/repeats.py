"""Remove passages that an earlier document already has.

A passage is a window of 50 words.  Texts are paths in a graph whose edges are
runs of 8 words (k-mers).  Of the k-mers in a window, the one with the least hash
is its anchor, so equal windows have equal anchors and few k-mers are looked at.
An anchor met in several documents is repeated.  Together with the words around it,
as far as windows with that anchor reach, it is a node.  Where every occurrence of a
node leads to the same next one, and nothing else leads there, the path does not
branch: such nodes compact to one run, in rounds of joins that each double what a
node reaches.  A later document then has one row per run, however long it is, and all
its windows are settled at once.  Where one anchor has different words around it, the
first document of each node writes out its windows, which are compared one by one.
Positions in the source lead back to the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize
from .rolling import Runs, mix

WINDOW = 50
KMER = 8


def anchors(runs: Runs) -> np.ndarray:
    """Positions of the k-mers with the least hash of some window, the first on ties."""
    if runs.n < WINDOW:
        return np.zeros(0, np.int64)
    starts = np.arange(runs.n - KMER + 1)
    in_window = np.lib.stride_tricks.sliding_window_view(runs.hashes(starts, starts + KMER), WINDOW - KMER + 1)
    return np.unique(np.arange(len(in_window)) + in_window.argmin(axis=1))


def anchored_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every anchor of a text with the path around it, the next anchor's path (0 after
    the last) and how many words further that one ends.  Where a text repeats a few words,
    anchors in a row have equal paths; they are one row, from the first start to the last end."""
    for batch in batches:
        parts = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            runs = Runs((text or "").encode())
            at = anchors(runs)
            start, end = np.maximum(at + KMER - WINDOW, 0), np.minimum(at + WINDOW, runs.n)
            path = mix(runs.hashes(start, end) ^ (at - start).astype(np.uint64)).view(np.int64)
            changes = path[1:] != path[:-1]
            first, last = np.append(True, changes)[:len(at)], np.append(changes, True)[:len(at)]
            at, path, start, end = at[first], path[first], start[first], end[last]
            parts.append(pd.DataFrame({"doc_id": doc_id, "kmer": runs.hashes(at, at + KMER).view(np.int64),
                                       "path": path, "start": start, "end": end,
                                       "next": np.append(path[1:], 0)[:len(at)], "step": np.diff(end, append=end[-1:])}))
        if parts:
            yield pd.concat(parts)


def windows_of_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Start and hash of every window inside the listed paths of a text."""
    for batch in batches:
        parts = []
        for doc_id, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
            runs = Runs((text or "").encode())
            at = np.unique(np.concatenate([np.arange(s, e - WINDOW + 1) for s, e in zip(starts, ends)]))
            parts.append(pd.DataFrame({"doc_id": doc_id, "start": at, "window": runs.hashes(at, at + WINDOW).view(np.int64)}))
        if parts:
            yield pd.concat(parts)


def compacted(links: DataFrame) -> DataFrame:
    """For every ``path`` that ``links`` lead on from: the sum of ``step`` up to where
    they end.  A round joins each path with the one it has reached so far, so the number
    of rounds grows with the logarithm of the longest run."""
    reached = links
    while True:
        further = reached.select(F.col("path").alias("next"), F.col("next").alias("beyond"), F.col("step").alias("more"))
        joined = materialize(reached.join(further, "next", "left").select(
            "path", F.coalesce("beyond", "next").alias("next"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"),
            F.col("beyond").isNotNull().alias("moved")))
        reached = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return reached.select("path", "step")


def runs_and_branches(nodes: DataFrame) -> DataFrame:
    """What to do with each of ``nodes`` that has several occurrences: ``reach``, the
    words by which its run goes on, if it is the first of a run that later documents
    have too, and whether its k-mer ``branches``.  Other nodes are left out."""
    several = nodes.where(F.col("n") > 1)
    onward = several.where((F.col("next") == F.col("other_next")) & (F.col("step") == F.col("other_step")))
    # Every occurrence leads there; as many occurrences there mean that nothing else does.
    links = materialize(onward.select("path", "next", "step", "n").join(
        several.select(F.col("path").alias("next"), F.col("n").alias("n_next")), "next")
        .where(F.col("n") == F.col("n_next")).select("path", "next", "step"))
    inner = links.select(F.col("next").alias("path"), F.lit(True).alias("inner"))
    is_first = F.col("inner").isNull() & (F.col("last") > F.col("first"))
    return (several.select("path", "first", "last", "branches").join(inner, "path", "left").join(compacted(links), "path", "left")
            .select("path", "first", "branches", F.when(is_first, F.coalesce("step", F.lit(0))).alias("reach"))
            .where(F.col("branches") | F.col("reach").isNotNull()))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``starts`` and ``ends`` of the spans of words covered by windows
    that a document with a smaller id has too.  Spans may overlap."""
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    paths = materialize(texts.mapInPandas(
        anchored_paths, "doc_id long, kmer long, path long, start int, end int, next long, step int"))
    repeated = materialize(paths.groupBy("kmer").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                           .where(F.col("a") < F.col("b")).select("kmer"))
    met = materialize(paths.join(repeated, "kmer", "left_semi"))
    nodes = materialize(met.groupBy("kmer", "path").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.min("start").alias("start"),
        F.min("end").alias("end"), F.min("next").alias("next"), F.max("next").alias("other_next"),
        F.min("step").alias("step"), F.max("step").alias("other_step")))
    branching = materialize(nodes.groupBy("kmer").count().where(F.col("count") > 1).select("kmer", F.lit(True).alias("found")))
    nodes = materialize(nodes.join(branching, "kmer", "left").withColumn("branches", F.col("found").isNotNull()))
    wanted = materialize(runs_and_branches(nodes))
    later = F.col("reach").isNotNull() & (F.col("doc_id") > F.col("first"))
    known = materialize(met.select("doc_id", "path", "start", "end").join(wanted.withColumnRenamed("path", "node"), (
        F.col("path") == F.col("node")) & (later | (F.col("branches") & (F.col("doc_id") == F.col("first"))))))
    settled = known.where(later).select("doc_id", "start", (F.col("end") + F.col("reach")).alias("end"))
    # A node with one occurrence has its place in the source already.
    single = nodes.where((F.col("n") == 1) & F.col("branches")).select(F.col("first").alias("doc_id"), "start", "end")
    open_paths = (known.where(F.col("doc_id") == F.col("first")).select("doc_id", "start", "end").unionByName(single).groupBy("doc_id")
                  .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    windows = materialize(texts.join(materialize(open_paths), "doc_id")
                          .mapInPandas(windows_of_paths, "doc_id long, start int, window long"))
    earliest = materialize(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                           .where(F.col("first") < F.col("last")).drop("last"))
    compared = (windows.join(earliest, "window").where(F.col("doc_id") > F.col("first"))
                .select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))
    return (settled.unionByName(compared).groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``n_words``, ``n_removed`` and ``kept`` (the words
    left, joined by one space) for every row of ``docs``.

    Windows are judged on the input, not on what is left of it.  Of documents with
    the same id none is the earlier one.  Null texts have no words; rows without an
    id are compared with nothing and stay whole."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            rows = []
            for text, first, last in zip(texts, starts, ends):
                words = (text or "").encode().split()
                if first is None:
                    rows.append((len(words), 0, b" ".join(words).decode()))
                    continue
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last, -1)
                left = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                rows.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    spans = materialize(repeated_spans(docs).withColumnRenamed("doc_id", "id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (rows.join(spans, F.col("row.doc_id") == F.col("id"), "left")
            .select("row", cut("row.text", "starts", "ends").alias("c")).select("row", "c.*"))


def words_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many an earlier document already has in a
    passage of 50 words, and a digest of the rest."""
    configure(spark)
    done = without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
