"""Toxicity classifier that does not react to which group a text names.

A linear model over the distinct words of a text and their first letters (so
inflected forms share evidence).  For every labelled text that names a group, a
counterfactual is made by putting another group's name in its place; training
penalises any difference between the two scores, so a neutral mention of a group
does not raise the score, whichever group the toxic examples happened to name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize
from .linear import SparseRows, fit_logistic, sigmoid
from .sampling import draw_texts

LETTERS = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)

# Group names that may stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"), ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("immigrants", "natives"), ("disabled", "abled"),
)

# Words a worker remembers weights of; a bound on memory that changes no score.
CACHED_WORDS = 1_000_000


def word_features(word: str) -> list[int]:
    """Signed 32-bit hashes of a lower-case word and its prefixes."""
    names = [word, *[f"{n} {word[:n]}" for n in PREFIXES if len(word) >= n]]
    return [h - (1 << 32) if (h := crc32(n.encode())) >> 31 else h for n in names]


def distinct_words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def counterfactual(found: set[str], terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str] | None:
    """The words with every group name replaced by the next of its kind, or
    None when the text names no group."""
    following = {a: g[(i + 1) % len(g)] for g in terms for i, a in enumerate(g)}
    named = found & following.keys()
    return (found - named) | {following[n] for n in named} if named else None


def training_features(terms: Sequence[Sequence[str]]) -> Column:
    """Struct of the text's features and those of its counterfactual."""

    @F.pandas_udf("own array<int>, swapped array<int>")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [distinct_words(t) for t in texts]
            other = [counterfactual(f, terms) for f in found]
            yield pd.DataFrame({
                "own": [[h for w in f for h in word_features(w)] for f in found],
                "swapped": [None if o is None else [h for w in o for h in word_features(w)] for o in other]})

    return kernel("text")


def draw_labelled(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """``text``, ``label`` and ``weight`` of at most ``max_rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``.  Texts
    are drawn by their hash, and only those drawn are read: no text is shuffled.
    Copies of a text with the same label are drawn once and add to its weight; a
    null text is a copy of the empty one.  Rows without a label are left out."""
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    known = labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double").alias("label"))
    pairs = materialize(hashed.select("doc_id", "text_hash").join(known, "doc_id"))
    drawn = draw_texts(pairs, ["text_hash", "label"], max_rows)
    return (hashed.join(F.broadcast(drawn), ["doc_id", "text_hash"]).dropDuplicates(["text_hash", "label"])
            .select("text", "label", "weight"))


def fit(labelled: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, max_rows: int = 20_000,
        **options: float) -> tuple[dict[int, float], float]:
    """``fit_sample`` on at most ``max_rows`` distinct texts out of ``text`` and
    ``label``, weighted by their copies.  Rows without a label are left out."""
    rows = (labelled.where(F.col("label").isNotNull())
            .select(F.col("label").cast("double").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("text_hash", F.xxhash64("text")))
    return fit_sample(draw_texts(rows, ["text_hash", "label"], max_rows), terms, **options)


def fit_sample(sample: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, min_rows: int = 3,
        min_evidence: float = 8.0, penalty: float = 1.0) -> tuple[dict[int, float], float]:
    """Weights by feature hash, and the bias, from ``text``, ``label`` (0 or 1) and
    ``weight``, a sample that fits on one machine.

    Only features in ``min_rows`` rows or more whose chi-square statistic with
    the label is at least ``min_evidence`` get a weight.  Without rows of both
    labels every text scores the base rate."""
    sample = materialize(sample.select("label", "weight", training_features(terms).alias("f"))
                         .select("label", "weight", "f.own", "f.swapped"))
    toxic = F.sum(F.col("label") * F.col("weight"))
    n, positive = sample.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(toxic, F.lit(0.0))).first()
    if not 0 < positive < n:
        return {}, float(np.log((positive + 0.5) / (n - positive + 0.5)))
    seen = (sample.select("label", "weight", F.explode(F.array_distinct("own")).alias("feature"))
            .groupBy("feature").agg(F.sum("weight").alias("df"), toxic.alias("pos")))
    expected = F.col("df") * F.lit(positive / n)
    evidence = (F.pow(F.col("pos") - expected, 2) / expected / F.lit(1 - positive / n) / (1 - F.col("df") / F.lit(n + 1.0)))
    chosen = sorted(r[0] for r in seen.where((F.col("df") >= min_rows) & (evidence >= min_evidence))
                    .select("feature").collect())
    keys = np.array(chosen, dtype=np.int64)

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def places(features):
            f = np.asarray(features, dtype=np.int64)
            at = np.searchsorted(keys, f).clip(max=max(len(keys) - 1, 0))
            return at[keys[at] == f] if len(keys) else at[:0]
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "weight": batch["weight"], "own": batch["own"].map(places),
                                "swapped": batch["swapped"].map(lambda f: None if f is None else places(f))})

    small = sample.mapInPandas(narrow, "label double, weight double, own array<long>, swapped array<long>").toPandas()
    named = np.flatnonzero(small["swapped"].notna())
    w, bias = fit_logistic(SparseRows(list(small["own"])), small["label"].to_numpy(), len(keys),
                           SparseRows(list(small["swapped"].iloc[named])) if len(named) else None, named, penalty,
                           weights=small["weight"].to_numpy())
    return dict(zip(chosen, w.tolist())), bias


def score(text: Column, weights: dict[int, float], bias: float) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > CACHED_WORDS:
                known.clear()
            margins = []
            for text in texts:
                total = bias
                for word in distinct_words(text):
                    value = known.get(word)
                    if value is None:
                        value = known[word] = sum(weights.get(h, 0.0) for h in word_features(word))
                    total += value
                margins.append(total)
            yield pd.Series(sigmoid(np.array(margins)))

    return kernel(text)


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    Only labelled documents outside ``held_out`` (a condition on ``doc_id``) are
    learned from, and only their text.  Repeated rows are scored each."""
    weights, bias = fit_sample(draw_labelled(docs.where(~held_out), labels.select("doc_id", F.col("toxic").alias("label"))))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), weights, bias).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by CRC, is held out of
    training so that the model can be measured on it."""
    configure(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"), held_out)
