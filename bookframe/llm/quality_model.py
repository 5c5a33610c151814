"""Quality classifier trained without labels.

Several rough heuristics vote good or bad on every document, or abstain.
Expectation-maximisation over the whole corpus estimates how often each is
right, from how they agree, and gives every pattern of votes a probability of
being good.  Those probabilities are the labels on which a linear scorer over
hashed word shapes is trained; it judges documents on which heuristics abstain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize
from .linear import SparseRows, fit_logistic, sigmoid
from .sampling import draw_texts
from .text import WORD_PATTERN

WORD = re.compile(WORD_PATTERN)
DIMENSIONS = 1 << 12

# Words a worker remembers shapes of; a bound on memory that changes no score.
CACHED_WORDS = 1_000_000

# A measure above the second bound votes bad, below the first, if there is one,
# good; otherwise the heuristic abstains.  Shares are of words.
BOUNDS = {"unplain": (0.15, 0.40), "symbols": (None, 0.10), "capitals": (None, 0.40), "exclaimed": (None, 0.10),
          "separators": (None, 0.10), "repeated": (None, 0.80), "longest_run": (None, 0.08)}
PLAIN = re.compile(r"(Aa|a)[.,;:?!]?")

_RUNS = [(re.compile(r"[^\W\d_]+"), None), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1")]


def shape(word: str) -> str:
    """A word's letters as ``a``, ``Aa`` or ``AA`` by their case, digits as
    ``0`` and repeated signs once."""
    letters = lambda m: "AA" if len(m[0]) > 1 and m[0].isupper() else "Aa" if m[0][0].isupper() else "a"
    for pattern, mark in _RUNS:
        word = pattern.sub(mark or letters, word)
    return word


def describe(text: str | None, known: dict[str, str]) -> tuple[dict[str, float], list[int], list[float]]:
    """The heuristics' measures of a text, and its hashed shape frequencies."""
    all_words = WORD.findall(text or "")
    n = max(len(all_words), 1)
    shapes: Counter[str] = Counter()
    for word, times in Counter(all_words).items():
        found = known.get(word)
        if found is None:
            found = known[word] = shape(word)
        shapes[found] += times
    run = longest = 1
    for a, b in zip(all_words, all_words[1:]):
        run = run + 1 if a == b else 1
        longest = max(longest, run)
    share = lambda test: sum(c for s, c in shapes.items() if test(s)) / n
    measures = {
        "unplain": share(lambda s: not PLAIN.fullmatch(s)),
        "symbols": share(lambda s: any(c in s for c in "#*$%&")),
        "capitals": share(lambda s: "AA" in s), "exclaimed": share(lambda s: "!" in s),
        "repeated": 1 - len(set(all_words)) / n, "longest_run": longest / n if longest > 2 else 0.0,
        "separators": share(lambda s: s == "|")}
    features: Counter[int] = Counter()
    for s, c in shapes.items():
        features[crc32(s.encode()) % DIMENSIONS] += c / n
    features[crc32(b"repeated") % DIMENSIONS] += measures["repeated"] ** 4
    features[crc32(b"longest run") % DIMENSIONS] += measures["longest_run"]
    return measures, list(features), [float(v) for v in features.values()]


def described(text: Column) -> Column:
    """Votes of the heuristics as one string (``1`` good, ``0`` bad, ``-`` no
    vote), and the hashed features."""

    @F.pandas_udf("votes string, features array<int>, amounts array<float>")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, str] = {}
        for texts in batches:
            if len(known) > CACHED_WORDS:
                known.clear()
            rows = []
            for text in texts:
                measures, features, amounts = describe(text, known)
                votes = "".join("0" if measures[k] > high else "1" if low and measures[k] < low else "-"
                                for k, (low, high) in BOUNDS.items())
                rows.append((votes, features, amounts))
            yield pd.DataFrame(rows, columns=["votes", "features", "amounts"])

    return kernel(text)


def weak_labels(patterns: dict[str, int], steps: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Probability of good for every vote pattern, and each heuristic's shares of
    bad, good and no votes on good and on bad documents, by
    expectation-maximisation over the pattern counts.

    Each heuristic knows one kind of fault, so the first guess is that a document
    with any bad vote is bad."""
    votes = np.array([["01-".index(v) for v in p] for p in patterns], dtype=int).reshape(-1, len(BOUNDS) if not patterns else len(next(iter(patterns))))
    outcome = np.eye(3)[votes]  # pattern, heuristic, vote
    count = np.array(list(patterns.values()), dtype=float)
    good = np.where((votes == 0).any(axis=1), 0.05, 0.95)
    shares = np.zeros((2, votes.shape[1], 3))
    for _ in range(steps):
        weight = np.array([count * good, count * (1 - good)])
        tallies = np.einsum("cp,pkv->ckv", weight, outcome) + 0.1
        shares = tallies / tallies.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (count.sum() + 2)
        log_odds = np.log(prior[0] / prior[1]) + np.einsum("pkv,kv->p", outcome, np.log(shares[0] / shares[1]))
        good = sigmoid(log_odds)
    return dict(zip(patterns, good.tolist())), shares


def train(docs: DataFrame, max_rows: int = 20_000) -> tuple[np.ndarray, float]:
    """Weights and bias of the scorer, from ``text`` alone.

    All documents count in the expectation-maximisation; the scorer is fitted to
    at most ``max_rows`` distinct texts, weighted by their copies.  A null text
    is a copy of the empty one."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    seen = materialize(docs.select(text_hash.alias("text_hash"), described(F.col("text")).alias("d"))
                       .select("text_hash", "d.*"))
    patterns = {r[0]: r[1] for r in seen.groupBy("votes").count().collect()}
    labels, _ = weak_labels(patterns)
    sample = draw_texts(seen, ["text_hash"], max_rows).toPandas()
    rows = SparseRows([np.asarray(f) for f in sample["features"]],
                      [np.asarray(a, dtype=float) for a in sample["amounts"]] or None)
    return fit_logistic(rows, sample["votes"].map(labels).to_numpy(dtype=float), DIMENSIONS, decay=1e-5,
                        weights=sample["weight"].to_numpy(dtype=float))


def quality(text: Column, weights: np.ndarray, bias: float) -> Column:
    """Probability that a text is good.  A text without words, or null, has no
    faults to find and gets the score of an empty text."""

    @F.pandas_udf("double")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, str] = {}
        for texts in batches:
            if len(known) > CACHED_WORDS:
                known.clear()
            margins = []
            for text in texts:
                _, features, amounts = describe(text, known)
                margins.append(bias + float(np.dot(weights[features], amounts)))
            yield pd.Series(sigmoid(np.array(margins)))

    return kernel(text)


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, and whether it is kept."""
    configure(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    weights, bias = train(docs)
    scored = docs.select("doc_id", quality(F.col("text"), weights, bias).alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)
