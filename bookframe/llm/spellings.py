"""Group rare spellings with the common word they are one letter away from.

Two words that differ by one letter have letter counts at a squared distance of 1
(a letter more or less) or 2 (another letter).  The letters are dealt to four
groups; one edit changes the counts of two groups at most, so the words agree on
the counts of two others, and such agreement makes a block.  Inside a block, words of
equal and of adjacent lengths are compared by matrix products of their letter counts,
which give all squared distances at once; the pairs within 2 are then checked letter
by letter.  A block with very many words is cut into tiles, and every two tiles meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize
from .rolling import mix

RUN = re.compile("[A-Za-zÀ-ÿ]+")

# Common letters first, so that dealing them out in turn makes groups of like weight.
BY_FREQUENCY = "enaitorshulcdmpgbfvyzqkwxj"
GROUPS = 4
GROUP_PAIRS = list(combinations(range(GROUPS), 2))
SYMBOLS = 26 + 64  # a to z, and the code points from 0xC0 to 0xFF
SYMBOL_GROUP = np.array([BY_FREQUENCY.index(chr(97 + i)) % GROUPS for i in range(26)] + [i % GROUPS for i in range(64)])

# Distinct words a worker counts before it passes the counts on, words in a tile,
# and rows of a matrix product; bounds on memory that change no result.
COUNTED_WORDS = 500_000
TILE = 16_384
ROWS = 1_024
CHECKED = 200_000  # pairs checked letter by letter at once


def count_words(noise: int, least_length: int):
    """Kernel that counts the words of texts.  Where ``noise`` divides the checksum
    of document and word, the word loses one letter, which the checksum picks."""

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        rows = lambda: pd.DataFrame({"word": list(counts), "n": list(counts.values())})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                seed = crc32(b":" if pd.isna(doc_id) else b"%d:" % int(doc_id))
                # Only A to Z are lower-cased, which is what bytes do.
                for word, times in Counter(RUN.findall((text or "").encode().lower().decode())).items():
                    if noise and not (h := crc32(word.encode(), seed)) % noise:
                        word = word[:h % len(word)] + word[h % len(word) + 1:]
                    if len(word) >= least_length:
                        counts[word] += times
                if len(counts) >= COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        if counts:
            yield rows()

    return kernel


def letter_matrix(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    symbol = np.where(letters >= 0xC0, letters - 0xC0 + 26, letters - 97)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * SYMBOLS + symbol, minlength=len(words) * SYMBOLS).reshape(-1, SYMBOLS)


def block_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word under a key for each two groups of letters: a hash of its counts of them."""
    weights = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
    for batch in batches:
        if not len(batch):
            continue
        counts = letter_counts(list(batch["word"])).astype(np.uint64)
        parts = np.stack([(counts * np.where(SYMBOL_GROUP == g, weights, 0)).sum(axis=1) for g in range(GROUPS)])
        for i, (a, b) in enumerate(GROUP_PAIRS):
            yield batch.assign(pair=i, key=mix(parts[a] + parts[b] + np.uint64(i)).view(np.int64))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is the same row of ``short`` with one letter
    replaced or, when it is longer, inserted."""
    n = short.shape[1]
    before = np.cumprod(short == long[:, :n], axis=1).sum(axis=1)
    after = np.cumprod((short == long[:, long.shape[1] - n:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= (n if long.shape[1] > n else n - 1)


class Rows:
    """Words with their counts in the corpus and their letter counts."""

    def __init__(self, frame: pd.DataFrame):
        self.words, self.n, self.length = (frame[c].to_numpy() for c in ("word", "n", "length"))
        letters = letter_counts(list(self.words))
        # Differs between words whose counts of the group are 1 or 2 apart.
        self.groups = letters @ ((SYMBOL_GROUP[:, None] == np.arange(GROUPS)) * np.arange(1, SYMBOLS + 1)[:, None])
        # Sums in 32-bit numbers are exact up to 2**24.
        self.dense = letters.astype(np.float32 if self.length.max() < 2048 else np.float64)
        self.size = (self.dense * self.dense).sum(axis=1)

    def close(self, a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places out of ``a`` and out of ``b`` whose letter counts are at a squared
        distance of 1 or 2, each two once when ``a`` and ``b`` are the ``same``."""
        dense, size = self.dense[b].T, self.size[b]
        for at in range(0, len(a), ROWS):
            part = a[at:at + ROWS]
            gaps = self.size[part][:, None] + size - 2 * (self.dense[part] @ dense)
            i, j = np.nonzero((gaps > 0) & (gaps <= 2))
            if len(i):
                i, j = part[i], b[j]
                yield (i[i < j], j[i < j]) if same else (i, j)

    def near(self, i: np.ndarray, j: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the words at ``i`` and ``j``, which met in a block of ``pair``, that
        are one edit apart.  Words may share several blocks; the first reports them."""
        differ = (self.groups[i] != self.groups[j]).T
        first = np.stack([~(differ[x] | differ[y]) for x, y in GROUP_PAIRS]).argmax(axis=0) == pair
        i, j = i[first], j[first]
        found = np.zeros(len(i), bool)
        lengths = self.length[i] * 2 + (self.length[j] > self.length[i])
        for value in np.unique(lengths):
            at = np.flatnonzero(lengths == value)
            found[at] = one_edit(letter_matrix(self.words[i[at]]), letter_matrix(self.words[j[at]]))
        return i[found], j[found]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (distinct ``word``
    and its count ``n``) that are one edit apart, both ways round."""
    keyed = materialize(words.select("word", "n").mapInPandas(block_keys, "word string, n long, pair int, key long"))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    large = keyed.groupBy("pair", "key").agg(F.count("*").alias("size")).where(F.col("size") > TILE).withColumn("tiles", tiles)
    own = F.pmod(F.xxhash64("word"), F.coalesce("tiles", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    placed = (keyed.join(large, ["pair", "key"], "left").withColumn("tile", own).withColumn("other", other)
              .select("pair", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                      "tile", F.length("word").alias("length"), "word", "n"))

    by_block = ["pair", "key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_blocks(batches, by_block):
            rows, found, waiting = Rows(part), [], 0
            for pair, a, b, same in meetings(part, by_block):
                for i, j in rows.close(a, b, same):
                    found.append((i, j, np.full(len(i), pair)))
                    waiting += len(i)
                    if waiting > CHECKED:
                        yield both_ways(rows, found)
                        found, waiting = [], 0
            if found:
                yield both_ways(rows, found)

    return (placed.repartition(*by_block).sortWithinPartitions(*by_block, "length")
            .mapInPandas(compare, "word string, near string, near_n long"))


def both_ways(rows: Rows, found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    i, j = rows.near(*map(np.concatenate, zip(*found)))
    return pd.DataFrame({"word": pd.Series([*rows.words[i], *rows.words[j]], dtype=object),
                         "near": pd.Series([*rows.words[j], *rows.words[i]], dtype=object),
                         "near_n": np.concatenate([rows.n[j], rows.n[i]])})


def edges(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows with equal values start, and the end of the last."""
    changes = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        changes |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def whole_blocks(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of sorted batches again, cut only where a block ends."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        starts = edges(*[batch[c].to_numpy() for c in by])[:-1] if len(batch) else []
        same = bool(rest) and len(batch) and tuple(rest[-1][by].iloc[-1]) == tuple(batch[by].iloc[0])
        if len(starts) > (1 if same else 0):
            if rest or starts[-1]:
                yield pd.concat([*rest, batch.iloc[:starts[-1]]], ignore_index=True)
            rest = [batch.iloc[starts[-1]:]]
        elif len(batch):
            rest.append(batch)
    if rest:
        yield pd.concat(rest, ignore_index=True)


def meetings(part: pd.DataFrame, by: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """The places of words to compare, a length with itself and with the next, for
    every block: its pair of letter groups, the two sides, and whether these are the same."""
    pair, low, high, tile, length = (part[c].to_numpy() for c in ("pair", "low", "high", "tile", "length"))
    runs = edges(*[part[c].to_numpy() for c in by], length)
    block = np.searchsorted(edges(*[part[c].to_numpy() for c in by]), runs[:-1], "right")
    for r, (start, end) in enumerate(zip(runs, runs[1:])):
        own = np.arange(start, end)
        longer = r + 1 < len(block) and block[r + 1] == block[r] and length[end] == length[start] + 1
        following = np.arange(end, runs[r + 2]) if longer else own[:0]
        if low[start] == high[start]:
            sides = [(own, own, True), (own, following, False)]
        else:
            from_low, from_high = own[tile[own] == low[start]], own[tile[own] == high[start]]
            sides = [(from_low, from_high, False), (from_low, following[tile[following] == high[start]], False),
                     (from_high, following[tile[following] == low[start]], False)]
        for a, b, same in sides:
            if len(a) > same and len(b):
                yield int(pair[start]), a, b, same


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms from each word that has
    a ``form``.  Every round doubles the length of chain that is followed."""
    chains = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = materialize(chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        chains = followed.drop("further")
        if followed.where(F.col("further").isNotNull()).isEmpty():
            return chains


def variants(docs: DataFrame, noise: int = 0, least_length: int = 7, least_n: int = 2, ratio: int = 10) -> DataFrame:
    """One row per ``word`` of the corpus with its count ``n``, the number of words one
    edit away (``n_near``), the most frequent of them if it is at least ``ratio`` times as
    frequent (``form``, ``form_n``; ties: the first in code-point order), and the end of
    the chain of such forms (``root``, the word itself if it has none).

    Words are runs of Latin letters; only A to Z are lower-cased.  Those shorter than
    ``least_length`` or rarer than ``least_n`` are left out.  With ``noise``, about one
    in so many words of a document loses a letter first, to measure how well misspellings
    are found.  Null and empty texts have no words; repeated rows count each."""
    counted = docs.select("doc_id", "text").mapInPandas(count_words(noise, least_length), "word string, n long")
    words = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")))
    return (found.join(roots(found.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the corpus's words, with one word in 31 misspelled on purpose."""
    configure(spark)
    return variants(spark.read.parquet(f"{root}/documents.parquet"), noise=31)
