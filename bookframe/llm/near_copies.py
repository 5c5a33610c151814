"""Groups of near copies: documents whose sets of five-word shingles have a
Jaccard similarity of three quarters or more, directly or through others.

Every distinct shingle set gets a signature, and is posted under each pair of a
coordinate and its value.  Sets posted together are candidates; they are linked to
the first of their list only, so no list is expanded into pairs.  Candidates that
hang together are then compared on their full sets, in blocks of bounded size,
counting common shingles in an inverted index and skipping those that only one
document of the block has.  A block returns no more links than it needs to
connect its documents.

A coordinate is the hash of five minima.  Sets with similarity s share at least one
of the 60 coordinates with probability 1 - (1 - s**5)**60: all but one in ten
million at s = 0.75, and hardly any below 0.2.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import configure, materialize
from .components import components
from .rolling import Runs, mix

SHINGLE = 5
COORDINATES, MINIMA = 60, 5
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 1 << 20
GROUPS_PER_TASK_KEY = 64

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, COORDINATES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles.  A to Z count as lower case; fewer
    words than a shingle has make one, and no words none."""
    runs = Runs((text or "").encode().lower())
    if runs.n == 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(max(1, runs.n - SHINGLE + 1))
    return np.unique(runs.hashes(starts, np.minimum(starts + SHINGLE, runs.n)))


def coordinates(shingle_set: np.ndarray) -> np.ndarray:
    """The signature: 60 signed 32-bit numbers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingle_set), 1024):
        least = np.minimum(least, (_FACTORS[:, None] * shingle_set[None, i:i + 1024]).min(axis=1))
    joined = np.zeros(COORDINATES, np.uint64)
    for column in least.reshape(COORDINATES, MINIMA).T:
        joined = mix(joined ^ column)
    return joined.astype(np.uint32).view(np.int32)


def described(text: Column) -> Column:
    """Number of shingles, a digest of their set (null when empty) and the signature."""

    @F.pandas_udf("n_shingles long, digest string, signature array<int>")
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text)
                rows.append((len(found), blake2b(found.tobytes(), digest_size=16).hexdigest(), coordinates(found))
                            if len(found) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return kernel(text)


def links_in_block(ids: np.ndarray, sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Links of every document to the least id it is connected with by similar sets:
    pairs for which 100 times the common shingles is at least ``threshold`` times all
    shingles of the two.  Such stars take the fewest rounds to join across blocks."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.append(True, every[1:] != every[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):  # a slice of the shingles at a time
        a, b = np.searchsorted(column, [first, first + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        common += has @ has.T
    both = sizes[:, None] + sizes[None, :] - common
    left, right = np.nonzero(np.triu(100 * common >= threshold * both, 1))
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in zip(left.tolist(), right.tolist()):
        root[find(b)] = find(a)
    least: dict[int, int] = {}
    for i in np.argsort(ids).tolist():
        least.setdefault(find(i), int(ids[i]))
    return [(least[find(i)], int(x)) for i, x in enumerate(ids) if least[find(i)] != x]


def blocks_for(n: Column, n_shingles: Column) -> Column:
    """Blocks to cut ``n`` documents into: one if they fit, else such that two fit."""
    whole = (n <= BLOCK_DOCUMENTS) & (n_shingles <= BLOCK_SHINGLES)
    half = F.greatest(F.ceil(n / (BLOCK_DOCUMENTS / 2)), F.ceil(n_shingles / (BLOCK_SHINGLES / 2)))
    return F.when(whole, 1).otherwise(half).cast("int")


def links_of_blocks(placed: DataFrame, groups: int, threshold: int) -> DataFrame:
    """Links ``a``, ``b`` between documents of ``placed`` in the same ``component`` and
    pair of blocks ``i``, ``j``, and whether these are two (``cut``).  Each pair of
    blocks is a task; groups of a single block share tasks."""
    shared = F.pmod(F.xxhash64("component"), F.lit(1 << 30)) % F.lit(max(1, groups // GROUPS_PER_TASK_KEY))
    own = -1 - F.pmod(F.xxhash64("component", "i", "j"), F.lit(1 << 60))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for (_, i, j), block in rows.groupby(["component", "i", "j"], sort=False):
            found = links_in_block(block["doc_id"].to_numpy(), [shingles(t) for t in block["text"]], threshold)
            links += [(a, b, i != j) for a, b in found]
        return pd.DataFrame(links, columns=["a", "b", "cut"]).astype({"a": "int64", "b": "int64", "cut": "bool"})

    return (placed.select("doc_id", "text", "component", "i", "j", F.when(F.col("i") == F.col("j"), shared).otherwise(own).alias("task"))
            .groupBy("task").applyInPandas(compare, "a long, b long, cut boolean"))


def confirmed_links(candidates: DataFrame, threshold: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar documents of each candidate ``component``.

    A group beyond the block size is cut into blocks by hash.  All of them meet the
    first one, which connects nearly all of a group of near copies for twice its
    rows.  Then blocks are cut anew by what is connected so far, and those that do not
    belong to the same connected documents meet each other."""
    per_group = candidates.groupBy(F.col("component").alias("g")).agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    sized = materialize(per_group.select("g", blocks_for(F.col("n"), F.col("s")).alias("blocks")))
    groups = sized.count()
    last = F.col("blocks") - 1
    met = F.when(F.col("own") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array(F.lit(0)))
    placed = (candidates.join(sized, F.col("component") == F.col("g"))
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn("met", F.explode(met))
              .withColumn("i", F.least("own", "met")).withColumn("j", F.greatest("own", "met")))
    links = materialize(links_of_blocks(placed, groups, threshold))
    large = sized.where(F.col("blocks") > 1).select("g")
    if large.isEmpty():
        return links.select("a", "b")
    connected = components(links.where("cut")).withColumnRenamed("component", "class")
    members = materialize(candidates.select("doc_id", "n_shingles", "component").join(large, F.col("component") == F.col("g"), "left_semi")
                          .join(connected, F.col("doc_id") == F.col("node"), "left")
                          .select("doc_id", "n_shingles", "component", F.coalesce("class", "doc_id").alias("class")))
    return links.select("a", "b").unionByName(
        links_of_blocks(candidates.select("doc_id", "text").join(unmet_blocks(members), "doc_id"), groups, threshold).select("a", "b"))


def unmet_blocks(members: DataFrame) -> DataFrame:
    """``doc_id``, ``component``, ``i`` and ``j`` for every two blocks that must still
    meet.  A connected ``class`` beyond the block size has blocks of its own, which
    do not meet each other; smaller ones share blocks."""
    total = [F.sum("n").alias("n"), F.sum("s").alias("s")]
    classes = materialize(members.groupBy("component", "class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
                          .withColumn("large", F.when(blocks_for(F.col("n"), F.col("s")) > 1, F.col("class"))))
    shares = classes.groupBy("component", "large").agg(*total).withColumn("blocks", blocks_for(F.col("n"), F.col("s")))
    group = Window.partitionBy("component")
    before = group.orderBy("large").rowsBetween(Window.unboundedPreceding, -1)
    shares = materialize(shares.select(
        F.col("component").alias("g"), F.col("large").alias("l"), "blocks",
        F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"), F.sum("blocks").over(group).alias("all")))
    own = F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = F.filter(F.sequence(F.lit(0).cast("long"), F.col("all") - 1), lambda b: F.when(F.col("l").isNull(), b != F.col("own"))
                   .otherwise((b < F.col("first")) | (b >= F.col("first") + F.col("blocks"))))
    return (members.select("doc_id", "class").join(classes.select("component", "class", "large"), "class")
            .join(shares, (F.col("component") == F.col("g")) & F.col("large").eqNullSafe(F.col("l")))
            .withColumn("own", own).withColumn("met", F.explode(met))
            .select("doc_id", "component", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")))


def near_copies(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the least id that links reach)
    and ``kept`` (whether it is the document's own) for every row of ``docs``.

    A text without words, or null, is linked with nothing.  Rows without an id are
    kept and have no component; repeated rows get the same answer."""
    seen = materialize(docs.select("doc_id", described(F.col("text")).alias("d")).select("doc_id", "d.*"))
    wordy = seen.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    # One document stands for all with the same set.
    first = materialize(wordy.groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    alone = wordy.join(first, ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    posted = alone.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    lists = materialize(posted.groupBy("coordinate", "value").agg(F.min("doc_id").alias("b"), F.count("*").alias("n"))
                        .where(F.col("n") > 1).drop("n"))
    together = components(posted.join(lists, ["coordinate", "value"]).select(F.col("doc_id").alias("a"), "b"))
    candidates = materialize(together.join(alone.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id"))
                             .select("doc_id", "n_shingles", "component"))
    texts = candidates.join(docs.select("doc_id", "text").dropDuplicates(["doc_id"]), "doc_id")
    linked = components(confirmed_links(texts, threshold))
    groups = materialize(first.join(linked, F.col("doc_id") == F.col("node"), "left")
                         .select("digest", F.coalesce("component", "doc_id").alias("component")))
    return (seen.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, and the one to keep of each."""
    configure(spark)
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
