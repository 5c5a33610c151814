"""Cut a corpus into shards of nearly equal bytes without splitting groups.

Rows with the same key (for a corpus: equal texts) form an atomic group.
Groups are ordered by hash and gathered into a fixed number of hash ranges, so
what the driver sees is bounded.  The smallest shard capacity for which a
greedy walk over the ranges needs no more than the wanted shards is found by
binary search, and the ranges are cut under that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import configure, materialize

# Hash ranges: 65,536, each about 1/65,536 of the groups.
RANGE_BITS = 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity at which contiguous runs of ``sizes``, each filled
    greedily, number at most ``shards``."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity, at) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Start of every shard but the first, as indexes into ``sizes``.

    Greedy runs at the smallest capacity would leave the last shard short, so
    each cut is moved to the boundary nearest to an even share of what remains,
    as far as the capacity and the shards still to fill allow."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]  # where the last k shards may start at the earliest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        first = max(at, earliest[left])
        last = bisect_right(ends, ends[at] + capacity, at) - 1
        even = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        above = bisect_left(ends, even, at)
        nearest = above - 1 if above > at and even - ends[above - 1] <= ends[min(above, len(sizes))] - even else above
        at = min(max(nearest, first), last)
        cuts.append(at)
    return cuts


def shard_of(range_sizes: dict[int, int], shards: int, hash_range: Column) -> Column:
    """The shard of a hash range.

    A range larger than an even share of what is left (a group with very many
    copies) gets a shard of its own, the last ones; the others are cut in order."""
    left, alone = dict(range_sizes), []
    for key in sorted(range_sizes, key=range_sizes.get, reverse=True)[:shards - 1]:
        if left[key] * (shards - len(alone)) <= sum(left.values()):
            break
        alone.append(key)
        del left[key]
    keys = sorted(left)
    starts = [keys[i] if i < len(keys) else 1 << RANGE_BITS
              for i in cut_points([left[k] for k in keys], shards - len(alone))]
    shard = sum([(hash_range >= s).cast("int") for s in starts], F.lit(0))
    for i, key in enumerate(alone):
        shard = F.when(hash_range == key, F.lit(shards - 1 - i)).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 8 for the record), ``text_crc32``,
    ``shard`` and ``slot`` (position in the shard, from 0 without gaps).

    Equal texts share a shard; a null text counts as empty.  Repeated rows take
    a slot each.  Slots are numbered in hash cells of the shard, about as many as
    a cell has rows, so no task numbers a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).alias("hash_range")))
    ranges = rows.groupBy("hash_range").agg(F.sum("size").alias("bytes")).collect()
    placed = rows.withColumn("shard", shard_of({r[0]: r[1] for r in ranges}, shards, F.col("hash_range")))
    cells = {r[0]: max(1, int(r[1] ** 0.5)) for r in placed.groupBy("shard").count().collect()}
    n_cells = F.element_at(F.array(*[F.lit(cells.get(s, 1)) for s in range(shards)]), F.col("shard") + 1)
    placed = placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32"), n_cells))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "cell").count()
               .select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("inside", inside).join(offsets, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot")))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    configure(spark)
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
