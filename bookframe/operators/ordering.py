"""Per-key running computations that stay parallel when one key is huge.

A window over ``partitionBy(key)`` puts every row of a key in one task, and
capture data is skewed: one pair or symbol can hold a third of all rows.  The
helpers here run in two passes instead.  Rows are cut into buckets of a
monotone order column; the running computation runs per ``(key, bucket)``,
which bounds each task, and a small per-bucket summary table supplies the
carry-in from all earlier buckets of the key.  The summary has one row per
key and bucket, so its size is the data size divided by the bucket size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Rows a bucket should hold: large enough that the per-bucket summary stays
# small, small enough that one task sorts it comfortably.
DEFAULT_ROWS_PER_BUCKET = 4_000_000


def bucket_span(df: DataFrame, col: str | Column, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Width of value range holding about ``rows_per_bucket`` rows of a
    numeric column, from one aggregate over that column alone."""
    c = F.col(col) if isinstance(col, str) else col
    row = df.select(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 1
    width = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, int(width * rows_per_bucket // max(row["n"], 1)) + 1)


def quantile_edges(df: DataFrame, col: str, buckets: int) -> list:
    """Up to ``buckets - 1`` values of ``col`` that cut its rows into about equal
    parts, ascending.  Every edge is a value that occurs, and a stray value far
    from the others does not move them."""
    if buckets < 2:
        return []
    cuts = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(col, cuts, 20 * buckets)).first()[0]
    return sorted(set(found or []))


def edge_bucket(value: Column, edges: Sequence) -> Column:
    """Number of ``edges`` below ``value``: its bucket, from 0.

    Edges are searched in two steps, first among every n-th and then in the run
    between two of those, which takes about twice the square root of their number."""
    step = max(1, int(len(edges) ** 0.5))
    runs = [edges[i:i + step] for i in range(0, len(edges), step)]
    if not runs:
        return F.lit(0)
    run = F.size(F.filter(F.array(*[F.lit(r[-1]) for r in runs]), lambda e: e < value))
    within = F.get(F.array(*[F.array(*map(F.lit, r)) for r in runs]), run)
    return run * step + F.coalesce(F.size(F.filter(within, lambda e: e < value)), F.lit(0))


def with_bucket(df: DataFrame, order_value: Column, span: int) -> DataFrame:
    """Add the bucket column: ``floor(order_value / span)``."""
    return df.withColumn(BUCKET, F.floor(order_value / F.lit(span)).cast("long"))


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _windows(keys: Sequence[str], order: Sequence[Column]):
    part = [*_keys(keys), F.col(BUCKET)]
    local = Window.partitionBy(*part).orderBy(*order)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return local, whole


def _with_carry(windowed: DataFrame, keys: Sequence[str], summary: dict[str, Column]) -> DataFrame:
    """One summary row per bucket: the first row of each bucket in the
    already windowed frame, so the summary branch and the row branch share
    one shuffle (Spark reuses the identical exchange) instead of recomputing
    the input."""
    first = windowed.where(F.col("_rn") == 1).select(*keys, BUCKET, *[c.alias(n) for n, c in summary.items()])
    return first


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 sums: dict[str, Column], inclusive: bool = True, key_totals: bool = False) -> DataFrame:
    """Add running totals of ``sums`` per key in ``order``.

    ``df`` must carry the bucket column, and the bucket must not decrease along
    ``order``.  ``inclusive`` counts the current row.  With ``key_totals``
    each row also gets ``<name>_key_total``, the key's grand total, taken from
    the same per-bucket summary.  In this module ``order`` lists plain
    ascending columns.
    """
    local_w, whole_w = _windows(keys, order)
    frame = local_w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = df.withColumn("_rn", F.row_number().over(local_w))
    for name, value in sums.items():
        out = (out.withColumn(f"_local_{name}", F.coalesce(F.sum(value).over(frame), F.lit(0)))
                  .withColumn(f"_tot_{name}", F.sum(value).over(whole_w)))
    first = _with_carry(out, keys, {f"_tot_{n}": F.col(f"_tot_{n}") for n in sums})
    carry_w = Window.partitionBy(*_keys(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    key_w = Window.partitionBy(*_keys(keys))
    extra = [F.sum(f"_tot_{n}").over(key_w).alias(f"{n}_key_total") for n in sums] if key_totals else []
    carry = first.select(*keys, BUCKET, *[
        F.coalesce(F.sum(f"_tot_{n}").over(carry_w), F.lit(0)).alias(f"_carry_{n}") for n in sums
    ], *extra)
    out = out.drop(*[f"_tot_{n}" for n in sums]).join(carry, [*keys, BUCKET], "left")
    for name in sums:
        out = out.withColumn(name, F.col(f"_carry_{name}") + F.col(f"_local_{name}"))
    return out.drop("_rn", *[f"_local_{n}" for n in sums], *[f"_carry_{n}" for n in sums])


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                start: int = 0) -> DataFrame:
    """Number rows per key in ``order`` from ``start`` (ties in ``order`` get
    distinct numbers in arbitrary order)."""
    local_w, whole_w = _windows(keys, order)
    out = df.withColumn("_rn", F.row_number().over(local_w)).withColumn("_cnt", F.count(F.lit(1)).over(whole_w))
    first = _with_carry(out, keys, {"_cnt": F.col("_cnt")})
    carry_w = Window.partitionBy(*_keys(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = first.select(*keys, BUCKET, F.coalesce(F.sum("_cnt").over(carry_w), F.lit(0)).alias("_carry_rn"))
    out = out.drop("_cnt").join(carry, [*keys, BUCKET], "left")
    return (out.withColumn(name, (F.col("_carry_rn") + F.col("_rn") - 1 + start).cast("long"))
               .drop("_rn", "_carry_rn"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                   name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the key in ``order``
    (null on the key's first row).  Rows tied in ``order`` must agree on ``value``."""
    local_w, whole_w = _windows(keys, order)
    v = F.struct(value.alias("v"))
    out = (df.withColumn("_rn", F.row_number().over(local_w))
             .withColumn("_prev_local", F.lag(v).over(local_w))
             .withColumn("_last", F.last(v).over(whole_w)))
    first = _with_carry(out, keys, {"_last": F.col("_last")})
    carry = first.select(*keys, BUCKET, F.lag("_last").over(Window.partitionBy(*_keys(keys)).orderBy(BUCKET))
                         .alias("_carry"))
    out = out.drop("_last").join(carry, [*keys, BUCKET], "left")
    return (out.withColumn(name, F.coalesce(F.col("_prev_local"), F.col("_carry"))["v"])
               .drop("_rn", "_prev_local", "_carry"))


def last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the key at or before each
    row in ``order`` (a backward as-of lookup)."""
    local_w, whole_w = _windows(keys, order)
    out = (df.withColumn("_rn", F.row_number().over(local_w))
             .withColumn("_asof_local", F.last(value, ignorenulls=True)
                         .over(local_w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_last", F.last(value, ignorenulls=True).over(whole_w)))
    first = _with_carry(out, keys, {"_last": F.col("_last")})
    carry_w = Window.partitionBy(*_keys(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = first.select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(carry_w).alias("_carry"))
    out = out.drop("_last").join(carry, [*keys, BUCKET], "left")
    return (out.withColumn(name, F.coalesce(F.col("_asof_local"), F.col("_carry")))
               .drop("_rn", "_asof_local", "_carry"))


def distinct_in_buckets(df: DataFrame, keys: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys + bucket + ids``, for inputs whose repeated
    rows are exact copies.  The rows are shuffled by ``keys`` and bucket, the
    partitioning the running computations that follow need anyway, so the
    deduplication costs no extra shuffle."""
    part = df.repartition(*_keys(keys), F.col(BUCKET))
    w = Window.partitionBy(*_keys(keys), F.col(BUCKET), *[F.col(i) for i in ids]).orderBy(*[F.col(i) for i in ids])
    return part.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")
