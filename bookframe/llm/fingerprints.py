"""Document fingerprints by consistent weighted sampling.

A text's terms are its words, each with the word before it, weighted by how
often they occur.  Every occurrence is dealt to one of the fingerprint's slots by
term and count, so a weight is spread the same way in every text.  In each slot a
sample is drawn from the terms there: with r and c from Gamma(2, 1), b uniform and
w the weight, all but w fixed by term and slot, let t = floor(ln w / r + b); the
term with the least ln c - r (t - b + 1) is taken, with t.  Two texts take the
same sample with a probability equal to their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_rules import bind
from .text import words

SLOTS = 64
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 (neither included) from 30 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 30) - 1)) + 0.5) / float(1 << 30)


def weighted_terms(text: Column) -> Column:
    """The distinct terms of a text, hashed, each with its number of occurrences."""

    def counted(ordered: Column) -> Column:
        heads = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                         lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return bind(heads, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(ordered, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(ordered)) - i).alias("weight"))))

    def terms(w: Column) -> Column:
        pairs = F.transform(w, lambda x, i: F.xxhash64(F.get(w, i - 1), x))
        return F.when(F.size(w) > 0, bind(F.sort_array(pairs), counted))

    return bind(words(text), terms)


def fingerprints(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``samples``: one long (slot and sample id) per slot in use.

    ``texts`` has ``text`` and ``keys``, which tell its rows apart; rows with equal
    keys are taken as one text.  A text without words, or null, has an empty
    fingerprint; equal texts have equal ones.  When ``texts`` is already partitioned
    by one of the keys, no row moves; otherwise only slots' samples are shuffled."""
    named = {k: f"key {i}" for i, k in enumerate(keys)}  # keys may have any name
    term = F.explode_outer("terms")
    copies = F.explode_outer(F.sequence(F.lit(0), F.least(F.col("t.weight"), F.lit(SLOTS)) - 1))
    own = list(named.values())
    rows = (texts.select(*[F.col(k).alias(n) for k, n in named.items()], weighted_terms(F.col("text")).alias("terms")).select(*own, term.alias("t"))
            .select(*own, F.col("t.term").alias("term"), F.col("t.weight").alias("weight"), copies.alias("copy"))
            .select(*own, "term", F.pmod(F.col("term") % SLOTS + F.col("copy"), F.lit(SLOTS)).alias("slot"),
                    (F.floor((F.col("weight") - 1 - F.col("copy")) / SLOTS) + 1).alias("weight"),
                    *[F.xxhash64("term", "copy", F.lit(i)).alias(f"draw{i}") for i in range(3)]))
    r = -F.log(_uniform(F.col("draw0"), 0) * _uniform(F.col("draw0"), 32))
    ln_c = F.log(-F.log(_uniform(F.col("draw1"), 0) * _uniform(F.col("draw1"), 32)))
    drawn = rows.select(*own, "term", "slot", "weight", r.alias("r"), ln_c.alias("ln_c"), _uniform(F.col("draw2"), 0).alias("b"))
    t = F.floor(F.log("weight") / F.col("r") + F.col("b"))
    least = F.col("ln_c") - F.col("r") * (F.col("t") - F.col("b") + 1)
    # The value to minimise in the upper bits, the sample's id in the lower.
    packed = F.shiftleft(((least + 192.0) * float(1 << 28)).cast("long"), ID_BITS).bitwiseOR(
        F.xxhash64("term", "t").bitwiseAND(F.lit(ID_MASK)))
    by_slot = (drawn.withColumn("t", t).select(*own, "slot", packed.alias("packed"))
               .groupBy(*own, "slot").agg(F.min("packed").alias("packed")))
    sample = F.shiftleft("slot", ID_BITS).bitwiseOR(F.col("packed").bitwiseAND(F.lit(ID_MASK)))
    done = by_slot.groupBy(*own).agg(F.sort_array(F.collect_list(sample)).alias("samples"))
    return done.withColumnsRenamed({n: k for k, n in named.items()})


def as_text(samples: Column) -> Column:
    """A fingerprint as one string of eight hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of the slots in use by either fingerprint that hold the same sample:
    an estimate of the generalised Jaccard similarity, 1 for two empty ones."""
    slots = F.size(F.array_union(*[F.transform(s, lambda x: F.shiftright(x, ID_BITS)) for s in (one, other)]))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / slots)
