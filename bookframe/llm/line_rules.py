"""Quality rules for documents: word and repetition counts, and lines that a
host repeats across its documents.

Lines are compared after lower-casing, with digits as 0 and white space
collapsed.  A line found in more than a share of a host's distinct texts is
boilerplate and is removed.  A document is rejected when that leaves too little
of it, or when it fails the counts of its own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize
from .text import WORD_GAP, words


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also when ``use``
    refers to it inside a higher-order function."""
    return F.transform(F.array(value), use)[0]


def repeated_words(all_words: Column, window: int = 3) -> Column:
    """Number of words in windows of ``window`` words that the text has more
    than once.  Windows are sorted by hash to find equal ones, then by position
    to count what they cover: the time is n log n for any text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: w["h"].eqNullSafe(F.get(windows, i - 1)["h"])
                         | w["h"].eqNullSafe(F.get(windows, i + 1)["h"]))
        return bind(F.sort_array(F.transform(twice, lambda w: w["i"])), covered)

    def count(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("h"), i.alias("i")))
        return F.when(F.size(w) > window, bind(F.sort_array(hashed), repeated)).otherwise(0)

    return bind(all_words, count).cast("long")


def text_counts(docs: DataFrame, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed`` to ``doc_id``, ``source``, ``text``.

    A document fails with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated windows; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    counted = (docs.select("doc_id", "source", text.alias("text"), words(text).alias("w"), lines.alias("lines"))
               .select("doc_id", "source", "text", F.size("w").cast("long").alias("n_words"),
                       F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       repeated_words(F.col("w")).alias("n_repeat_words")))
    return counted.withColumn("base_failed", (F.col("n_words") < min_words)
                              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))


def host(source: Column) -> Column:
    """The source as a key that is never null; a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def boilerplate_lines(docs: DataFrame, max_share: float = 0.05, min_texts: int = 10) -> DataFrame:
    """``host``, ``text_hash``, ``places`` (numbers of the boilerplate lines, from
    0) and ``boilerplate`` (their words) for every text that has such lines.

    Copies of a text within a source count once, so a popular document does not
    turn its own lines into boilerplate.  A line must be in more than
    ``max_share`` of the source's texts and in ``min_texts`` at least."""
    line = F.posexplode(F.split("text", "\n")).alias("place", "line")
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower("line"), "[0-9]", "0"), WORD_GAP, " "))
    lines = (docs.select(host(F.col("source")).alias("host"), F.xxhash64("text").alias("text_hash"), line)
             .select("host", "text_hash", "place", plain.alias("line")).where(F.col("line") != "")
             .select("host", "text_hash", "place", F.xxhash64("line").alias("line_hash"),
                     (F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1).alias("n")))
    # Copies of a text agree on all columns, so this leaves each place in a distinct text once.
    once = materialize(lines.distinct())
    texts = docs.groupBy(host(F.col("source")).alias("host")).agg(F.countDistinct(F.xxhash64("text")).alias("texts"))
    common = (once.select("host", "line_hash", "text_hash").distinct().groupBy("host", "line_hash").count()
              .where(F.col("count") >= min_texts).join(texts, "host")
              .where(F.col("count") > F.col("texts") * max_share).select("host", "line_hash"))
    return (once.join(materialize(common), ["host", "line_hash"], "left_semi").groupBy("host", "text_hash")
            .agg(F.collect_list("place").alias("places"), F.sum("n").alias("boilerplate")))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``; the others stay as they are."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return F.when(places.isNull(), text).otherwise(bind(F.split(text, "\n"), rest))


def judge(docs: DataFrame, max_share: float = 0.05, min_texts: int = 10, min_left: float = 0.3) -> DataFrame:
    """The counts of ``text_counts``, ``text`` without its boilerplate lines, and
    ``kept``: false for documents that fail the counts or have less than
    ``min_left`` of their words left in that text.

    Every row gets a verdict, repeated rows the same; extra columns are ignored,
    and a null text counts as empty."""
    plain = docs.select("doc_id", "source", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    removed = materialize(boilerplate_lines(plain, max_share, min_texts))
    counted = text_counts(plain).withColumns({"host": host(F.col("source")), "text_hash": F.xxhash64("text")})
    # The words left in the text, counted without it: who drops the text does not have it shuffled.
    left = F.col("n_words") - F.coalesce(F.col("boilerplate"), F.lit(0))
    return (counted.join(removed, ["host", "text_hash"], "left")
            .withColumn("rest", without_lines(F.col("text"), F.col("places")))
            .withColumn("kept", ~F.col("base_failed") & (left >= F.col("n_words") * min_left))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", F.coalesce("boilerplate", F.lit(0)).alias("boilerplate_words"), F.col("rest").alias("text")))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and keep-or-reject verdict of every document, without the texts."""
    configure(spark)
    return judge(spark.read.parquet(f"{root}/documents.parquet")).drop("text")
