"""Words of text lines, split on the space character only.

An empty line is one empty word; otherwise trailing spaces are dropped, a
line left empty has no words, and leading or doubled spaces give empty words.
Tabs, carriage returns, punctuation, case and Unicode normal form all stay in
the words.  Counting combines on the map side, so a very common word costs
one partial count per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenlog.functions.fields import split_fields


def explode_words(lines: DataFrame, text: str = "line", *keep: str) -> DataFrame:
    """One row per word occurrence: ``*keep, word_pos`` (1-based) and ``word``."""
    words = split_fields(F.col(text), " ")
    exploded = lines.select(*keep, F.posexplode(words).alias("_i", "word"))
    return exploded.select(*keep, (F.col("_i") + F.lit(1)).cast("long").alias("word_pos"), "word")


def words_only(lines: DataFrame, text: str = "line") -> DataFrame:
    """Just the words, one row per occurrence."""
    return lines.select(F.explode(split_fields(F.col(text), " ")).alias("word"))


def word_counts(lines: DataFrame, text: str = "line", name: str = "counts") -> DataFrame:
    """Occurrences per distinct word."""
    return words_only(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias(name))


def heavy_hitters(words: DataFrame, share: float, support: float | None = None) -> DataFrame:
    """Words whose count is at least ``share`` of all words, with their counts.

    Candidates come from Spark's frequent-items sketch (at most ``1/support``
    counters per task, merged on the way to the driver, no false negatives
    above ``support``).  Their exact counts and the total are then computed in
    one more pass that broadcasts only the bounded candidate list, so the
    reported counts are exact and the memory used stays bounded by the sketch.
    """
    support = support or share / 2
    items = words.stat.freqItems(["word"], support).first()[0] or []
    spark = words.sparkSession
    cands = spark.createDataFrame([(w, True) for w in items], "_cand string, _hit boolean")
    marked = words.join(F.broadcast(cands), words["word"] == cands["_cand"], "left")
    grouped = marked.groupBy(F.when(F.col("_hit"), F.col("word")).alias("word")).agg(
        F.count(F.lit(1)).alias("est_counts")
    )
    # at most len(items) + 1 rows reach this window
    total = F.sum("est_counts").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .where(F.col("word").isNotNull() & (F.col("est_counts") >= F.col("_total") * F.lit(share)))
        .select("word", F.col("est_counts").cast("double").alias("est_counts"))
    )


def terms_of(text: Column | str) -> Column:
    """Lower-cased runs of letters, combining marks and decimal digits, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)
