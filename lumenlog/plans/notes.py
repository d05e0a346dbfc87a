"""Word-frequency jobs over free-text note lines.

Every job reads ``note_lines`` (file_id, line_no, line) from the data folder
it is given.  Every row counts, repeated lines too; words are split on the
space character only (see ``lumenlog.operators.words``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.operators.ranking import top_n_per_group, with_positions
from lumenlog.operators.words import explode_words as explode_words_op
from lumenlog.operators.words import heavy_hitters, word_counts, words_only
from lumenlog.session import scratch_path
from lumenlog.sources.files import read_lines, write_lines
from lumenlog.sources.tables import Sources, read_table

WORD_COUNT_VIEW = "v_wc"

# the word count as SQL over the view of words (one column, ``value``)
WORD_COUNT_QUERY = """
SELECT value, COUNT(*) AS counts
FROM v_wc
GROUP BY value
ORDER BY counts DESC, value ASC
"""


def _lines(spark: SparkSession, data_dir: Sources) -> DataFrame:
    return read_table(spark, data_dir, "note_lines")


def by_frequency() -> list:
    """Most frequent first, then word in code-point order."""
    return [F.desc("counts"), F.asc("word")]


def word_count(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Occurrences of every word with its 1-based position, delivered in order."""
    return with_positions(word_counts(_lines(spark, data_dir)), by_frequency())


def word_count_sql(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """The same count as SQL text over a registered view ``v_wc(value)``."""
    words_only(_lines(spark, data_dir)).select(F.col("word").alias("value")).createOrReplaceTempView(WORD_COUNT_VIEW)
    return spark.sql(WORD_COUNT_QUERY)


def word_count_text_output(spark: SparkSession, data_dir: Sources, out_path: str | None = None) -> DataFrame:
    """Write ``(word,count)`` lines in count order to a folder; return the written lines.

    Lines are separated by ``\\n`` only, and read back the same way, so a
    carriage return inside a word survives the round trip.
    """
    path = out_path or scratch_path(spark, "word-count-text")
    counts = word_counts(_lines(spark, data_dir))
    text = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("counts").cast("string"), F.lit(")"))
    ordered = counts.orderBy(*by_frequency()).select(text.alias("value"))
    write_lines(ordered, "value", path)
    return read_lines(spark, path)


def explode_words(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """One row per word occurrence with its file, line and 1-based position in the line."""
    return explode_words_op(_lines(spark, data_dir), "line", "file_id", "line_no")


def word_file_frequency(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Per word: how many files contain it and how often it occurs."""
    words = explode_words_op(_lines(spark, data_dir), "line", "file_id")
    return words.groupBy("word").agg(F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("counts"))


def top_words_per_file(spark: SparkSession, data_dir: Sources, n: int = 5) -> DataFrame:
    """The n most frequent words of each file."""
    words = explode_words_op(_lines(spark, data_dir), "line", "file_id")
    counts = words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("counts"))
    return top_n_per_group(counts, ["file_id"], by_frequency(), n).select("file_id", "word", "counts", "pos")


def approx_heavy_words(spark: SparkSession, data_dir: Sources, share: float = 0.001) -> DataFrame:
    """Words making up at least 0.1% of all words, found with a bounded-memory sketch."""
    return heavy_hitters(words_only(_lines(spark, data_dir)), share)
