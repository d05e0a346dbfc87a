"""A stored index of the note files, and answers to what visitors searched for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.functions.urls import percent_decoded
from lumenlog.operators.access import distinct_lines, parse_access
from lumenlog.operators.ranking import count_by, top_n_per_group
from lumenlog.operators.words import terms_of
from lumenlog.session import durable, scratch_path
from lumenlog.sources.tables import Sources, read_table

SEARCH = "/search?q="


def store_index(lines: DataFrame, path: str) -> None:
    """Writes where each term of the text files occurs: ``term, file_id, line, place``.

    Rows are sorted by term, so a reader of few terms skips most of the index.
    """
    numbered = lines.select("file_id", F.xxhash64("file_id", "line_no", "line").alias("line"), F.posexplode(terms_of("line")).alias("place", "term"))
    numbered.repartitionByRange("term", "line").sortWithinPartitions("term").write.mode("overwrite").parquet(path)


def searched_phrases(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """``phrase, terms, searches`` for all searches in the access log, one per distinct line."""
    paths = distinct_lines(parse_access(read_table(spark, data_dir, "access_lines")), "path").where(F.startswith("path", F.lit(SEARCH)))
    text = F.regexp_extract(F.substring("path", len(SEARCH) + 1, 1 << 30), "^[^&#]*", 0)
    terms = terms_of(percent_decoded(F.replace(text, F.lit("+"), F.lit(" "))))
    asked = paths.select(terms.alias("terms")).where(F.size("terms") > 0)
    return count_by(asked, "terms", name="searches").withColumn("phrase", F.array_join("terms", " "))


def find_phrases(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``phrase, file_id, hits`` for the files that hold the terms of a phrase in a row.

    The rarest term of a phrase gives the places to look at.  Each other term
    is then looked up at its one place next to it.
    """
    terms = durable(phrases.select("phrase", F.posexplode("terms").alias("i", "term")))
    known = terms.select("term").distinct()
    postings = durable(index.join(known, "term", "left_semi"))
    often = count_by(postings, "term", name="n")
    ranked = terms.join(often, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = ranked.groupBy("phrase").agg(F.min(F.struct("n", "i", "term")).alias("r"), F.count("*").alias("size"))
    places = rarest.select("phrase", "size", F.col("r.i").alias("i"), F.col("r.term").alias("term")).join(postings, "term")
    starts = places.select("phrase", "size", "file_id", "line", (F.col("place") - F.col("i")).alias("start"), F.col("i").alias("done"))
    rest = starts.join(terms, "phrase").where("i <> done").select("phrase", "file_id", "line", "start", "term", (F.col("start") + F.col("i")).alias("place"))
    met = rest.join(postings.select("term", "line", "place"), ["term", "line", "place"]).groupBy("phrase", "line", "start").agg((F.count("*") + 1).alias("size"))
    whole = starts.join(met, ["phrase", "line", "start", "size"], "left_semi").unionByName(starts.where("size = 1"))
    return count_by(whole, "phrase", "file_id", name="hits")


def note_phrase_search(spark: SparkSession, data_dir: Sources, path: str | None = None, best: int = 10) -> DataFrame:
    """How often each searched phrase was asked for and found, and the files with most hits."""
    path = path or scratch_path(spark, "note-index")
    store_index(read_table(spark, data_dir, "note_lines"), path)
    phrases = durable(searched_phrases(spark, data_dir))
    hits = durable(find_phrases(phrases, spark.read.parquet(path)))
    totals = hits.groupBy("phrase").agg(F.count("*").alias("files"), F.sum("hits").alias("hits"))
    top = top_n_per_group(hits, ["phrase"], [F.desc("hits"), F.asc("file_id")], best)
    files = top.groupBy("phrase").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "file_id"))), lambda f: f["file_id"]).alias("best_files"))
    none = F.array().cast("array<long>")
    return phrases.join(totals, "phrase", "left").join(files, "phrase", "left").select(
        "phrase",
        "searches",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("best_files", none).alias("best_files"),
    )
