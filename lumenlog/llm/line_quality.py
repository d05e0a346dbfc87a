"""Quality rules over documents and over lines that recur across documents.

Base rules look at one document: how long it is, how many symbols it holds and
how much of it repeats itself.  The cross-document rule finds boilerplate:
lines are normalised and hashed, the documents of one host that hold a line
are counted, lines held by too large a share of them are taken out, and a
document that loses most of its text this way is rejected.  The limit grows with
the host, so a larger corpus of the same kind gives the same verdicts.

Everything is a column expression or a DataFrame operation, so the whole rule
runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.columns import free_name, let, row_key, words_of

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: A line is boilerplate when more than this share of a host's documents hold it,
MAX_SHARE_OF_HOST = 0.01
#: and more documents than this, so that small hosts keep their texts.
MIN_DOCS_PER_HOST = 10
#: A document is depleted when boilerplate makes up more than this share of
#: the characters in its distinct lines.
MAX_BOILERPLATE_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_word_count(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window``-word sequence found twice or more.

    Each window becomes one 64-bit number: as many low bits as its position
    needs, the hash of its words above them.  Once sorted, windows that repeat
    are neighbours.  Their start positions, sorted again, each add
    ``min(window, gap to the next start)`` covered words.
    """

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        return let(bits, lambda b: let(let(windows(hashes, b), lambda w: repeats(w, b)), covered))

    def windows(hashes: Column, bits: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.sort_array(
            F.transform(
                starts,
                lambda i: F.call_function("shiftleft", F.xxhash64(*[hashes[i + k] for k in range(window)]), bits)
                + i,
            )
        )

    def repeats(ordered: Column, bits: Column) -> Column:
        # Neighbours with equal hashes differ in their position bits only.
        near = F.zip_with(
            ordered,
            F.slice(ordered, F.lit(2), F.size(ordered)),
            lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0,
        )

        def starts(same: Column) -> Column:
            return F.transform(
                ordered,
                lambda x, k: F.when(
                    F.get(same, k) | F.get(same, k - 1),
                    x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1),
                ),
            )

        return F.sort_array(F.array_compact(let(near, starts)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.zip_with(
                starts,
                F.slice(starts, F.lit(2), F.size(starts)),
                lambda p, following: F.least(F.lit(window), following - p),
            ),
            F.lit(0).cast("long"),
            lambda total, n: total + F.coalesce(n, F.lit(window)),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= window, let(hashes, count)).otherwise(F.lit(0).cast("long"))


def lines_with_words(text: Column) -> Column:
    """Lines of a text that hold at least one word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""
    )


def base_measures(docs: DataFrame) -> DataFrame:
    """Per document: counts of words, symbols, repeated lines and repeated words."""
    split = docs.select(
        "doc_id",
        row_key(docs, "doc_id", "text").alias("row_key"),
        "text",
        words_of(docs["text"]).alias("words"),
        lines_with_words(docs["text"]).alias("lines"),
    )
    measured = split.select(
        "doc_id",
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_word_count(F.col("words")).alias("n_repeat_words"),
    )
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def normal_line(line: Column) -> Column:
    """Lines are compared in lower case without white space at their ends."""
    return F.btrim(F.lower(line), F.lit(BLANKS))


def boilerplate_lines(docs: DataFrame, max_share: float, min_docs: int) -> DataFrame:
    """Boilerplate lines of every document: ``row_key, line_hash, line_check, chars, total``.

    A line counts once per document; ``total`` is the characters of the
    document's distinct lines.  Rows are told apart by id and text.
    """
    normal = F.array_remove(F.array_distinct(F.transform(F.split("text", "\n"), normal_line)), "")
    per_doc = docs.select(row_key(docs, "doc_id", "text").alias("row_key"), "source", normal.alias("lines"))
    lines = per_doc.select(
        "row_key", "source", F.length(F.array_join("lines", "")).alias("total"), F.explode("lines").alias("line")
    ).select(
        "row_key",
        F.xxhash64("source").alias("host"),
        F.xxhash64("source", "line").alias("line_hash"),
        F.hash("line", "source").alias("line_check"),
        F.length("line").alias("chars"),
        "total",
    )
    hosts = docs.groupBy(F.xxhash64("source").alias("host")).agg(F.count("*").alias("documents"))
    often = lines.groupBy("line_hash", "line_check").agg(F.first("host").alias("host"), F.count("*").alias("n"))
    frequent = often.where(F.col("n") > min_docs).join(hosts, "host").where(F.col("n") > max_share * F.col("documents"))
    held = lines.join(frequent.select("line_hash", "line_check"), ["line_hash", "line_check"], "left_semi")
    # Rows that are exact repeats share a key; each line still counts once.
    return held.groupBy("row_key", "line_hash", "line_check").agg(F.max("chars").alias("chars"), F.max("total").alias("total"))


def without_boilerplate(docs: DataFrame, max_share: float = MAX_SHARE_OF_HOST, min_docs: int = MIN_DOCS_PER_HOST) -> DataFrame:
    """``docs`` with all its columns and boilerplate lines cut from ``text``; null texts stay null."""
    key, cut = free_name(docs, "row_key"), free_name(docs, "cut")
    found = boilerplate_lines(docs, max_share, min_docs).groupBy(F.col("row_key").alias(key)).agg(F.collect_list("line_hash").alias(cut))
    marked = docs.withColumn(key, row_key(docs, "doc_id", "text")).join(found, key, "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(cut, F.xxhash64("source", normal_line(line))))
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return marked.withColumn("text", text).select(*docs.columns)


def judge_documents(
    docs: DataFrame,
    max_share_of_host: float = MAX_SHARE_OF_HOST,
    min_docs_per_host: int = MIN_DOCS_PER_HOST,
    max_boilerplate_share: float = MAX_BOILERPLATE_SHARE,
) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id``, ``text``, ``source``).

    Null texts count as empty and fail the base rules.  A null source is a
    host of its own.  Repeated rows each count as a document and get equal
    verdicts.  Other columns are ignored; an empty table gives an empty result.
    """
    base = base_measures(docs)
    lines = boilerplate_lines(docs, max_share_of_host, min_docs_per_host)
    share = lines.groupBy("row_key").agg((F.sum("chars") / F.max("total")).alias("boilerplate_share"))
    judged = base.join(share, "row_key", "left").withColumn(
        "boilerplate_share", F.coalesce("boilerplate_share", F.lit(0.0))
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("boilerplate_share") <= max_boilerplate_share)).alias("kept"),
        "boilerplate_share",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
