"""Language identification by compression.

Text compresses best next to text of its own language.  Every language gets a
raw-content zstandard dictionary of sample texts; a document is encoded with
each of them and takes the language of the smallest result.  The margin to the
runner-up is the score, and a document whose margin is too narrow is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.sampling import fold, labelled_sample

#: Sample texts taken per language, and bytes kept of them in its dictionary.
SAMPLE_PER_LANGUAGE = 400
DICTIONARY_BYTES = 96 * 1024
#: Texts are encoded in pieces, so that long ones keep leaning on the
#: dictionary instead of on their own beginning.
PIECE_BYTES = 4096
LEVEL = 3
#: Least saving against the runner-up.  On rows kept out of the dictionaries this
#: rejects a third to a half of the wrong guesses and one in a hundred right ones.
MIN_MARGIN = 0.01
UNKNOWN = "und"


def fit_dictionaries(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, size: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """Dictionary content per language from rows with ``doc_id``, ``text`` and ``lang``.

    Rows without text or language are left out.  Each sample text gives an
    equal share, cut from anywhere in it, so that no text fills the dictionary
    and not all of it are titles.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "doc_id", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    known = lambda value: F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, value(n))))[F.col("lang")]
    share = known(lambda n: max(256, size // min(n, per_language)))
    chance = F.xxhash64("doc_id", "text")
    start = F.pmod(chance, F.greatest(F.char_length("text") - share, F.lit(0)) + 1).cast("int") + 1
    # A few times as many rows as needed move, however many tasks there are.
    drawn = rows.where(F.pmod(F.xxhash64(chance), F.lit(1 << 32)) < known(lambda n: (4 * per_language << 32) // n + 1))
    sample = labelled_sample(drawn.select("lang", "doc_id", F.substring("text", start, share).alias("text")), "lang", per_language)
    return {lang: b"\n".join(t.encode() for t in texts)[:size] for lang, texts in sample.groupby("lang")["text"]}


def compressed_sizes(text: str, compressors: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    """Bytes that a text takes next to each language's dictionary."""
    data = memoryview(text.encode())
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in compressors.items()}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``lang_rejected`` to every row of ``docs``.

    ``score`` is the saving against the runner-up, from 0 to 1.  Ties go to the
    alphabetically first language.  Texts that are null, empty or without a
    letter get ``und``, score 0, and are rejected; so is everything when there
    are no dictionaries.  With a single language the score is 1.  Columns of
    ``docs`` with one of the new names are replaced.
    """
    contents = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, content in sorted(contents.value.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False
            )

        def one(text: str | None) -> tuple[str, float]:
            if not text or not compressors or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            sizes = compressed_sizes(text, compressors)
            best = min(sizes, key=sizes.get)
            others = [n for lang, n in sizes.items() if lang != best]
            return best, 1 - sizes[best] / min(others) if others else 1.0

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_rejected")]
    found = docs.select(*kept, predict(F.col("text")).alias("_found"))
    return found.select(
        *kept,
        "_found.lang_pred",
        "_found.score",
        ((F.col("_found.lang_pred") == UNKNOWN) | (F.col("_found.score") < min_margin)).alias("lang_rejected"),
    )


def document_languages(spark: SparkSession, data_dir: str, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predicted language of every document, learned outside one fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(True)))
    dictionaries = fit_dictionaries(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_rejected"
    )
