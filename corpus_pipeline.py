"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables.  Every stage but the last returns documents again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlog.llm.jaccard_join import one_per_group
from lumenlog.llm.language_id import fit_dictionaries, identify_language
from lumenlog.llm.packing import pack_documents
from lumenlog.llm.repeated_phrases import without_repeated_passages
from lumenlog.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity
from lumenlog.llm.vocabulary import read_ranks, vocabulary_path
from lumenlog.session import scratch_path


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of ``docs`` whose text ``judge`` lets pass; its own columns can't clash with theirs."""
    judged = judge(docs.select(F.struct(*docs.columns).alias("columns"), "text"))
    return judged.where(condition).select("columns.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, lets pass.

    A null text is judged as an empty one; repeated rows pass or go together.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(labelled_documents(docs, labels))
    return passing(docs, lambda texts: score_toxicity(texts, model), "predicted = 0")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear.  Texts that are null or without a letter have none."""
    dictionaries = fit_dictionaries(docs)
    return passing(docs, lambda texts: identify_language(texts, dictionaries), "NOT lang_rejected")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles.

    The smallest ``doc_id`` stays; texts without words are in no group.
    """
    return one_per_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that one with a smaller ``doc_id`` has; null texts stay null."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048; a null text has one token, its end."""
    return pack_documents(docs, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
