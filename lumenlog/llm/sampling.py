"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> pd.DataFrame:
    """Up to ``per_label`` rows of each label, by hash order of ``doc_id`` and text.

    Spark drops the surplus of each task before the shuffle, so what moves and
    what reaches the caller is bounded by labels times ``per_label``.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text")
    kept = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label)
    return kept.select(label, "text").orderBy(label, "_rank").toPandas()
