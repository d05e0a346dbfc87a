"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  A factorization machine also
gives every term a short vector, and each pair of terms in a document adds the
product of their vectors.  So it can learn that an insult next to the mention
of a group means more than either of them alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.llm.sampling import fold, labelled_sample

TERMS = re.compile(r"\w+")
#: Hashed terms: whole words, and word beginnings for compounds and inflections.
BUCKETS = 1 << 18
STEMS = (4, 5)
FACTORS = 8
#: Labelled documents used for fitting, at most this many per label.
SAMPLE_PER_LABEL = 4000
#: Terms take part if the documents that hold them have another rate of label 1
#: than the sample, by this many standard errors.
MIN_SIGNIFICANCE = 4.0
THRESHOLD = 0.3


class TermHasher:
    """Distinct hashed terms of a text; remembers the words it has seen."""

    def __init__(self, limit: int = 500_000):
        self.seen: dict[str, tuple[int, ...]] = {}
        self.limit = limit

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.seen) > self.limit:
            self.seen.clear()
        seen, terms = self.seen, set()
        for word in set(TERMS.findall((text or "").lower())):
            hashed = seen.get(word)
            if hashed is None:
                hashed = seen[word] = tuple(
                    zlib.crc32(t.encode()) % BUCKETS for t in (word, *("^" + word[:n] for n in STEMS)))
            terms.update(hashed)
        return np.fromiter(terms, np.int64, len(terms))


@dataclass
class FactorizationMachine:
    """Bias, weight per term and factors per term."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, documents: list[np.ndarray]) -> np.ndarray:
        """Raw scores: bias + weights + products of all pairs of terms."""
        out = np.full(len(documents), self.bias)
        for i, terms in enumerate(documents):
            v = self.factors[terms]
            out[i] += self.weights[terms].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v * v).sum())
        return out

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(documents), -30, 30)))


def telling_terms(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Marks the terms whose documents differ from the rest in their rate of label 1."""
    terms = np.concatenate(documents)
    held = np.bincount(terms, minlength=BUCKETS)
    toxic = np.bincount(terms, np.repeat(labels, [len(d) for d in documents]), minlength=BUCKETS)
    share = labels.mean()
    error = np.sqrt(np.maximum(held, 1) * share * (1 - share))
    return np.abs(toxic - held * share) >= MIN_SIGNIFICANCE * error


def fit_machine(
    documents: list[np.ndarray], labels: np.ndarray, epochs: int = 20, rate: float = 0.3, decay: float = 1e-4, seed: int = 7
) -> FactorizationMachine:
    """Logistic loss, one adaptive gradient step per document.

    Only terms that tell something about the label take part.  Without
    examples of both labels the result is the constant rate of label 1.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    weights, factors = np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS))
    model = FactorizationMachine(float(np.log(share / (1 - share))), weights, factors)
    if len(set(labels.tolist())) < 2:
        return model
    random = np.random.default_rng(seed)
    telling = telling_terms(documents, labels)
    factors[telling] = random.normal(0, 0.01, (int(telling.sum()), FACTORS))
    documents = [d[telling[d]] for d in documents]
    seen_w, seen_v, seen_b = np.full(BUCKETS, 1.0), np.full((BUCKETS, FACTORS), 1.0), 1.0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            terms = documents[i]
            v = factors[terms]
            total = v.sum(0)
            margin = model.bias + weights[terms].sum() + 0.5 * ((total**2).sum() - (v * v).sum())
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            if abs(error) < 1e-3:
                continue
            step_w = error + decay * weights[terms]
            step_v = np.clip(error * (total - v), -1, 1) + decay * v
            seen_w[terms] += step_w**2
            seen_v[terms] += step_v**2
            seen_b += error**2
            weights[terms] -= rate * step_w / np.sqrt(seen_w[terms])
            factors[terms] -= rate * 0.2 * step_v / np.sqrt(seen_v[terms])
            model.bias -= rate * error / np.sqrt(seen_b)
    return model


def fit_toxicity(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> FactorizationMachine:
    """Fits on at most ``per_label`` rows of each label (``doc_id``, ``text``, ``toxic``)."""
    sample = labelled_sample(labelled.where(F.col("toxic").isin(0, 1)), "toxic", per_label)
    hasher = TermHasher()
    return fit_machine([hasher(t) for t in sample["text"]], sample["toxic"].to_numpy(np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    A null text scores as an empty one: by the model's bias alone.  Columns of
    ``docs`` with one of the new names are replaced.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = TermHasher()
        for texts in batches:
            yield pd.Series(fitted.value.scores([hasher(t) for t in texts]))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def labelled_documents(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of up to ``per_label`` documents of each label.

    The sample is drawn from the labels, so it is small enough to broadcast
    and the texts stay where they are.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = marks.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).drop("_rank")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Toxicity of every document, learned from labels outside one fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = labels.where(fold(F.col("doc_id"), folds) != held_out)
    model = fit_toxicity(labelled_documents(docs, known))
    held = docs.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(True)))
    return score_toxicity(held, model).select("doc_id", "held_out", "score", "predicted")
