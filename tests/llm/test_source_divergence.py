"""Source audit against SQL, and its count trees against plain sums."""

import duckdb
import numpy as np
import pytest

from lumenlog.llm import source_divergence
from lumenlog.llm.source_divergence import SOURCE_DIVERGENCE_SQL, CountTrees, audit_sources, document_sources, shares


def want(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder, terms, sources", [("odd", 512, 32), ("sf0.01", 40, 3)])
def test_same_as_sql(spark, data_root, monkeypatch, folder, terms, sources):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", terms)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", sources)
    rows = document_sources(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, rows)) == want(f"{data_root}/{folder}/documents.parquet")


def test_trees_price_each_pair_of_nodes():
    random = np.random.default_rng(2)
    counts = random.integers(0, 3, (6, 64)) * (random.random((6, 64)) < 0.3)
    counts[:, 50:] = -source_divergence.SMOOTHING
    totals = counts[:, :50].sum(1) + 250
    a, b = np.triu_indices(6, 1)
    p = np.array([shares(row[:50], np.full(50, n)) for row, n in zip(counts, totals)])
    trees = CountTrees(counts)
    assert trees.distances(a, b, totals).tolist() == np.abs(p[a] - p[b]).sum(1).tolist()
    # Equal subtrees are one node.
    assert len(trees.leaves) == 4 and len(trees.children[0][0]) <= 11


def test_large_counts_stay_exact():
    count, total = 7 * 10**14 + 1, 9 * 10**14 + 7
    assert shares(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * (count + 5) // total]


def test_odd_rows(spark):
    rows = [(None, None, "Ab ab é"), (None, "s", None), ("en", "", "... 12"), ("en", "b", "")] + [("en", "c", "Word")] * 2
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    found = {tuple(r) for r in audit_sources(docs, min_documents=2).collect()}
    pairs = {("", "", "pair", "s", 0, 1), ("", "s", "pair", "", 0, 1)}
    assert pairs <= found and ("en", "c", "term", "word", 0, 1) not in found
    assert {r[:4] for r in found} == {x[:4] for x in pairs} | {("en", a, "pair", b) for a in ("", "b", "c") for b in ("", "b", "c") if a != b}
    assert audit_sources(docs.limit(0)).collect() == []
