"""Periodic runs against a plain search over all periods."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenlog.llm.periodic_runs import find_runs, periodic_runs, run_digests, runs_of_documents


def plain_runs(x):
    found = {}
    for q in range(1, len(x) // 3 + 1):
        i = 0
        while i + q < len(x):
            start = i
            while i + q < len(x) and x[i] == x[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def nested(depth):
    """Made-up symbols that repeat on several levels."""
    if depth == 0 or random.random() < 0.2:
        return [random.randrange(4)] * random.choice([1, 1, 2, 9])
    part = nested(depth - 1) + (nested(depth - 1) if random.random() < 0.6 else [])
    return part * random.choice([1, 1, 2, 3, 4])


def test_runs_within_runs():
    random.seed(4)
    texts = []
    for size in [0, 5, 60, 200, 400] * 60:
        text = []
        while len(text) < size:
            text += nested(random.randrange(1, 7))
        texts.append(np.array(text[:600], np.int64))
    found = runs_of_documents(texts)
    want = {i: runs for i, t in enumerate(texts) if (runs := plain_runs(t.tolist()))}
    assert len(want) > 50 and {i: [tuple(r) for r in x.tolist()] for i, x in found.items()} == want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 60), st.lists(st.integers(0, 2), max_size=30))
def test_any_period(part, times, rest):
    text = rest + part * times + rest
    assert [tuple(r) for r in find_runs(np.array(text)).tolist()] == plain_runs(text)


def test_documents(spark):
    around = "a b c " * 10
    texts = ["x " + around + "y", None, "", " \n", "one " * 24, "one " * 23, around + "z " + "q " * 30, "w " * 300_000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found long")
    out = [(r.doc_id, r.found, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic_runs(docs).collect()]
    assert (0, 0, [(1, 30, 3)], "x a b c y") in out and (0, 7, [(1, 30, 3)], "x a b c y") in out and len(out) == 9
    assert [x[2:] for x in sorted(out)[2:]] == [
        ([], ""), ([], ""), ([], ""), ([(0, 24, 1)], "one"), ([], "one " * 22 + "one"),
        ([(0, 30, 3), (31, 30, 1)], "a b c z q"), ([(0, 300_000, 1)], "w"),
    ]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert best[1] == (0, None, None, None, None) and best[6] == (2, 31, 30, 1, 30000) and best[0] == (1, 1, 30, 3, 10000)
    assert periodic_runs(docs.limit(0)).collect() == []
