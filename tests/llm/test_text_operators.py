"""Text operators against plain versions on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lumenlog.llm import jaccard_join, line_quality, packing, repeated_phrases, suffix_blocks, transducer
from lumenlog.llm.vocabulary import SPLIT_PATTERN, read_ranks, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, score string"


def made_up_rows():
    """Copies, near copies, a shared passage, a loop, nulls, repeated and empty rows."""
    random.seed(3)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(900)]
    text = lambda n: " ".join(random.choices(words, k=n))
    base, passage = text(300), text(80)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), text(60) + "\n" + passage + "\t" + text(9), text(30) + " " + passage]
    texts += ["go round " * 120, "", None, "  \n", "one two", "One two", text(5000), "x" * 900, base]
    rows = [(10 - i if i < 5 else i, t, "en", "host", 0, "a", "b") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base, None, None, None, None, None), (3, text(70), "en", None, 1, "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def rows_of(df, *names):
    return Counter(tuple(r[n] for n in names) for r in df.collect())


def passages_left():
    rows, first = [(r[0], WORD.findall(r[1] or "")) for r in made_up_rows()], {}
    order = lambda i: 1 << 62 if i is None else i
    for i, w in rows:
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(first.get(tuple(w[k : k + 50]), 1 << 62), order(i))
    for i, w in rows:
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < order(i):
                gone.update(range(k, k + 50))
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_passages(docs, monkeypatch, many):
    monkeypatch.setattr(repeated_phrases, "MANY", many)
    out = repeated_phrases.remove_repeated_passages(docs)
    assert rows_of(out, "doc_id", "n_words", "n_removed", "kept_text") == Counter(passages_left())


def test_cutting_passages_keeps_columns(docs):
    out = repeated_phrases.without_repeated_passages(docs)
    assert out.columns == docs.columns and out.count() == docs.count()


@pytest.mark.parametrize("many", [4000, 1])
def test_repeated_bytes(docs, monkeypatch, many):
    monkeypatch.setattr(suffix_blocks, "MANY", many)
    rows = [(r[0], (r[1] or "").encode()) for r in made_up_rows()]
    seen = Counter(b[k : k + 200] for _, b in rows for k in range(len(b) - 199))
    want = Counter()
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept] += 1
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in suffix_blocks.remove_repeated_bytes(docs).collect())
    assert got == want


def test_long_texts_that_differ_little_are_grouped(spark):
    """Long texts with a shared passage: only those that are almost equal link."""
    random.seed(5)
    fresh = lambda n: [str(random.random()) for _ in range(n)]
    passage, long_ = fresh(900), fresh(4000)
    texts = [passage + long_, passage + long_[:3900] + fresh(100), passage + fresh(4000), long_[:2500], fresh(5) + long_[:2450]]
    sets = [jaccard_join.shingle_set(" ".join(t)) for t in texts]
    sums = [np.frombuffer(jaccard_join.counters(s), np.uint8) for s in sets]
    for a, x in zip(sets, sums):
        apart = jaccard_join.counters_apart(np.array(sums), x)
        assert all(d <= len(np.setxor1d(a, b)) for d, b in zip(apart, sets))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}


def test_pipeline_drops_copies_with_scattered_changes(spark):
    """5-word shingles 0.80 alike, 4-word ones below 0.85: one of the two stays."""
    base = [f"w{k}" for k in range(504)]
    near = [f"new{k}" if k % 45 == 20 else w for k, w in enumerate(base)]
    a, b = ({tuple(t[k : k + 5]) for k in range(500)} for t in (base, near))
    assert 0.80 <= len(a & b) / len(a | b) < 0.82
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
    assert {r.doc_id for r in jaccard_join.one_per_group(docs).collect()} == {1, 2, 3}


@pytest.mark.parametrize("index", [4000, 2])
def test_similar_groups(docs, monkeypatch, index):
    monkeypatch.setattr(jaccard_join, "INDEX", index)
    rows = made_up_rows()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for r in rows:
        w = WORD.findall((r[1] or "").translate(lower))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            first[g] = min(first.get(g, 1 << 62), r[0])
    want = Counter((r[0], len(s), first.get(g, r[0])) for r, s, g in zip(rows, sets, group))
    assert rows_of(jaccard_join.similar_groups(docs), "doc_id", "n_shingles", "component_id") == want


def test_line_quality(docs):
    want = Counter()
    for r in made_up_rows():
        text = r[1] or ""
        w = WORD.findall(text)
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        again = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        want[r[0], len(w), sum(map(len, w)), len(again)] += 1
    out = line_quality.judge_documents(docs)
    assert rows_of(out, "doc_id", "n_words", "word_chars", "n_repeat_words") == want


def test_frequent_lines_are_taken_out(spark):
    # made-up pages: one shared line, with and without much else
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(50))
    rows = [(i, f"{menu}\n{own(i)}" if i % 2 else f"{menu}\nshort {i}", "h") for i in range(8)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = line_quality.judge_documents(pages, 0.5, 5)
    assert {r.doc_id for r in out.where("kept").collect()} == {1, 3, 5, 7}
    left = {r.doc_id: r.text for r in line_quality.without_boilerplate(pages, 0.5, 5).collect()}
    assert left == {i: own(i) if i % 2 else f"short {i}" for i in range(8)}
    # ten times the pages, of which each text is new: the same verdicts
    more = [(i + 10 * k, t.replace("w", f"w{k}").replace("short", f"short{k}"), h) for k in range(10) for i, t, h in rows]
    out = line_quality.judge_documents(spark.createDataFrame(more, "doc_id long, text string, source string"), 0.5, 5)
    assert {r.doc_id for r in out.where("kept").collect()} == {i + 10 * k for k in range(10) for i in (1, 3, 5, 7)}


def test_transducer_equals_library_and_round_trips(docs):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for r in made_up_rows():
        ids = library.encode_ordinary(r[1] or "")
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        want[r[0], len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256((r[1] or "").encode()).hexdigest()] += 1
    out = transducer.encode_round_trip(docs, ranks)
    assert rows_of(out, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_packing(docs):
    out = packing.pack_documents(docs, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    lengths = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in made_up_rows()]
    assert sum(r.length for r in out) == sum(lengths)
    ends = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= -(-sum(lengths) // 2048) + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_phrases.remove_repeated_passages(none).count() == 0
    assert suffix_blocks.remove_repeated_bytes(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert line_quality.judge_documents(none).count() == 0
    assert packing.pack_documents(none, read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))).count() == 0


def test_stages_keep_columns_and_their_values(spark, sf):
    names = ["row_key", "changed", "score", "predicted", "lang_pred", "columns"]
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf)
        assert left.columns == docs.columns
        rows = left.select("doc_id", *names).collect()
        assert len(rows) > 500 and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
