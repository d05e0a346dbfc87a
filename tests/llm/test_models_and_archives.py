"""Classifiers on held-out rows, neighbour search against brute force, archives."""

import gzip
import io

import numpy as np
from pyspark.sql import functions as F

from lumenlog.llm import archives, language_id, neighbour_graph, toxicity


def test_language_on_held_out_rows(spark, sf):
    out = language_id.document_languages(spark, sf)
    truth = spark.read.parquet(f"{sf}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = out.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_language_without_letters(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "abc"), (5, "½ Ⅷ ① ²")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, {"aa": b"abc " * 99}).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "und"}


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = toxicity.document_toxicity(spark, folder)
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = out.where("held_out").join(truth, "doc_id").select("predicted", "toxic").toPandas()
    hits = ((rows.predicted == 1) & (rows.toxic == 1)).sum()
    assert hits / (rows.predicted == 1).sum() > 0.8 and hits / (rows.toxic == 1).sum() > 0.8


def test_machine_learns_pairs():
    # made-up terms: 1 and 2 are harmless alone and count together
    documents = [np.array(x) for x in ([1, 3], [2, 3], [1, 2], [3, 4])] * 60
    labels = np.array([0.0, 0, 1, 0] * 60)
    model = toxicity.fit_machine(documents, labels)
    together, alone = model.scores([np.array([1, 2]), np.array([1, 3])])
    assert together > 0.5 > alone


def test_neighbours(spark):
    random = np.random.default_rng(5)
    vectors = [v.tolist() for v in random.normal(size=(400, 8))]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, vectors[0]), (420, None), (440, [0.0] * 8), (460, [float("nan")] * 8)]
    out = neighbour_graph.search_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 20, 5)
    found = {(r.query_id, r.vec_id) for r in out.collect()}
    table = np.array([*vectors, vectors[0]], np.float32).astype(float)
    near = set()
    for q in range(0, 401, 20):
        scores = table @ table[q]
        scores[q] = -np.inf
        near |= {(q, int(i)) for i in np.lexsort((np.arange(401), -scores))[:5]}
    assert len(found & near) / len(near) >= 0.9 and len(found) == len(near)


def test_first_graph_links_across_a_tight_cluster(spark, monkeypatch):
    """Vectors too close for hyperplanes through the origin still meet their neighbours."""
    monkeypatch.setattr(neighbour_graph, "BUCKET", 25)
    random = np.random.default_rng(7)
    table = (np.eye(6)[0] * 9 + random.normal(size=(800, 3)) @ random.normal(size=(3, 6)) / 50).astype(np.float32)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    nodes = spark.createDataFrame(list(enumerate(table.tolist())), "node long, vector array<float>")
    met = {(r.node, r.other) for r in neighbour_graph.first_graph(nodes, len(table)).collect()}
    apart = np.linalg.norm(table[:, None] - table[None], axis=2) + np.eye(len(table)) * 9
    assert np.mean([(i, int(j)) in met for i, j in enumerate(apart.argmin(1))]) > 0.9


def test_neighbours_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbour_graph.search_neighbours(none, 20, 5).count() == 0


def test_arc_versions_become_warc():
    # made-up archives of both versions
    page = b"HTTP/1.1 200 OK\r\nX-Number: 7\r\n\r\n<p>\r\n\r\nhi</p>"
    fields = {1: ("URL IP-address Archive-date Content-type Archive-length", ""),
              2: ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", "200 - - 0 - ")}
    for version, (names, more) in fields.items():
        block = f"{version} 0 Org\n{names}\n"
        data = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(block)}\n{block}\n".encode()
        data += f"http://a.example/x y 192.0.2.1 20010203040506 text/html {more}{len(page)}\n".encode() + page + b"\n"
        first, record = archives.read_arc(archives.open_archive(gzip.compress(data)))
        assert record.fields["url"] == "http://a.example/x y" and record.block == page
        written = archives.warc_record(record, "<urn:uuid:1>", None) + archives.END
        fields_, kept = next(archives.read_warc(io.BytesIO(written)))
        assert kept == page and fields_["warc-type"] == "response" and fields_["warc-date"] == "2001-02-03T04:05:06Z"
        assert archives.http_number(archives.http_parts(kept)[0], "x-number") == 7
        assert archives.warc_record(first, "<urn:uuid:0>", None).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
