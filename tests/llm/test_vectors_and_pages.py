"""Vector search, near-duplicate embeddings, archives and URL verdicts on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest

import corpus_pipeline
from tallyspark.llm import embedding_duplicates, url_filter, vector_search, warc

VECTORS = "id bigint, vector array<double>, label int, n int"


def vectors(spark, values, labels=None, ids=None):
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], labels[k] if labels else 0, 1) for k, (i, v) in enumerate(zip(ids or range(len(values)), values))]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


ODD = [None, [], [0.0] * 6, [float("nan")] * 6, [None, 1, 1, 1, 1, 1], [float("inf"), 0, 0, 0, 0, 0], [1.0, 2.0]]


@pytest.mark.parametrize("shard_rows", [16_384, 300])
def test_search_is_exact(spark, shard_rows):
    values = np.random.default_rng(1).integers(-4, 5, (1000, 6))
    table = vectors(spark, [*values.tolist(), *ODD])
    found = {}
    for r in sorted(vector_search.nearest(spark, table, table.filter("id % 20 = 0"), 20, shard_rows).collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    values = np.concatenate([values, np.zeros((3, 6))])
    ids = np.array([*range(1000), 1002])
    values = values[:1001]
    for i in range(0, 1000, 20):
        scores = values @ values[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        assert found[i] == [(ids[j], scores[j]) for j in order]


def test_duplicate_embeddings_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    values = np.concatenate([centres, *(centres[:20] + rng.normal(size=(20, 24)) * s for s in (0.05, 0.2, 0.3)), centres[:3], np.zeros((2, 24))])
    labels = [k % 3 if k % 11 else None for k in range(len(values))]
    found = {r.vec_id: r for r in embedding_duplicates.duplicate_embeddings(spark, vectors(spark, values, labels), block_rows=16).collect()}
    sound = np.array([label is not None for label in labels]) & values.any(1)
    units = values / np.maximum(np.linalg.norm(values, axis=1), 1e-300)[:, None]
    same = np.array([[a == b for b in labels] for a in labels])
    linked = (units @ units.T >= 0.93) & same & sound[:, None] & sound[None, :]
    np.fill_diagonal(linked, False)
    counts = np.array([found[i].n_links for i in range(len(values))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.9 * linked.sum() > 0
    assert all(found[i].component_id <= i and found[i].kept == (found[i].component_id == i) for i in found)


def test_links_within_a_cluster_of_a_third_of_all_vectors(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=64) / 8 + rng.normal(size=(500, 64)) * 0.03, rng.normal(size=(1000, 64))])
    units = values / np.linalg.norm(values, axis=1)[:, None]
    want = (units @ units.T >= 0.93).sum() - len(values)
    found = embedding_duplicates.duplicate_embeddings(spark, vectors(spark, values)).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * want <= found <= want


def test_duplicate_embeddings_with_odd_vectors(spark):
    found = embedding_duplicates.duplicate_embeddings(spark, vectors(spark, ODD + ODD)).collect()
    assert {r.vec_id: r.n_links for r in found} == {**dict.fromkeys(range(14), 0), 6: 1, 13: 1}


def test_archives_give_every_page_back(spark, tmp_path):
    """Made-up pages: long, empty and repeated ones, and one that looks like a record itself."""
    html = ["a", "a", None, "", "é" * 90_000, "WARC/1.1\r\n\r\n\r\nContent-Length: 9\r\n\r\n", "a", "b\r\n\r\n"]
    rows = [(i, f"http://x.example/{i}\r\nWARC-Type: x" if i else None, h, "x") for i, h in enumerate(html)]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, record string"), f"file://{tmp_path}/a")
    found = {r.page_id: r for r in warc.read_archives(spark, f"file://{tmp_path}/a").collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        payload, kept = (h or "").encode(), max(j for j, x in enumerate(html) if (x or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        state = ("response", None, payload) if kept == i else ("revisit", kept, None)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), digest)
        assert (found[i].record_type, found[i].refers_to, found[i].payload) == state


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records: a description of the archive, a request, and one response without and one with chunks."""
    http = b"HTTP/1.1 200 OK\r\n"
    blocks = {"warcinfo": b"software: x\r\n", "request": b"GET / HTTP/1.1\r\n\r\n"}
    blocks["response"] = http + b"Content-Length: 5\r\n\r\n5\r\nab"
    records = [*blocks.items(), ("response", http + b"Transfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n")]
    text = b""
    for i, (kind, block) in enumerate(records):
        text += f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(text))
    found = warc.read_archives(spark, f"file://{tmp_path}").collect()
    assert sorted(bytes(r.payload) for r in found) == [b"5\r\nab", b"abc"] and {r.page_id for r in found} == {None}


def test_missing_segment_is_an_error():
    rows = {"page_id": "1", "record_type": "response", "refers_to": None, "digest": "", "blocks": [b"x"], "numbers": [1, 3], "total": 1}
    batch = warc.pa.RecordBatch.from_pylist([rows])
    with pytest.raises(ValueError, match="segments"):
        list(warc._pages([batch]))


def test_url_verdicts(spark):
    urls = [
        ("http://A.Example.ORG/es/4?x", "a.example.org", "/es/4", "example.org/es/", "block"),
        ("http://badexample.org/es/4", "badexample.org", "/es/4", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("https://www.casino-slots.example.net/win#a", "www.casino-slots.example.net", "/win", None, "block"),
        ("https://www.nation.example.net/en/4", "www.nation.example.net", "/en/4", None, "allow"),
        ("no host", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = url_filter.judge_urls(pages, url_filter.train(), url_filter.PAGE_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [u[1:] for u in urls]


def test_url_model_on_left_out_urls():
    right = 0
    for k in range(5):
        cut = lambda urls, own: [u for i, u in enumerate(urls) if (i % 5 == k) == own]
        weights = url_filter.train(cut(url_filter.UNWANTED, False), cut(url_filter.WANTED, False))
        for urls, unwanted in ((url_filter.UNWANTED, True), (url_filter.WANTED, False)):
            own = cut(urls, True)
            buckets, rows = url_filter.gram_buckets([u.encode() for u in own])
            margin = np.bincount(rows, weights[buckets], len(own)) / np.sqrt(np.bincount(rows, minlength=len(own))) + weights[-1]
            right += ((margin > 0) == unwanted).sum()
    assert right / len(url_filter.UNWANTED + url_filter.WANTED) > 0.8


def test_pipeline_stages_keep_the_document_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, small_dir).collect(), docs.schema)
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.encode(spark, docs, small_dir).count() == rows
