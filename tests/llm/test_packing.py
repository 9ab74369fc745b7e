"""Packing against the tokenizer library and an item-by-item version, on small made-up rows."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import packing

TEXTS = [
    "It's a test, isn't it? (Yes!) 3.14 x,y; end.\nNext\r\nline… wide", None, "", "   ", "\n\n", "a" * 5000, "word " * 30_000,
    "ΑΣ ΑΣ. İstanbul été J̌, x\x1cy \x85 \xa0 日本語。 ｶﾞ 한국어 👩‍👩‍👧 <|endoftext|> </w>", "same", "same",
]


def one_by_one(lengths, capacity):
    """The number of sequences when pieces are placed one at a time."""
    large, gaps = sorted(n for n in lengths if n > capacity // 3), []
    while large:
        gap = capacity - large.pop()
        partner = bisect_right(large, gap) - 1
        gaps.append(gap - large.pop(partner) if partner >= 0 else gap)
    gaps.sort()
    for n in sorted((n for n in lengths if n <= capacity // 3), reverse=True):
        place = bisect_left(gaps, n)
        insort(gaps, (gaps.pop(place) if place < len(gaps) else capacity) - n)
    return len(gaps)


def check_places(rows, capacity):
    """Sequences are filled from 0 on without gaps or overlaps; returns their number."""
    ends = {}
    for sequence, offset, length in sorted(rows):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_pieces_hold_the_ids_of_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, piece int, ids string")
    found = {}
    for r in packing.token_pieces(docs, path, 1000).orderBy("doc_id", "piece").collect():
        own = found.setdefault(r.doc_id, [])
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(own), len(ids)) and r.piece * 1000 == r.start
        own += ids
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("capacity, rows", [(1, 5), (7, 60), (100, 900), (4096, 3000)])
def test_as_few_sequences_as_placing_pieces_one_by_one(spark, capacity, rows):
    lengths = np.minimum(1 + np.random.default_rng(capacity).exponential(capacity / 4, rows).astype(int), capacity).tolist()
    odd = [None, 0, -3, capacity + 1]
    table = spark.createDataFrame([(n, 7, "x") for n in lengths + odd], "length bigint, offset int, bucket string").repartition(3)
    found = packing.pack(spark, table, capacity).collect()
    assert len(found) == rows + len(odd)
    placed = [(r.sequence_id, r.offset, r.length) for r in found if r.sequence_id is not None]
    assert sorted(n for *_, n in placed) == sorted(lengths)
    assert check_places(placed, capacity) == one_by_one(lengths, capacity)


def test_sequences_hold_every_token_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    pieces = packing.token_pieces(docs, capacity=512)
    packed = packing.pack(spark, spark.createDataFrame(pieces.collect(), pieces.schema), 512)
    joined = packing.sequences(packed).selectExpr("length(ids) n").collect()
    assert sum(r.n for r in joined) == packed.selectExpr("sum(length(ids))").first()[0]
    assert max(r.n for r in joined) <= 4 * 512


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_packed_documents(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.packed_documents(spark, data_dir).collect()
    found = {(r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows}
    want = set()
    for doc_id, text in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[i : i + 4096] for i in range(0, ids.size, 4096)]
        want |= {(doc_id, i, part.size, zlib.crc32(part.tobytes())) for i, part in enumerate(parts)}
    assert found == want
    sequences = check_places([(r.sequence_id, r.offset, r.length) for r in rows], 4096)
    assert sequences <= 1.02 * sum(r.length for r in rows) / 4096 + 1


def test_no_documents(spark):
    pieces = packing.token_pieces(spark.createDataFrame([], "doc_id bigint, text string"))
    assert packing.sequences(packing.pack(spark, pieces)).count() == 0
