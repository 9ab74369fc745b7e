"""Operators on texts against brute-force versions, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import byte_pairs, mixing, near_duplicates, repeated_passages, token_totals, toxicity

COLUMNS = "doc_id bigint, text string, lang string, source string, cluster int"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def documents(spark, texts, ids=None):
    """Made-up documents; the extra column has a name that operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 7) for i, t in zip(ids, texts)], COLUMNS).repartition(3)


def made_up_texts(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    text = lambda n: rng.choices(words, k=n)
    base, shared = text(120), text(70)
    out = [" ".join(text(rng.randint(5, 200))) for _ in range(20)]
    for k in range(12):
        changed = list(base)
        for place in rng.sample(range(120), k // 3):
            changed[place] = "changed"
        out.append(" ".join(changed))
    out += [" ".join(text(30) + shared + text(30)) for _ in range(5)]
    return out + [out[0], out[0], out[20].upper(), "ab cd", "AB\tcd", "ab", "", " \n", None, "x" * 900, "é" * 450, "a\x00b " * 200]


def shingle_set(text):
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets, percent):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("block_rows", [512, 3])
def test_near_duplicates_match_all_pairs(spark, block_rows):
    texts = made_up_texts()
    found = near_duplicates.near_duplicates(spark, documents(spark, texts), block_rows=block_rows).collect()
    sets = {i: shingle_set(t) for i, t in enumerate(texts)}
    want = components(sets, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_pipeline_drops_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    near, far = [*words[:94], *(f"x{i}" for i in range(10))], [*words[:90], *(f"y{i}" for i in range(14))]
    texts = [" ".join(t) for t in (words, near, far)]
    sets = [shingle_set(t) for t in texts]
    shares = [len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]]
    assert 0.80 <= shares[0] < 0.85 and shares[1] < 0.80
    left = corpus_pipeline.drop_near_copies(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_marked_rows_hold_all_wanted_ones(spark):
    rows = spark.range(-50_000, 50_000).selectExpr("id * 7 as doc_id", "'x' as text")
    wanted = rows.filter("doc_id % 5 = 0").select("doc_id")
    found = near_duplicates.likely_among(rows, wanted)
    assert wanted.join(found, "doc_id", "left_anti").isEmpty() and found.count() < 1.02 * wanted.count()
    assert near_duplicates.likely_among(rows, wanted.limit(0)).isEmpty()


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    text = "one two three four five six seven"
    found = near_duplicates.near_duplicates(spark, documents(spark, [text, text, text, None], [4, 4, None, 9]))
    assert sorted(map(tuple, found.collect()), key=str) == [(4, 3, 4, True), (4, 3, 4, True), (9, 0, 9, True), (None, 3, None, True)]


def without_repeats(texts, length):
    seen = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(b for b, x in zip(text, gone) if not x), sum(gone), len(re.findall(b"\1+", bytes(gone)))


@pytest.mark.parametrize("length", [200, 60])
def test_repeated_passages_match_all_substrings(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 700)
    texts = made_up_texts(5)
    found = {r.doc_id: r for r in repeated_passages.repeated_spans(spark, documents(spark, texts), length).collect()}
    for i, want in enumerate(without_repeats([(t or "").encode() for t in texts], length)):
        got = (bytes(found[i].kept), found[i].n_removed, found[i].n_spans) if i in found else ((texts[i] or "").encode(), 0, 0)
        assert got == want, i


def test_first_occurrence_can_stay(spark):
    rng = random.Random(1)
    passage, own = ("".join(rng.choices("abcdefgh ", k=n)) for n in (300, 80))
    found = repeated_passages.repeated_spans(spark, documents(spark, [passage, own + passage, "!" + passage]), keep_first=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in found.collect()} == {1: own, 2: "!"}


def test_merge_of_sorted_runs():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab", k=12)) for _ in range(300)]
    shared = lambda a, b: next((i for i in range(12) if a[i] != b[i]), 12)
    runs = [sorted(strings[i::7]) for i in range(7)] + [[]]
    coded = [(r, [0] + [shared(a, b) for a, b in itertools.pairwise(r)]) for r in runs]
    order, prefixes = repeated_passages.merge_runs(coded)
    merged = [runs[r][i] for r, i in order]
    assert merged == sorted(strings)
    assert prefixes[1:] == [shared(a, b) for a, b in itertools.pairwise(merged)]


def test_tokens_equal_the_plain_encoder_and_decode_to_the_text(spark):
    coder, rng = byte_pairs.load(byte_pairs.read_ranks()), random.Random(4)
    parts = ["a", "b", " ", "  ", "\n", "'s", "'", "re", "é", "1", "23", "!!", "\x1c", "　", "日本", "\t", "the ", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        ids = coder.encode(text, rng.randint(1, 9))
        assert ids.tolist() == coder._leaves.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    texts = made_up_texts()
    for r in byte_pairs.with_digests(byte_pairs.encode_texts(documents(spark, texts), byte_pairs.read_ranks())).collect():
        ids = np.array(coder._leaves.encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (ids.size, hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up labels: a text is toxic only if it has both words."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(900):
        words = [f"word{rng.randint(0, 300)}" for _ in range(20)]
        both = [rng.random() < 0.5, rng.random() < 0.5]
        words += [w for w, there in zip(("blorp", "zanti"), both) if there]
        rng.shuffle(words)
        rows.append(" ".join(words))
        labels.append((i, int(all(both))))
    docs = documents(spark, rows + [None, ""])
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    machine = toxicity.train(spark, docs, table.filter("doc_id < 600").unionByName(spark.createDataFrame([(None, 1), (3, None)], table.schema)))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, machine).collect()}
    held_out = [(scores[i] >= 0.5) == bool(y) for i, y in labels[600:]]
    assert sum(held_out) / len(held_out) > 0.97
    assert len(scores) == 902 and scores[900] == scores[901] < 0.5


def test_toxicity_learns_a_word_that_makes_an_insult_harmless(spark):
    """Made-up labels: the insult is toxic, unless the text also says that it is quoted. The table has clashing column names."""
    rng, rows = random.Random(7), []
    for i in range(3000):
        words, insult, quoted = [f"word{rng.randint(0, 300)}" for _ in range(25)], rng.random() < 0.45, rng.random() < 0.5
        words += ["blorp"] * insult + ["quoted"] * quoted
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and not quoted), "x", 1.0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, bytes string, row double")
    scored = toxicity.score_texts(docs, toxicity.train(spark, docs, docs.filter("doc_id < 2000").select("doc_id", "toxic")))
    assert scored.columns == [*docs.columns, "toxicity"]
    right = [(r.toxicity >= 0.5) == bool(r.toxic) for r in scored.filter("doc_id >= 2000").collect()]
    assert sum(right) / len(right) > 0.95


def test_toxicity_without_labels(spark):
    machine = toxicity.train(spark, documents(spark, ["a b"]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert 0 <= toxicity.score_texts(documents(spark, ["a b"]), machine).first().toxicity < 0.5


def test_mixture_stays_within_a_block_of_its_shares():
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    slots = mixing.quotas(weights, 1000)
    done = collections.Counter()
    for turn, (source, block) in enumerate(mixing.pfair_period(slots), 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - turn * slots[s] / 1000) < 1 for s in slots)


def test_mixture_places_every_row(spark):
    texts = made_up_texts()
    docs = documents(spark, texts, [*range(len(texts) - 1), None])
    placed = mixing.mix_sources(spark, docs, {"s0": 3, "s1": 1}, block_bytes=500)
    rows = placed.collect()
    assert len(rows) == len(texts) and all(r.mix_slot is not None for r in rows)
    blocks = {(r.source, r.mix_block): r.mix_slot for r in rows}
    assert len({*blocks.values()}) == len(blocks)
    assert placed.columns[: len(docs.columns)] == docs.columns


def test_sources_stay_within_a_block_of_their_tempered_weights(spark):
    """Made-up texts of 100 bytes: one source has most of them. Columns are named like those that the operator works with."""
    sizes = {"big": 1600, "middle": 400, "small": 100}
    rows = [(i, source, "x" * 100, "a", 1, "b") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, _source string, _size int, _row string")
    weights = mixing.tempered_weights(docs)
    assert {s: round(w / weights["small"], 6) for s, w in weights.items()} == {"big": 4, "middle": 2, "small": 1}
    placed = mixing.mix_sources(spark, docs, weights, block_bytes=1000)
    assert {tuple(r)[:6] for r in placed.collect()} == set(rows)
    slots = sorted({(r.mix_slot, r.source) for r in placed.collect()})
    done = collections.Counter()
    for turn, (_, source) in enumerate(slots[: 7 * 10], 1):  # until the small source runs out
        done[source] += 1
        assert all(abs(done[s] - turn * w / sum(weights.values())) < 1.1 for s, w in weights.items())


def test_tokens_keep_the_order_of_the_mixture(spark, tmp_path):
    """The later files are the larger ones, which Spark reads first."""
    texts = ["a " * (i * i) for i in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/mixed")
    for docs in (spark.read.parquet(f"{tmp_path}/mixed"), rows):
        found = corpus_pipeline.encode(spark, docs, "").collect()
        assert sorted((r.position, r.doc_id) for r in found) == [(i, i) for i in range(60)]


def test_token_totals_follow_signed_changes(spark, tmp_path):
    totals = token_totals.TokenTotals(spark, f"file://{tmp_path}/totals")
    schema = "source string, lang string, tokenizer string, old_tokens bigint, new_tokens bigint"
    changes = lambda *rows: spark.createDataFrame(list(rows), schema)
    assert totals.totals().count() == 0
    first = changes(("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 3), ("a", "en", "v1", None, None))
    assert totals.commit("b1", first) and not totals.commit("b1", first)
    assert totals.commit("b2", changes(("a", "en", "v1", 5, None), ("a", "en", "v1", 10, 12), (None, None, "v1", 3, None)))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 1, 12)]


def test_corpus_totals_cover_copies_and_null_texts(spark, tmp_path):
    texts = ["one two three", "one two three", "one two three", None, None, "", "four"]
    documents(spark, texts).withColumn("lang", F.expr("if(doc_id = 6, null, lang)")).write.parquet(f"{tmp_path}/documents.parquet")
    coder, want = byte_pairs.load(byte_pairs.read_ranks()), collections.defaultdict(lambda: [0, 0])
    for i, text in enumerate(texts):
        group = want[f"s{i % 3}", None if i == 6 else "en"]
        group[0] += 1
        group[1] += coder.encode(text or "").size
    found = token_totals.corpus_token_totals(spark, str(tmp_path)).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in found} == want and len(found) == len(want)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicates.near_duplicates(spark, none).count() == 0
    assert repeated_passages.repeated_spans(spark, none).count() == 0
    assert byte_pairs.encode_texts(none, byte_pairs.read_ranks()).count() == 0
    assert mixing.mix_sources(spark, none).count() == 0
