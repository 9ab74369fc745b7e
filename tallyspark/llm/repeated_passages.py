"""Repeated passages: a sparse suffix array built by a distributed merge sort that reuses common prefixes.

A byte is repeated when a string of ``length`` bytes that covers it also starts
somewhere else. Sorting every suffix would move each text hundreds of times
over, so only suffixes at anchors are sorted. The anchor of a window of
``length`` bytes is its gram (a run of ``length // 3`` bytes) with the smallest
hash. Equal windows have the same anchor, so nothing repeated is missed.

1. Anchors whose gram occurs once in the corpus are dropped.
2. Each task sorts the suffixes at the rest into runs, with the bytes before the
   anchor as context, and sends them front-coded: the length of the prefix
   shared with the suffix before, then the rest. Equal suffixes with equal
   contexts are sent once for each run.
3. Each range of the suffix order merges its runs by a loser tree that keeps
   common-prefix lengths, so that no known prefix is compared again.
4. In merged order, suffixes with a common prefix are neighbours. Together with
   equal bytes before the anchor, that gives each window's other occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.blocks import whole_groups
from tallyspark.llm.textbytes import SLICE_BYTES, _BASE, _BASE_INVERSE, _BYTE_VALUES, _MIX, _power, mix, slices, text_bytes
from tallyspark.session import new_work_dir

PIECE_BYTES = 1 << 22  # longer texts are anchored in overlapping pieces
RUN_SUFFIXES = 1 << 15  # suffixes sorted at a time in a task's memory
SAMPLED_TEXTS, SAMPLED_SUFFIXES = 2000, 32  # at most, for the bounds between ranges; they only balance the load

_PLACE = np.uint64((1 << 23) - 1)
FRAGMENT = (
    "part int, shared binary, tails binary, before binary, near binary, far binary, places binary, ids binary, keys binary"
)
SPAN = "doc_id bigint, text_key bigint, begin bigint, finish bigint"


def pieces(column: pa.Array, length: int):
    """``(row, shift, data, offsets)``: runs of whole texts, or overlapping pieces of one long text."""
    for first, _, data, offsets in slices(column, min(SLICE_BYTES, PIECE_BYTES)):
        if offsets.size > 2 or data.size <= PIECE_BYTES:
            yield first, 0, data, offsets
            continue
        for a in range(0, data.size - length + 1, PIECE_BYTES - length):
            piece = data[a : a + PIECE_BYTES - 1]
            yield first, a, piece, np.array([0, piece.size])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(gram hash, place, first window, last window)`` of the anchors of all windows within one text."""
    gram, windows = length // 3, data.size - length + 1
    if windows < 1:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, data.size), out=sums[1:])
    hashes = mix((sums[gram:] - sums[:-gram]) * _power(_BASE_INVERSE, data.size + 1)[: data.size - gram + 1])
    low, span, grams = (hashes & ~_PLACE) | np.arange(hashes.size, dtype=np.uint64), 1, length - gram + 1
    while 2 * span <= grams:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:windows], low[grams - span : grams - span + windows])
    inside = np.ones(windows, bool)
    for edge in offsets[1:-1].tolist():
        inside[max(0, edge - length + 1) : edge] = False
    changed = low[1:] != low[:-1]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= changed | ~inside[:-1]
    closes[:-1] &= changed | ~inside[1:]
    begin = np.flatnonzero(opens)
    place = (low[begin] & _PLACE).astype(np.int64)
    return hashes[place], place, begin, np.flatnonzero(closes)


def repeated_grams(texts: DataFrame, length: int, folder: str) -> DataFrame:
    """``doc_id, grams``: the grams at each document's anchors that occur at more than one anchor."""

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, data, offsets in pieces(batch.column("text"), length):
                grams, place, *_ = anchors(data, offsets, length)
                rows = row + np.searchsorted(offsets, place, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(ids[rows])], ["gram", "doc_id"])

    texts.select("doc_id", "text").mapInArrow(run, "gram bigint, doc_id bigint").write.parquet(f"{folder}/anchors")
    found = texts.sparkSession.read.parquet(f"{folder}/anchors")
    repeated = found.groupBy("gram").agg(F.count("doc_id").alias("n")).filter("n > 1").select("gram")
    return found.join(repeated, "gram").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))


def _suffixes(batch: pa.RecordBatch, length: int):
    """For each piece: ids, keys, places, nearest and farthest window starts before the anchor, suffixes, bytes before."""
    ids, keys, wanted = (batch.column(c) for c in ("doc_id", "text_key", "grams"))
    ids, keys = ids.to_numpy(), keys.to_numpy()
    most = length - length // 3
    for row, shift, data, offsets in pieces(batch.column("text"), length):
        grams, place, begin, finish = anchors(data, offsets, length)
        rows = np.searchsorted(offsets, place, "right") - 1
        own = wanted.slice(row, offsets.size - 1).flatten().to_numpy().view(np.uint64)
        keep = np.isin(grams, own)
        place, begin, finish, rows = place[keep], begin[keep], finish[keep], rows[keep]
        for a in range(0, place.size, RUN_SUFFIXES):
            p, r = place[a : a + RUN_SUFFIXES], rows[a : a + RUN_SUFFIXES]
            near, far = p - finish[a : a + RUN_SUFFIXES], p - begin[a : a + RUN_SUFFIXES]
            padded = np.concatenate([np.zeros(most, np.uint8), data, np.zeros(length, np.uint8)])
            ahead, back = np.arange(length), np.arange(most)
            suffix = padded[(p + most)[:, None] + ahead]
            suffix[ahead >= (length - near)[:, None]] = 0
            before = padded[(p + most - 1)[:, None] - back]
            before[back >= far[:, None]] = 0
            yield ids[row + r], keys[row + r], p + shift - offsets[r], near, far, suffix, before


def _spans(ids, keys, places, near, far, length) -> pa.RecordBatch:
    columns = [ids, keys, places - far, places - near + length]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "text_key", "begin", "finish"])


def _fragments(parts: list[tuple], length: int, bounds: np.ndarray, keep_first: bool):
    """One sorted run as front-coded fragments, a row for each range, and the spans that it settles itself."""
    ids, keys, places, near, far, suffix, before = (np.concatenate(x) for x in zip(*parts))
    rank = np.lexsort((places, keys, ids))
    ids, keys, places, near, far, suffix, before = (x[rank] for x in (ids, keys, places, near, far, suffix, before))
    whole = np.concatenate([suffix, before, np.stack([near, far], 1).astype(np.uint8)], 1)
    order = np.argsort(np.ascontiguousarray(whole).view(f"S{whole.shape[1]}").ravel(), kind="stable")
    whole = whole[order]
    ids, keys, places, near, far = (x[order] for x in (ids, keys, places, near, far))
    fresh = np.ones(order.size, bool)
    fresh[1:] = (whole[1:] != whole[:-1]).any(1)
    copied = ~fresh
    if not keep_first:  # the first of several copies is repeated as well
        copied[:-1] |= ~fresh[1:]
    settled = _spans(*(x[copied] for x in (ids, keys, places, near, far)), length)
    whole, ids, keys, places, near, far = (x[fresh] for x in (whole, ids, keys, places, near, far))
    suffix, before = whole[:, :length], whole[:, length:-2]
    heads = np.ascontiguousarray(suffix[:, :8]).view(">u8").ravel().astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(heads, bounds, "left"), [ids.size]])
    rows = []
    for part, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if a == b:
            continue
        own = suffix[a:b]
        shared = np.zeros(b - a, np.uint8)
        shared[1:] = common_prefix(own[1:], own[:-1])
        ahead = np.arange(length)
        sent = (ahead >= shared[:, None]) & (ahead < (length - near[a:b])[:, None])
        back = np.arange(before.shape[1]) < far[a:b, None]
        row = [shared, own[sent], before[a:b][back], near[a:b].astype(np.uint8), far[a:b].astype(np.uint8), places[a:b], ids[a:b], keys[a:b]]
        rows.append([part, *(x.tobytes() for x in row)])
    return settled, rows


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differ = a != b
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def decode_run(shared: np.ndarray, tails: np.ndarray, near: np.ndarray, length: int) -> np.ndarray:
    """The suffixes of a front-coded fragment as rows of ``length`` bytes, zero where not needed."""
    ahead = np.arange(length)
    fresh = ahead >= shared[:, None]
    out = np.zeros(fresh.shape, np.uint8)
    out[fresh & (ahead < (length - near)[:, None])] = tails
    source = np.maximum.accumulate(np.where(fresh, np.arange(shared.size)[:, None], 0), 0)
    return out[source, ahead]


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of strings of one length by a loser tree over common-prefix lengths.

    Each run has its strings and the length of the prefix each shares with the
    one before. Returns ``(run, position)`` in sorted order and each string's
    common-prefix length with its predecessor. ``known[r]`` is what the head of
    run ``r`` shares with the string put out last: the head that shares more is
    the smaller one, and only equal lengths need a comparison, from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    at = [0] * width
    known = [0 if r < len(runs) and runs[r][0] else -1 for r in range(width)]
    losers = [0] * width
    bits = {}

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        start = known[a]
        if start < 0:
            return a, b
        x, y = runs[a][0][at[a]][start:], runs[b][0][at[b]][start:]
        if x == y:
            known[max(a, b)] = start + len(x)
            return min(a, b), max(a, b)
        apart = (int.from_bytes(x) ^ int.from_bytes(y)).bit_length()
        first, second = (a, b) if x < y else (b, a)
        known[second] = start + len(x) - (apart + 7) // 8
        return first, second

    winners = list(range(width))
    while len(winners) > 1:
        below, winners = winners, []
        for k in range(0, len(below), 2):
            first, second = play(below[k], below[k + 1])
            losers[(len(below) + k) // 2] = second
            winners.append(first)
    best, order, prefixes = winners[0], [], []
    while known[best] >= 0:
        order.append((best, at[best]))
        prefixes.append(known[best])
        at[best] += 1
        strings, shared = runs[best]
        known[best] = shared[at[best]] if at[best] < len(strings) else -1
        node = (width + best) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, prefixes


def repeated_windows(
    prefixes: np.ndarray, before: np.ndarray, near: np.ndarray, far: np.ndarray, length: int, keep_first: np.ndarray | None
) -> np.ndarray:
    """For suffixes in sorted order: which windows, by distance from window start to anchor, occur elsewhere too.

    With ``keep_first``, a rank of each suffix, the lowest of equal windows is left out.
    """
    marks = np.zeros((prefixes.size, before.shape[1] + 2), bool)
    context = np.zeros(prefixes.size, np.uint64)
    after = np.append(prefixes[1:], 0)
    for back in range(before.shape[1] + 1):
        if back:
            context = mix(context * _MIX + before[:, back - 1] + np.uint64(1))
        reach = length - back
        rows = np.flatnonzero((near <= back) & (back <= far) & ((prefixes >= reach) | (after >= reach)))
        if rows.size < 2:
            continue
        group = mix(np.cumsum(prefixes < reach)[rows].astype(np.uint64)) + context[rows]
        order = np.lexsort((keep_first[rows], group)) if keep_first is not None else np.argsort(group)
        same = group[order][1:] == group[order][:-1]
        marks[rows[order[1:][same]], back + 1] = True
        if keep_first is None:
            marks[rows[order[:-1][same]], back + 1] = True
    return marks


def _merged_spans(table: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    runs, before, rest = [], [], []
    most = length - length // 3
    for row in table.to_pylist():
        near, far = (np.frombuffer(row[c], np.uint8) for c in ("near", "far"))
        shared = np.frombuffer(row["shared"], np.uint8)
        suffix = decode_run(shared, np.frombuffer(row["tails"], np.uint8), near, length)
        runs.append(([s.tobytes() for s in suffix], shared.tolist()))
        back = np.zeros((near.size, most), np.uint8)
        back[np.arange(most) < far[:, None]] = np.frombuffer(row["before"], np.uint8)
        before.append(back)
        rest.append([near, far, *(np.frombuffer(row[c], np.int64) for c in ("places", "ids", "keys"))])
    order, prefixes = merge_runs(runs)
    starts = np.concatenate([[0], np.cumsum([len(strings) for strings, _ in runs])])
    order = np.array(order, np.int64).reshape(-1, 2)
    order = starts[order[:, 0]] + order[:, 1]
    near, far, places, ids, keys = (np.concatenate(x)[order] for x in zip(*rest))
    rank = None
    if keep_first:
        rank = np.empty(order.size, np.int64)
        rank[np.lexsort((places, keys, ids))] = np.arange(order.size)
    marks = repeated_windows(np.array(prefixes), np.concatenate(before)[order], near, far, length, rank)
    marks = np.concatenate([marks, np.zeros((order.size, 1), bool)], 1)
    rows, first = np.nonzero(marks[:, 1:] & ~marks[:, :-1])
    _, last = np.nonzero(marks[:, :-1] & ~marks[:, 1:])
    return _spans(ids[rows], keys[rows], places[rows], first, last - 1, length)


def _range_bounds(texts: DataFrame, length: int, parts: int) -> np.ndarray:
    """Bounds between ranges of suffixes by their first eight bytes, from a bounded sample."""

    def run(batches):
        for batch in batches:
            heads = []
            for *_, suffix, _ in _suffixes(batch, length):
                heads.append(np.ascontiguousarray(suffix[:: max(1, len(suffix) // SAMPLED_SUFFIXES), :8]).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(heads or [np.empty(0, np.int64)]))], ["head"])

    step = max(1, texts.count() // (SAMPLED_TEXTS // 2))
    sample = texts.filter(F.pmod(F.hash("text_key"), F.lit(step)) == 0).limit(SAMPLED_TEXTS)
    heads = np.array([r[0] for r in sample.mapInArrow(run, "head bigint").collect()], np.int64)
    heads = np.sort(heads.view(">u8").astype(np.uint64))
    return np.unique(heads[np.linspace(0, heads.size, parts + 1)[1:-1].astype(int)]) if heads.size else heads


def repeated_spans(
    spark: SparkSession,
    documents: DataFrame,
    length: int = 200,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents with repeated passages: ``doc_id, text_key, n_removed, n_spans, spans, kept``.

    ``spans`` are the maximal runs ``(begin, finish)`` of bytes covered by a
    string of ``length`` bytes (24 to 255) that also starts anywhere else in the
    table, the same document included; ``kept`` is the rest, as bytes. With
    ``keep_first`` the occurrence with the smallest id and place stays. Texts are
    whole UTF-8 texts; matches never cross documents. ``text_key`` tells apart
    rows that share an id; see :func:`with_text_key`.

    Null, empty and short texts have no repeated passages. Repeated rows repeat
    each other's text. Null ids are allowed. An empty table gives an empty result.
    """
    if not 24 <= length <= 255:
        raise ValueError("length must lie between 24 and 255 bytes")
    folder = new_work_dir(spark, "repeated-passages")
    texts = with_text_key(documents, id_col, text_col)
    grams = repeated_grams(texts, length, folder)
    texts.join(grams, "doc_id").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(candidates, length, parts)

    def sort_runs(batches):
        names = [field.split()[0] for field in FRAGMENT.split(", ")]
        waiting, rows = [], 0

        def flush():
            settled, fragments = _fragments(waiting, length, bounds, keep_first)
            passed = [x.to_numpy() for x in settled.columns]
            if settled.num_rows:
                part = int(passed[1][0]) % (bounds.size + 1)
                fragments.append([part, None, None, None, None, None, np.stack(passed[2:]).tobytes(), *(x.tobytes() for x in passed[:2])])
            kinds = [pa.int32()] + [pa.binary()] * 8
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*fragments), kinds)], names)

        for batch in batches:
            for found in _suffixes(batch, length):
                waiting.append(found)
                rows += found[0].size
                if rows >= RUN_SUFFIXES:
                    yield flush()
                    waiting, rows = [], 0
        if rows:
            yield flush()

    def merge(batches):
        for table, edges in whole_groups(batches, ("part",)):
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                own = table.slice(a, b - a)
                for row in own.filter(own.column("shared").is_null()).to_pylist():
                    begin, finish = np.frombuffer(row["places"], np.int64).reshape(2, -1)
                    ids, keys = (np.frombuffer(row[c], np.int64) for c in ("ids", "keys"))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, keys, begin, finish)], ["doc_id", "text_key", "begin", "finish"])
                fragments = own.filter(own.column("shared").is_valid())
                if fragments.num_rows:
                    yield _merged_spans(fragments, length, keep_first)

    fragments = candidates.mapInArrow(sort_runs, FRAGMENT)
    spans = fragments.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, SPAN)
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "finish")).alias("found"))
    matched = candidates.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", "text").join(spans, ["doc_id", "text_key"])
    return matched.mapInArrow(_cut, CUT)


CUT = "doc_id bigint, text_key bigint, n_removed bigint, n_spans bigint, spans array<struct<begin:bigint,finish:bigint>>, kept binary"


def _cut(batches):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
         ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("finish", pa.int64())]))), ("kept", pa.binary())]
    )
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            spans = []
            for begin, finish in sorted((s["begin"], s["finish"]) for s in row["found"]):
                if spans and begin <= spans[-1][1]:
                    spans[-1][1] = max(finish, spans[-1][1])
                else:
                    spans.append([begin, finish])
            text, places = row["text"], [0, *(x for span in spans for x in span), len(row["text"])]
            kept = b"".join(text[a:b] for a, b in zip(places[::2], places[1::2]))
            out = {
                "doc_id": row["doc_id"], "text_key": row["text_key"], "n_removed": len(text) - len(kept),
                "n_spans": len(spans), "spans": [{"begin": a, "finish": b} for a, b in spans], "kept": kept,
            }
            yield pa.RecordBatch.from_pylist([out], schema)


def with_text_key(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, text``: ids with null as the smallest bigint, a hash of the text, and its bytes."""
    missing = F.lit(-(2**63)).cast("bigint")
    texts = documents.select(F.coalesce(F.col(id_col).cast("bigint"), missing).alias("doc_id"), text_bytes(text_col).alias("text"))
    return texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left of it without strings of 200 bytes that also occur elsewhere.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = repeated_spans(spark, documents).select("doc_id", "text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("_kept"))
    whole = with_text_key(documents).select("doc_id", "text_key", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("_whole"))
    return whole.join(cut, ["doc_id", "text_key"], "left").select(
        F.expr("nullif(doc_id, -9223372036854775808)").alias("doc_id"),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("_kept", "_whole").alias("kept_sha256"),
    )
