"""Packing documents into as few fixed-length token sequences as possible.

Pieces above a third of a sequence are matched first: at most two of them fit
one sequence, so each takes the largest partner that still fits. The smaller ones
then go, longest first, where they leave the smallest gap.

Pieces of equal length are interchangeable, so the packing is worked out on the
number of pieces of each length, which is a table as small as a sequence is long,
whatever the number of documents. Every piece then finds its place from its number
among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
from bisect import bisect_left, bisect_right, insort
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.textbytes import slices
from tallyspark.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
BUCKET_ROWS = 1_000_000
SLICE_BYTES = 1 << 25


# ------------------------------------------------------------------ token ids


class WordTokenizer:
    """Token ids of many texts at a time, for a tokenizer that never looks across white space.

    Each distinct word of a slice of texts is encoded once. A space is only put where
    the tokenizer splits anyway: between a letter or digit and the mark that ends its word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all words in a row, and the number of ids of each word."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return list(chain.from_iterable(found)), list(map(len, found))

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that are letters only, which are encoded as one text: each ends with its first end-of-word token."""
        ids = np.array(self._tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if ends.size == len(words) else self._encode(words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        texts = pc.replace_substring_regex(texts, r"([A-Za-z0-9])([.,;:!?])[ \n]", r"\1 \2 ")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct, numbers = coded.dictionary, coded.indices.to_numpy()
        letters = pc.match_substring_regex(distinct, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        parts, starts, sizes, done = [np.empty(0, np.uint32)], *np.zeros((2, len(distinct)), np.int64), 0
        for alike, encode in ((letters, self._encode_letters), (~letters, self._encode)):
            rows = np.flatnonzero(alike)
            for i in range(0, rows.size, 1000):
                own = rows[i : i + 1000]
                ids, sizes[own] = encode(distinct.take(pa.array(own)).to_pylist())
                starts[own] = done + np.cumsum(sizes[own]) - sizes[own]
                parts.append(np.asarray(ids, np.uint32))
                done += parts[-1].size
        flat = np.concatenate(parts)
        ends = np.append(0, np.cumsum(sizes[numbers]))
        first = np.repeat(starts[numbers] - ends[:-1], sizes[numbers])
        return flat[first + np.arange(ends[-1])], np.diff(ends[words.offsets.to_numpy()])


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each process."""
    return WordTokenizer(path)


PIECES = "piece int, start bigint, length bigint, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids and ``END_ID``, cut where they exceed ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty, which leaves the end id alone. ``piece`` counts from 0, ``start`` is the
    number of the document's ids before it, and ``ids`` are little-endian unsigned 32-bit
    numbers. Repeated rows are documents of their own. ``tokenizer`` is the path of a
    word-level file of the ``tokenizers`` library, by default from the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches):
        encoder = word_tokenizer(path)
        for batch in batches:
            for first, last, *_ in slices(batch.column("_text"), SLICE_BYTES):
                part = batch.slice(first, last - first)
                ids, counts = encoder.encode(part.column("_text"))
                ids, sizes = np.insert(ids, np.cumsum(counts), END_ID).astype("<u4"), counts + 1
                pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(sizes.size), pieces)
                numbers = np.arange(rows.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(capacity, sizes[rows] - numbers * capacity)
                offsets = np.append(0, np.cumsum(lengths * 4)).astype(np.int32)
                cut = pa.Array.from_buffers(pa.binary(), rows.size, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [part.column("doc_id").take(pa.array(rows)), pa.array(numbers.astype(np.int32)), pa.array(numbers * capacity), pa.array(lengths), cut]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECES}")


# ------------------------------------------------------------------ packing


class Places(NamedTuple):
    """Runs of places for pieces of one length, in order of length.

    The pieces from number ``first`` on (counted over all lengths) go into the sequences from
    ``sequence`` on, ``copies`` to each, side by side from ``offset``.
    """

    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_places(counts: np.ndarray, capacity: int) -> Places:
    """Places for ``counts[n]`` pieces of each length ``n`` from 1 to ``capacity``.

    All sequences with the same gap are filled at once, so the number of steps
    depends on ``capacity`` and not on the number of pieces.
    """
    left, runs, sequences = counts.tolist(), [], 0
    taken = (np.cumsum(counts) - counts).tolist()
    gaps: list[int] = []  # in rising order
    opened: dict[int, list[tuple[int, int]]] = {}  # for each gap, runs of sequences: the first, and how many

    def put(length: int, copies: int, first: int, many: int, gap: int) -> int:
        """Put ``copies`` pieces into each of ``many`` sequences; returns the gap that is left."""
        runs.append((taken[length], copies, first, capacity - gap))
        taken[length] += copies * many
        left[length] -= copies * many
        return gap - copies * length

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in opened:
                insort(gaps, gap)
            opened.setdefault(gap, []).append((first, many))

    large = [n for n in range(capacity // 3 + 1, capacity + 1) if left[n]]
    while large:
        length, partner = large[-1], bisect_right(large, capacity - large[-1]) - 1
        if partner == len(large) - 1 and left[length] == 1:
            partner -= 1  # it is no partner of itself
        if partner < 0:
            many = left[length]
            gap = put(length, 1, sequences, many, capacity)
        elif large[partner] == length:
            many = left[length] // 2
            gap = put(length, 2, sequences, many, capacity)
        else:
            many = min(left[length], left[large[partner]])
            gap = put(large[partner], 1, sequences, many, put(length, 1, sequences, many, capacity))
            if not left[large[partner]]:
                del large[partner]
        leave(gap, sequences, many)
        sequences += many
        if not left[length]:
            large.pop()

    for length in range(capacity // 3, 0, -1):
        while left[length]:
            place = bisect_left(gaps, length)
            if place < len(gaps):
                gap = gaps[place]
                first, many = opened[gap].pop()
                if not opened[gap]:
                    del opened[gap], gaps[place]
            else:  # no gap is wide enough
                gap, first, many = capacity, sequences, max(1, left[length] // (capacity // length))
                sequences += many
            copies = min(gap // length, left[length])
            filled = min(many, left[length] // copies)
            leave(put(length, copies, first, filled, gap), first, filled)
            leave(gap, first + filled, many - filled)
    runs.sort()
    return Places(*np.array(runs, np.int64).reshape(-1, 4).T)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: their places in as few sequences of ``capacity`` as the packing finds.

    ``pieces`` needs a whole-number ``length``; columns named like the two new ones are
    replaced. The pieces of a sequence follow each other from offset 0 without gaps.
    Pieces whose length is null, below 1 or above ``capacity`` get no place (nulls).
    Repeated rows are pieces of their own. ``pieces`` is read three times, so pass a written table.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    sizes = pieces.filter(fits).groupBy(F.col("length").cast("int").alias("length")).count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.collect():  # one row for each length
        counts[length] = count
    places, before = plan_places(counts, capacity), np.cumsum(counts) - counts

    # A frequent length is numbered in buckets of bounded size.
    buckets = 64 + int(counts.sum()) // BUCKET_ROWS
    row = F.struct(*columns)
    keyed = pieces.select(row.alias("row"), F.when(fits, F.col("length")).cast("int").alias("length"), F.xxhash64(row).alias("hash"))
    keyed = keyed.withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    numbered = keyed.withColumn("number", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("hash")))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.filter("length is not null").groupBy("length", "bucket").count()
    starts = starts.select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    numbered = numbered.join(starts, ["length", "bucket"], "left").select("row", "length", (F.col("earlier") + F.col("number") - 1).alias("number"))

    def run(batches):
        for batch in batches:
            lengths = batch.column("length").fill_null(0).to_numpy()
            numbers = batch.column("number").fill_null(0).to_numpy() + before[lengths]
            found = np.maximum(np.searchsorted(places.first, numbers, "right") - 1, 0)
            if places.first.size:
                past, copies = numbers - places.first[found], places.copies[found]
                sequence, offset = places.sequence[found] + past // copies, places.offset[found] + past % copies * lengths
            else:
                sequence = offset = numbers
            none = lengths == 0
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence, mask=none), pa.array(offset, mask=none)], ["row", "sequence_id", "offset"])

    schema = keyed.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(run, schema).select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces (with ``ids``) joined into the sequences that training reads."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence holds
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.filter("sequence_id is not null").groupBy("sequence_id").agg(whole.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens: where each piece went, with a checksum of its ids."""
    path = new_work_dir(spark, "packing") + "/pieces"
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return pack(spark, spark.read.parquet(path))
