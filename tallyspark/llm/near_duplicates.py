"""Near-duplicate documents: MinHash bands, odd-sketch checks, confirmation on full shingle sets.

1. One pass over the texts gives each document its number of distinct word
   shingles, a 128-bit signature of the set, band keys of its MinHash samples
   and an odd sketch: a bitmap in which every sample flips one bit. Samples on
   which two documents agree cancel out, so the population count of the XOR of
   two sketches tells how many samples differ, most precisely at high similarity.
2. Documents with equal sets form one class, represented by its smallest id.
3. Classes that share a band key are compared by odd sketch. Those that may
   reach the wanted similarity are tied into clusters.
4. Within a cluster, links are confirmed on the full shingle sets, and linked
   classes form components.

Hot bands and clusters are compared in pairs of bounded blocks, and only links
that join something new leave a task, so no group has to fit in one task and
no group's pairs are written out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.blocks import block_pairs, map_tasks, matrix, spanning_links
from tallyspark.llm.components import connected_components
from tallyspark.llm.textbytes import Words, buffers, mix, seeds, shingles, slices, text_bytes
from tallyspark.session import new_work_dir

SAMPLES = 128  # MinHash samples, all in the odd sketch
BANDS, BAND_SAMPLES = 16, 4  # a pair at similarity 0.85 shares no band once in 140,000 times
ALL_BANDS = SAMPLES // BAND_SAMPLES  # for less than 0.85; a pair at 0.80 shares none once in 20 million times
SKETCH_BITS = 512
LINK = "a bigint, b bigint"
BITMAP_BITS = 1 << 15  # of Spark's bitmap functions
MARKS = BITMAP_BITS << 10


def shingle_sets(column: pa.Array, shingle_words: int):
    """``(first, last, values, offsets)`` of the texts' shingle sets, slice by slice."""
    for first, last, data, offsets in slices(column):
        words = Words(data, offsets)
        yield first, last, *shingles(words.hashes(), words.first, shingle_words)


def sketch(values: np.ndarray, offsets: np.ndarray, count: int = BANDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures (n x 2), band keys (n x count) and odd sketches of non-empty sets."""
    starts = offsets[:-1]
    signature = np.stack([np.add.reduceat(mix(values), starts), np.add.reduceat(mix(values + seeds(1)[0]), starts)], 1)
    samples = np.stack([np.minimum.reduceat(values * factor, starts) for factor in seeds(SAMPLES)], 1)
    bands = np.repeat(np.arange(count, dtype=np.uint64)[None, :], starts.size, 0)
    for k in range(BAND_SAMPLES):
        bands = mix(bands + samples[:, k : count * BAND_SAMPLES : BAND_SAMPLES])
    bits = mix(samples + seeds(SAMPLES, 500)) % np.uint64(SKETCH_BITS)
    odd = np.zeros((starts.size, SKETCH_BITS // 64), np.uint64)
    rows = np.arange(starts.size)
    for place in bits.T:
        odd[rows, place >> np.uint64(6)] ^= np.uint64(1) << (place & np.uint64(63))
    return signature, bands, odd


def most_differing_bits(threshold: float) -> int:
    """Set bits that the XOR of two sketches has at most, but for one pair in a million, at ``threshold``."""
    unequal = SAMPLES * (1 - threshold) + 5 * math.sqrt(SAMPLES * threshold * (1 - threshold))
    expected = SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** (2 * unequal)) / 2
    return math.ceil(expected + 2 * math.sqrt(expected) * math.sqrt(1 - expected / SKETCH_BITS))


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), flat)


def document_sketches(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, bands: int = BANDS) -> DataFrame:
    """Per row: ``doc_id, n_shingles``, and for non-empty sets ``sig_a, sig_b, bands, odd``."""

    def run(batches):
        for batch in batches:
            for first, last, values, offsets in shingle_sets(batch.column("text"), shingle_words):
                sizes = np.diff(offsets)
                for full in (True, False):
                    rows = np.flatnonzero((sizes > 0) == full)
                    if not rows.size:
                        continue
                    ids = batch.column("doc_id").slice(first, last - first).take(pa.array(rows))
                    if full:
                        signature, keys, odd = sketch(values, np.append(offsets[rows], offsets[-1]), bands)
                        more = [pa.array(signature[:, 0].view(np.int64)), pa.array(signature[:, 1].view(np.int64)), _lists(keys), _lists(odd)]
                    else:
                        many = pa.list_(pa.int64())
                        more = [pa.nulls(rows.size, kind) for kind in (pa.int64(), pa.int64(), many, many)]
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(sizes[rows]), *more], ["doc_id", "n_shingles", "sig_a", "sig_b", "bands", "odd"]
                    )

    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), text_bytes(text_col).alias("text"))
    return texts.mapInArrow(
        run, "doc_id bigint, n_shingles bigint, sig_a bigint, sig_b bigint, bands array<bigint>, odd array<bigint>"
    )


def _links(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def sketch_links(classes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Links ``a, b`` that tie together all classes of a shared band that may reach ``threshold``."""
    most = most_differing_bits(threshold)

    def compare(table, edges):
        ids = table.column("doc_id").to_numpy()
        odd = matrix(table.column("odd"), np.int64).view(np.uint64)
        sizes, found = np.diff(edges), []
        pairs = edges[:-1][sizes == 2]
        near = np.bitwise_count(odd[pairs] ^ odd[pairs + 1]).sum(1) <= most
        found += [(i, i + 1) for i in pairs[near].tolist()]
        for a, b in zip(edges[:-1][sizes > 2].tolist(), edges[1:][sizes > 2].tolist()):
            own = odd[a:b]
            for i, j in spanning_links(b - a, lambda i, rest: np.bitwise_count(own[rest] ^ own[i]).sum(1) <= most):
                found.append((a + i, a + j))
        yield _links(ids, found)

    banded = classes.select("doc_id", "odd", F.explode("bands").alias("band"))
    return map_tasks(block_pairs(banded, "band", "doc_id", block_rows), compare, LINK)


def confirmed_links(
    members: DataFrame, percent: int, shingle_words: int, block_rows: int, block_bytes: int
) -> DataFrame:
    """Links that connect what is linked in each ``cluster`` of ``members`` (``cluster, doc_id, text``).

    Two texts link when ``100 * |A & B| >= percent * |A | B|`` on their full shingle sets.
    """

    def compare(table, edges):
        ids, texts = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
        found = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            parts = list(shingle_sets(texts.slice(a, b - a), shingle_words))
            sizes = np.concatenate([np.diff(offsets) for *_, offsets in parts])
            distinct, numbers = np.unique(np.concatenate([values for _, _, values, _ in parts]), return_inverse=True)
            starts, marked = np.concatenate([[0], np.cumsum(sizes)]), np.zeros(distinct.size, bool)

            def linked(i, rest):
                fit = (100 * sizes[rest] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[rest])
                out, near = np.zeros(rest.size, bool), rest[fit]
                own = numbers[starts[i] : starts[i + 1]]
                marked[own] = True
                common = np.array([np.count_nonzero(marked[numbers[starts[j] : starts[j + 1]]]) for j in near], np.int64)
                marked[own] = False
                out[fit] = 100 * common >= percent * (sizes[i] + sizes[near] - common)
                return out

            found += [(a + i, a + j) for i, j in spanning_links(b - a, linked)]
        yield _links(ids, found)

    dealt = block_pairs(members, "cluster", "doc_id", block_rows, F.length("text"), block_bytes)
    return map_tasks(dealt, compare, LINK)


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose ``doc_id`` is in ``wanted``, and the few others whose id has the same hash.

    It keeps texts that a join would drop from being shuffled for it. The hashes
    are marked in a bitmap of 4 MB, dealt over 1,024 rows, whatever the number of
    ids; the more ids it marks, the fewer rows it can leave out.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    part, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    marks = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return rows.join(F.broadcast(marks), (part == F.col("_part")) & marked, "left_semi")


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    percent: int = 85,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 512,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two documents
    link when their sets of distinct ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the document that has it.

    Null and blank texts have no shingles and link with nothing. Shorter texts
    count as one shingle. Repeated rows get equal results. Rows without an id
    are compared with nothing: component null, kept. Other columns play no part.
    An empty table gives an empty result.
    """
    folder = new_work_dir(spark, "near-duplicates")
    bands = BANDS if percent >= 85 else ALL_BANDS
    document_sketches(documents, id_col, text_col, shingle_words, bands).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    named = sketches.filter("sig_a is not null and doc_id is not null")
    classes = named.groupBy("sig_a", "sig_b").agg(F.min("doc_id").alias("class_id"))
    chosen = (
        named.join(classes.select(F.col("class_id").alias("doc_id"), "sig_a", "sig_b"), ["doc_id", "sig_a", "sig_b"], "semi")
        .select("doc_id", "bands", "odd")
        .dropDuplicates(["doc_id", "bands"])
    )
    clusters = connected_components(sketch_links(chosen, percent / 100, block_rows), f"{folder}/clusters")
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    texts = likely_among(texts, clusters.select(F.col("id").alias("doc_id"))).select("doc_id", text_bytes("text").alias("text"))
    members = texts.join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    links = confirmed_links(members, percent, shingle_words, block_rows, block_bytes)
    components = connected_components(links, f"{folder}/components")

    labelled = classes.join(components, F.col("class_id") == F.col("id"), "left").select(
        "sig_a", "sig_b", F.coalesce("component", "class_id").alias("component_id")
    )
    joined = sketches.join(labelled, ["sig_a", "sig_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, at 85 % similarity on five-word shingles."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
