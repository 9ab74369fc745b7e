"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Rows are compared by inner product, exactly, with a vertical scan. A block stores its
vectors by dimension. For each anchor the dimensions are read in the order of its own
components' magnitude, largest first. After every step, the smallest and largest values of the
dimensions still unread bound each candidate's final score, and candidates leave that can't
reach the scores asked for, or that enough others are sure to beat. Few are left when the
last dimensions are read.

The positives come from blocks of the anchor's label. The scores that a negative may have
follow from them, so a second scan, over all blocks, looks for these only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.blocks import matrix
from tallyspark.llm.vector_search import usable
from tallyspark.session import new_work_dir

BLOCK_ROWS = 32_768
FIRST_DIMENSIONS = 8


class Block:
    """Vectors stored by dimension, with each dimension's smallest and largest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def best(self, anchor: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``k`` rows with the highest scores in it, and these scores; ties to smaller ids."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        least_rest, most_rest = (np.append(np.cumsum(f(*ends)[::-1])[::-1], 0) for f in (np.minimum, np.maximum))
        scores, done, step = np.zeros(rows.size), 0, FIRST_DIMENSIONS
        while done < order.size and rows.size:
            read = order[done : done + step]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, rows)]
            done, step = done + read.size, 2 * step
            least, most = scores + least_rest[done], scores + most_rest[done]
            useful = np.zeros(rows.size, bool)
            for low, high in windows:
                possible = (most >= low) & (least <= high)
                sure = least[(least >= low) & (most <= high)]
                if sure.size >= k:
                    possible &= most >= np.partition(sure, sure.size - k)[sure.size - k]
                useful |= possible
            rows, scores = rows[useful], scores[useful]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            found.append((self.ids[rows[inside]], scores[inside]))
        return found


def _scan(stored: DataFrame, asked: DataFrame, find: Callable[[Block, dict], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``find`` gives for each anchor in ``asked`` and the block it is sent to (``block``).

    A task holds one block at a time and reads the anchors past it.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        name, parts, block = None, [], None
        for batch in batches:
            keys = list(zip(batch.column("block").to_pylist(), batch.column("asks").to_pylist()))
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]] + [len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                own, vectors = batch.slice(a, b - a), matrix(batch.column("vector").slice(a, b - a), float)
                if keys[a][0] != name:
                    name, parts, block = keys[a][0], [], None
                if not keys[a][1]:
                    parts.append((own.column("id").to_numpy(), own.column("label").to_numpy(zero_copy_only=False), vectors))
                    continue
                if block is None and parts:
                    block, parts = Block(*(np.concatenate(x) for x in zip(*parts))), []
                if block is None:
                    continue
                asks = zip(own.column("id").to_pylist(), own.column("label").to_pylist(), own.column("positives").to_pylist(), vectors)
                found = [row for ask in asks for row in find(block, dict(zip(("id", "label", "positives", "vector"), ask)))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    none = F.lit(None).cast("array<struct<id: bigint, score: double>>")
    rows = stored.select("block", F.lit(False).alias("asks"), "id", "label", "vector", none.alias("positives"))
    both = rows.unionByName(asked.select("block", F.lit(True).alias("asks"), "id", "label", "vector", "positives"))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)


def _first(found: DataFrame, by: list[str], score: str, identity: str, k: int) -> DataFrame:
    """The ``k`` highest scores for each key, with their ``rank``; ties to smaller ids."""
    best = Window.partitionBy(*by).orderBy(F.desc(score), identity)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``vectors`` and ``anchors`` have ``id``, ``label`` and ``vector`` (array<double>); other columns are ignored.
    An anchor's positives are the rows of its label with the highest inner products; a positive's
    negatives are the highest-scoring rows of other labels whose score lies between the two
    ``percent`` of the positive's. Ties go to smaller ids, and there may be fewer than asked for.
    A row is never compared with its own id or with vectors of another length. Rows with a null
    id or label, or a vector that is null, empty or holds null or non-finite components, take no
    part; repeated rows count once. Scores of whole-number components are exact below 2**46.
    """
    folder, sound = new_work_dir(spark, "hard-negatives"), usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull()
    for name, table in (("vectors", vectors), ("anchors", anchors)):
        table.filter(sound).select("id", "label", "vector", F.size("vector").alias("width")).distinct().write.parquet(f"{folder}/{name}")
    stored, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/anchors")

    def blocks(count) -> F.Column:
        return F.ceil(count / F.lit(block_rows)).cast("int")

    def every(count) -> F.Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    def find_positives(block, ask):
        rows = np.flatnonzero(block.ids != ask["id"])
        for ids, scores in block.best(ask["vector"], rows, [(-np.inf, np.inf)], positives):
            yield from ((ask["id"], i, s) for i, s in zip(ids.tolist(), scores.tolist()))

    def find_negatives(block, ask):
        rows = np.flatnonzero((block.ids != ask["id"]) & (block.labels != ask["label"]))
        # Times 100, so that whole numbers are compared as such.
        windows = [tuple(p * positive["score"] for p in percent) for positive in ask["positives"]]
        for positive, (ids, scores) in zip(ask["positives"], block.best(100 * ask["vector"], rows, windows, negatives)):
            yield from ((ask["id"], positive["id"], i, positive["score"], s / 100) for i, s in zip(ids.tolist(), scores.tolist()))

    own = stored.groupBy("width", "label").agg(blocks(F.count(F.lit(1))).alias("blocks"))
    name = lambda number: F.concat_ws("/", "width", F.col("label").cast("string"), number)
    by_label = stored.join(own, ["width", "label"]).withColumn("block", name(F.pmod(F.xxhash64("id"), "blocks")))
    sent = asked.join(own, ["width", "label"]).withColumn("number", every(F.col("blocks"))).withColumn("block", name(F.col("number")))
    near = _scan(by_label, sent.withColumn("positives", F.lit(None)), find_positives, "anchor_id bigint, id bigint, score double")
    _first(near, ["anchor_id"], "score", "id", positives).write.parquet(f"{folder}/positives")

    chosen = spark.read.parquet(f"{folder}/positives").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    count = blocks(F.lit(max(1, stored.count())))
    mixed = stored.withColumn("block", F.concat_ws("/", "width", F.pmod(F.xxhash64("id"), count)))
    sent = asked.join(chosen, "id").withColumn("number", every(count)).withColumn("block", F.concat_ws("/", "width", "number"))
    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score double, negative_score double"
    found = _first(_scan(mixed, sent, find_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth of the ``embeddings``, by components scaled to whole numbers.

    Every seventh row gets the next label first: label noise, which mining has to live with.
    """
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    found = hard_negatives(spark, vectors, vectors.filter("id % 50 = 0"))
    return found.withColumns({c: F.col(c).cast("bigint") for c in ("positive_score", "negative_score")})
