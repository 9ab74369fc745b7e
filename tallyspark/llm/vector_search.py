"""Exact top-k search by inner product over KD-trees, one per shard.

Each shard's vectors are split at medians of their widest dimension into leaves
with tight bounding boxes. The largest inner product that a box allows orders a
query's visits to the leaves; they end once no box can beat the k-th best score
so far. A query first visits its home shard, and its k-th score there travels with
it to the others, where it prunes from the start.

Queries stream past the trees, so a task holds one shard and one batch of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.blocks import matrix
from tallyspark.session import new_work_dir

SHARD_ROWS = 16_384
LEAF_ROWS = 256
HITS = "query_id bigint, vec_id bigint, score double"


class KDTree:
    """Leaves of at most ``LEAF_ROWS`` vectors with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.leaves, waiting = [], [np.arange(ids.size)]
        while waiting:
            rows = waiting.pop()
            own = vectors[rows]
            low, high = own.min(0), own.max(0)
            if rows.size <= leaf_rows:
                self.leaves.append((ids[rows], own, low, high))
                continue
            split = np.argpartition(own[:, np.argmax(high - low)], rows.size // 2)
            waiting += [rows[split[: rows.size // 2]], rows[split[rows.size // 2 :]]]
        self.low, self.high = (np.stack([leaf[i] for leaf in self.leaves]) for i in (2, 3))

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """``(query row, vector id, score)`` of each query's ``k`` best, none below ``floor``; ties to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, 1)
        kth = floor.astype(float).copy()
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        active = np.arange(ids.size)
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            active, leaf = (x[bounds[active, leaf] >= kth[active]] for x in (active, leaf))
            if not active.size:
                break
            found = [best]
            for number in np.unique(leaf):
                rows = active[leaf == number]
                own_ids, vectors, *_ = self.leaves[number]
                scores = queries[rows] @ vectors.T
                i, j = np.nonzero((scores >= kth[rows][:, None]) & (own_ids[None, :] != ids[rows][:, None]))
                found.append((rows[i], own_ids[j], scores[i, j]))
            best = top_k(*(np.concatenate(x) for x in zip(*found)), k)
            rows, counts = np.unique(best[0], return_counts=True)
            full = counts == k
            kth[rows[full]] = best[2][np.cumsum(counts)[full] - 1]
        return best


def top_k(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, best first, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if rows.size else np.empty(0, int)
    place = np.arange(rows.size) - np.repeat(starts, np.diff(np.append(starts, rows.size)))
    return rows[place < k], ids[place < k], scores[place < k]


def _visit(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search the trees of ``shards`` (``shard, id, vector``) for the ``queries`` sent to them (with ``floor``)."""

    def run(batches):
        shard, parts, tree = None, [], None
        for batch in batches:
            keys = list(zip(batch.column("shard").to_pylist(), batch.column("asks").to_pylist()))
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]] + [len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                own, asks = batch.slice(a, b - a), keys[a][1]
                if keys[a][0] != shard:
                    shard, parts, tree = keys[a][0], [], None
                ids, vectors = own.column("id").to_numpy(), matrix(own.column("vector"), float)
                if not asks:
                    parts.append((ids, vectors))
                    continue
                if tree is None and parts:
                    tree, parts = KDTree(*(np.concatenate(x) for x in zip(*parts))), []
                for i in range(0, ids.size if tree else 0, 1024):
                    part = slice(i, i + 1024)
                    rows, found, scores = tree.search(ids[part], vectors[part], own.column("floor").to_numpy()[part], k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][rows]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    stored = shards.select("shard", F.lit(False).alias("asks"), "id", "vector", F.lit(0.0).alias("floor"))
    asked = queries.select("shard", F.lit(True).alias("asks"), "id", "vector", "floor")
    return stored.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(run, HITS)


def usable(column) -> F.Column:
    """Whether a vector is there, not empty, and has only finite components."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``id`` and ``vector`` (array<double>). A
    query is compared with every vector of its length but those with its own id;
    ties go to the smaller id. Vectors that are null, empty or hold null or
    non-finite components, and rows without an id, take no part. Repeated rows
    count once. Scores of whole-number components are exact below 2**53.
    """
    folder = new_work_dir(spark, "vector-search")
    stored = vectors.filter(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", "vector").distinct()
    sizes = {r[0]: r[1] for r in stored.groupBy(F.size("vector")).count().collect()}
    counts = F.lit(1)
    for length, rows in sizes.items():
        counts = F.when(F.size("vector") == length, -(-rows // shard_rows)).otherwise(counts)
    home = F.concat_ws("/", F.size("vector"), F.pmod(F.xxhash64("id"), counts))
    shards = stored.withColumn("shard", home)
    asked = queries.filter(usable(F.col("vector")) & F.col("id").isNotNull()).select("id", "vector").distinct()
    _visit(shards, asked.withColumns({"shard": home, "floor": F.lit(float("-inf"))}), k).write.parquet(f"{folder}/home")
    at_home = spark.read.schema(HITS).parquet(f"{folder}/home")
    kth = at_home.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("score") >= k, F.min("score")).alias("_kth"))
    sent = (
        asked.join(kth, "id", "left")
        .withColumns({"_home": home, "floor": F.coalesce("_kth", F.lit(float("-inf"))), "_n": F.explode(F.sequence(F.lit(0), counts - 1))})
        .withColumn("shard", F.concat_ws("/", F.size("vector"), "_n"))
        .filter("shard <> _home")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = at_home.unionByName(_visit(shards, sent, k)).distinct().withColumn("rank", F.row_number().over(best))
    return hits.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of components scaled to whole numbers."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = table.filter(usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = nearest(spark, vectors, vectors.filter("id % 20 = 0"))
    return found.withColumn("score", F.col("score").cast("bigint"))
