"""Near-duplicate embeddings by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Vectors that point the same way have nearly the same pivots near them. Inverted
lists from pivots to vectors bring together vectors of one label that share
pivots; those that share enough are compared by cosine. Lists are walked in pairs
of bounded blocks, and a pair counts only in the list of its first shared pivot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.blocks import block_pairs, map_tasks, matrix, spanning_links
from tallyspark.llm.components import connected_components
from tallyspark.llm.vector_search import usable
from tallyspark.session import new_work_dir

PIVOTS = 256  # reference vectors, at most; chosen by a hash of the vector among those that lie apart
CANDIDATES = 8  # vectors looked at for each pivot
APART = 0.8  # cosine that two pivots stay below
NEAREST = 12  # pivots that describe a vector
SHARED = 2  # pivots that two vectors must share to be compared


def nearest_pivots(units: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(units @ pivots.T), 1, kind="stable")[:, :count]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, first by their largest component so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pivots_apart(units: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of ``units`` that are not close to one taken before.

    A large cluster so gives one pivot. With many, its members' nearest pivots would
    all lie inside it, in an order that is mostly noise, and links would be missed.
    """
    left, taken = np.ones(len(units), bool), []
    while len(taken) < count and left.any():
        taken.append(int(left.argmax()))
        left &= units @ units[taken[-1]] < APART
        left[taken[-1]] = False
    return units[taken]


def duplicate_embeddings(
    spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, pivots: int = PIVOTS, block_rows: int = 512
) -> DataFrame:
    """One row per row of ``vectors`` (``id, vector, label``): ``vec_id, n_links, component_id, kept``.

    Vectors of one label link at a cosine of ``threshold`` or more. ``n_links``
    counts the other vectors linked directly; ``component_id`` is the smallest
    id reachable. Rows without a label and vectors that are null, zero, empty or
    hold null or non-finite components link with nothing. Rows without an id
    get a null component and are kept. Equal vectors are compared once. Vectors
    of another length than most have none in common with them.
    """
    folder = new_work_dir(spark, "embedding-duplicates")
    vectors = vectors.select("id", "vector", "label")
    sound = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    sound_rows = vectors.filter(sound).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    classes = sound_rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    chosen = classes.select("vector").orderBy(F.xxhash64("vector")).limit(CANDIDATES * pivots).collect()
    points: dict[int, np.ndarray] = {}
    for length in {len(r[0]) for r in chosen}:
        points[length] = pivots_apart(unit(np.array([r[0] for r in chosen if len(r[0]) == length], float)), pivots)

    def describe(batches):
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == length))
                own = unit(matrix(rows.column("vector"), float))
                near = np.full((own.shape[0], NEAREST), -1)
                if length in points:
                    found = nearest_pivots(own, points[length])
                    near[:, : found.shape[1]] = found
                lists = [
                    pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                    for x in (own, near.astype(np.int32))
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("copies"), rows.column("label").cast(pa.string()), *lists], ["id", "copies", "label", "unit", "near"]
                )

    described = classes.withColumn("label", F.col("label").cast("string")).mapInArrow(
        describe, "id bigint, copies bigint, label string, unit array<double>, near array<int>"
    )
    listed = described.withColumn("pivot", F.explode(F.array_distinct("near"))).withColumn(
        "list", F.concat_ws("/", F.size("unit"), "pivot", "label")
    )

    def compare(table, edges):
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        near, block = matrix(table.column("near"), np.int64), table.column("block").to_numpy()
        pivot, units = table.column("pivot").to_numpy(), table.column("unit").combine_chunks()
        high, low = table.column("high").to_numpy(), table.column("low").to_numpy()
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            present = np.zeros((b - a, pivots + 1), np.float32)
            np.put_along_axis(present, near[a:b], 1, 1)
            before = present[:, : pivot[a]]  # vectors with few pivots share number -1, the last
            own = matrix(units.slice(a, b - a), float)
            linked = (present @ present.T >= min(SHARED, len(set(near[a].tolist())))) & (before @ before.T == 0)
            linked &= own @ own.T >= threshold
            if low[a] != high[a]:
                linked &= block[a:b, None] != block[None, a:b]
            np.fill_diagonal(linked, False)
            counts = linked @ copies[a:b]
            rows = np.flatnonzero(counts)
            pairs = np.array(spanning_links(rows.size, lambda i, rest: linked[rows[i], rows[rest]]), np.int64).reshape(-1, 2)
            own_ids = ids[a:b][rows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([own_ids, own_ids[pairs[:, 0]]])),
                    pa.array([*[None] * rows.size, *own_ids[pairs[:, 1]].tolist()], pa.int64()),
                    pa.array(np.concatenate([counts[rows], np.zeros(len(pairs), np.int64)])),
                ],
                ["a", "b", "n"],
            )

    map_tasks(block_pairs(listed, "list", "id", block_rows), compare, "a bigint, b bigint, n bigint").write.parquet(f"{folder}/links")
    links = spark.read.schema("a bigint, b bigint, n bigint").parquet(f"{folder}/links")
    components = connected_components(links.filter("b is not null").select("a", "b"), f"{folder}/components")
    counts = links.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = (
        classes.join(counts, "id", "left")
        .join(components, "id", "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    )
    keyed = vectors.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x + F.lit(0.0))))
    joined = keyed.join(known, ["label", "vector"], "left")
    return joined.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all embeddings of equal labels at a cosine of 0.93 or more."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    return duplicate_embeddings(spark, vectors)
