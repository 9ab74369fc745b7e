"""Comparing the members of groups in bounded tasks, whatever a group's size.

A group's rows are dealt into blocks of bounded size, and each pair of blocks
is one task. A task sees two blocks at most, every two members of a group meet
in exactly one task, and small groups are one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_KEYS = ("group", "low", "high")


def block_pairs(
    members: DataFrame, group: str, identity: str, block_rows: int, weight: Column | None = None, block_weight: int = 1
) -> DataFrame:
    """``members`` of groups of two rows or more, once for each task they take part in.

    Adds ``group``, ``low`` and ``high``, which name the task, and ``block``, the
    row's own block. A block holds about ``block_rows`` rows and, if ``weight``
    is given, about ``block_weight`` of its sum.
    """
    heavy = F.sum(weight) / F.lit(block_weight) if weight is not None else F.lit(0.0)
    sizes = (
        members.groupBy(F.col(group).alias("group"))
        .agg(F.count(F.lit(1)).alias("_rows"), heavy.alias("_heavy"))
        .filter("_rows > 1")
        .select("group", F.ceil(F.greatest(F.col("_rows") / F.lit(block_rows), "_heavy", F.lit(1.0))).cast("int").alias("_blocks"))
    )
    dealt = members.withColumnRenamed(group, "group").join(sizes, "group")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(identity), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop(
        "_blocks", "_other"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``keys``, with the offsets of the groups."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        edges = _edges(table, keys)
        if edges.size > 2:
            yield table.slice(0, edges[-2]).combine_chunks(), edges[:-1]
            rest = table.slice(edges[-2])
        else:
            rest = table
    if rest is not None:
        yield rest.combine_chunks(), _edges(rest, keys)


def _edges(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    changed = np.zeros(table.num_rows - 1, bool)
    for key in keys:
        column = table.column(key).combine_chunks()
        changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def map_tasks(
    dealt: DataFrame, work: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``work(table, offsets)`` over the tasks of :func:`block_pairs`, many small tasks at a time."""

    def run(batches):
        for table, edges in whole_groups(batches, TASK_KEYS):
            yield from work(table, edges)

    return dealt.repartition(*TASK_KEYS).sortWithinPartitions(*TASK_KEYS).mapInArrow(run, schema)


def matrix(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """A column of lists of one length as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype, copy=False).reshape(len(column), -1)


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is connected among ``count`` members, one for each member but a group's first.

    ``linked(i, others)`` tells which of ``others`` member ``i`` links with. Each
    member is compared only with those not yet reached, which loses no connection.
    """
    left, found = np.arange(count), []
    while left.size:
        queue, left = [int(left[0])], left[1:]
        while queue and left.size:
            i = queue.pop()
            hit = linked(i, left)
            near = left[hit]
            found += [(i, int(j)) for j in near]
            queue += near.tolist()
            left = left[~hit]
    return found
