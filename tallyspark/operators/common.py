"""Small shared building blocks: shares of a total and value-range chunking.

Chunking turns a unique, ordered column (``seq``, ``ledger_id``) into
contiguous value ranges of bounded size. Ordered scans then run per
(key, chunk) instead of per key, so no single key, however hot, has to be
sorted and scanned by one task; only a small per-chunk summary crosses chunk
boundaries.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per chunk of an ordered scan. Large enough that ordinary keys
# never span two chunks, small enough that one chunk fits a task's memory.
DEFAULT_CHUNK_ROWS = 4_000_000

# Target rows per chunk where a single task sorts all rows of a chunk, whatever
# their keys: some hundred MB with payloads.
ORDERED_CHUNK_ROWS = 500_000

# Target bytes of payloads in such a chunk, for rows that are longer than usual.
ORDERED_CHUNK_BYTES = 256 * 1024**2


def with_share(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add each group's share of the total; ``counts`` is a small grouped table."""
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


class ChunkPlan(NamedTuple):
    """``chunks`` value ranges of equal ``width`` from ``origin`` on, and one more for the values on either side."""

    origin: int
    width: int
    chunks: int


def plan_chunks(df: DataFrame, column: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> ChunkPlan:
    """Ranges of an integer ``column`` that hold about ``chunk_rows`` rows each.

    Runs one aggregate job. The ranges cover all but the lowest and highest
    hundredth of a percent of the rows, so a few far-off values don't widen them.
    Any plan gives exact results (chunks only spread the work), so callers may size
    it from a cheap superset, such as the raw input's ``seq``.
    """
    row = df.agg(F.count(column).alias("n"), F.percentile_approx(column, [0.0001, 0.9999], 100_000).alias("ends")).first()
    if not row["n"]:
        return ChunkPlan(0, 1, 1)
    low, high = (int(end) for end in row["ends"])
    chunks = math.ceil(row["n"] / max(1, chunk_rows))
    return ChunkPlan(low, math.ceil((high - low + 1) / chunks), chunks)


def chunk_of(column: Column, plan: ChunkPlan) -> Column:
    """Chunk number of a value, from -1 to ``plan.chunks``; rises with the value."""
    past, width = (column - F.lit(plan.origin)).cast("decimal(20,0)"), F.lit(plan.width)
    number = ((past - F.pmod(past, width.cast("decimal(20,0)"))) / width).cast("bigint")
    return F.when(column.isNotNull(), F.greatest(F.lit(-1), F.least(number, F.lit(plan.chunks)))).cast("bigint")


def dense_rank_by(
    df: DataFrame,
    order_col: str,
    rank_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    plan: ChunkPlan | None = None,
    ties: tuple[str, ...] = (),
) -> DataFrame:
    """Add a dense 1-based rank over a unique ordering column, computed in parallel.

    Where the column isn't unique, ``ties`` names further columns that make it so.

    Rows are ranked within value-range chunks; each chunk's offset is the
    running count of earlier chunks, taken from a table of one row per chunk.
    That table's size is bounded by the number of chunks, so broadcasting it
    is safe, and no global window moves all rows to one task.
    """
    plan = plan or plan_chunks(df, order_col, chunk_rows)
    chunked = df.withColumn("_chunk", chunk_of(F.col(order_col), plan))
    counts = chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_chunk",
        (F.sum("_n").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy("_chunk").orderBy(order_col, *ties))
    ranked = chunked.withColumn("_within", within).join(F.broadcast(offsets), "_chunk")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_within")).cast("bigint")).drop(
        "_chunk", "_within", "_offset"
    )


def running_last(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    value: Column,
    out: str,
    chunk: Column,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` up to each row, per ``key`` in ``order_cols`` order.

    The scan is two-level: a running window per (key, ``chunk``) and, for rows
    whose chunk has no value yet, the last value of the key's earlier chunks
    from a one-row-per-chunk summary. A hot key is spread over as many tasks
    as it has chunks.
    """
    chunked = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = chunked.withColumn(out, F.last(value, ignorenulls=True).over(w))
    ordering = F.struct(*[F.col(c) for c in order_cols])
    summary = running.groupBy(key, "_chunk").agg(F.max_by(out, ordering).alias("_v"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(key, "_chunk", F.last("_v", ignorenulls=True).over(before).alias("_prior"))
    joined = running.join(prior, [key, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_prior"))).drop("_chunk", "_prior")


def running_values(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    chunk: Column,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and last non-null values up to each row, per ``keys`` in the order of ``order_cols``.

    ``chunk`` numbers runs of bounded size that follow each other in that order. Each
    is scanned apart and then takes on what the key's earlier ones come to, so a hot key
    is spread over as many tasks as it has chunks. ``df`` is read twice. Null keys are a key.
    """
    sums, lasts = sums or {}, lasts or {}
    chunked = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {n: F.sum(v).over(inside) for n, v in sums.items()} | {n: F.last(v, ignorenulls=True).over(inside) for n, v in lasts.items()}
    place = F.struct(*order_cols)
    whole = {n: F.sum(v) for n, v in sums.items()} | {n: F.max_by(v, F.when(v.isNotNull(), place)) for n, v in lasts.items()}
    chunks = chunked.groupBy(*keys, "_chunk").agg(*[v.alias(n) for n, v in whole.items()])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = {n: F.sum(n).over(earlier) for n in sums} | {n: F.last(n, ignorenulls=True).over(earlier) for n in lasts}
    names = [*keys, "_chunk"]
    known = chunks.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(names)], *[v.alias(f"_before_{n}") for n, v in before.items()])
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(names)])
    joined = chunked.withColumns(running).join(known, same)
    both = {n: F.col(n) + F.coalesce(f"_before_{n}", F.lit(0)) for n in sums} | {n: F.coalesce(n, f"_before_{n}") for n in lasts}
    return joined.withColumns(both).select(*df.columns, *both)


def first_per_event(rows: DataFrame, *keys: str) -> DataFrame:
    """Of rows with the same ``event_id`` (and ``keys``) only the first to arrive by ``seq``; rows without an id all stay."""
    own = F.when(F.col("event_id").isNull(), F.col("seq")).alias("_own")
    return rows.groupBy(*keys, "event_id", own).agg(F.min_by(F.struct(*rows.columns), "seq").alias("_first")).select("_first.*")


def with_previous(
    df: DataFrame,
    order_col: str,
    columns: list[str],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    plan: ChunkPlan | None = None,
) -> DataFrame:
    """Add ``prev_<col>`` for each column: its value on the row with the next lower ``order_col``.

    ``order_col`` must be unique. Rows are lagged within value-range chunks; a
    table of one row per chunk (bounded by the chunk count, so broadcast)
    carries each chunk's last row into the next chunk's first row. The lowest
    row gets nulls.
    """
    plan = plan or plan_chunks(df, order_col, chunk_rows)
    chunked = df.withColumn("_chunk", chunk_of(F.col(order_col), plan))
    w = Window.partitionBy("_chunk").orderBy(order_col)
    within = chunked.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in columns],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    carry = (
        chunked.groupBy("_chunk")
        .agg(F.max_by(F.struct(*columns), F.col(order_col)).alias("_last"))
        .select("_chunk", F.lag("_last").over(Window.orderBy("_chunk")).alias("_carry"))
    )
    joined = within.join(F.broadcast(carry), "_chunk")
    previous = [
        F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in columns
    ]
    return joined.select(*df.columns, *previous)
