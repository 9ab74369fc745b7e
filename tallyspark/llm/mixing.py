"""Mixing sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks of about equal size. With weight w,
a source's block j may not run before slot floor(j / w) and must be done by slot
ceil((j + 1) / w). Running the released block with the earliest deadline in each
slot keeps every source within one block of its share at every moment.

Weights are fractions of a period, so the schedule repeats. Only one period is
worked out, as a small table; every block then finds its slot by a join. When a
source runs out, the others go on with their weights scaled up, so every document
has a place.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 16
PERIOD = 1000
CHUNK_ROWS = 100_000


def quotas(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Whole slots of a period for each source: at least 1, in total ``period``, nearest to the weights."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    out = {s: max(1, int(x)) for s, x in exact.items()}
    while (gap := period - sum(out.values())) != 0:
        step = 1 if gap > 0 else -1
        movable = [s for s in out if out[s] + step >= 1]
        s = max(movable, key=lambda s: (step * (exact[s] - out[s]), s))
        out[s] += step
    return out


def pfair_period(slots: Mapping[str, int]) -> list[tuple[str, int]]:
    """``(source, block)`` in each slot of one period, where a source has ``slots[source]`` blocks."""
    period = sum(slots.values())
    later = [(0, s, 0) for s in sorted(slots)]
    ready, out = [], []
    for slot in range(period):
        while later and later[0][0] <= slot:
            _, s, j = heapq.heappop(later)
            # Of equal deadlines, the block whose window overlaps its successor's, and then
            # the heavier source, has less room to wait.
            deadline = -(-(j + 1) * period // slots[s])
            overlaps = (j + 1) * period % slots[s] != 0
            heapq.heappush(ready, (deadline, not overlaps, -slots[s], s, j))
        *_, s, j = heapq.heappop(ready)
        out.append((s, j))
        if j + 1 < slots[s]:
            heapq.heappush(later, ((j + 1) * period // slots[s], s, j + 1))
    return out


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float], period: int = PERIOD) -> list[tuple]:
    """``(source, first, last, quota, index, slot, period)``: where each source's blocks run.

    Block ``j`` of ``first <= j < last`` with ``(j - first) % quota == index`` runs
    in slot ``slot + (j - first) // quota * period``.
    """
    left, used, start, out = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        size = max(period, 4 * len(left))
        own = quotas({s: weights[s] for s in left}, size)
        rounds = min(-(-n // own[s]) for s, n in left.items())
        slots = pfair_period(own)
        for place, (s, j) in enumerate(slots):
            out.append((s, used[s], used[s] + min(left[s], rounds * own[s]), own[s], j, start + place, size))
        for s in list(left):
            run = min(left[s], rounds * own[s])
            used[s] += run
            left[s] -= run
            if not left[s]:
                del left[s]
        start += rounds * size
    return out


def text_size(text_col: str = "text") -> Column:
    """A text's UTF-8 bytes; null texts have none."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")


def tempered_weights(documents: DataFrame, power: float = 0.5, source_col: str = "source", text_col: str = "text") -> dict[str, float]:
    """Target weights by each source's amount of text, to a ``power``: 1 keeps the shares as they are, 0 makes all equal.

    In between, small sources get more than their share, so that they are heard from throughout. A null source has no
    name and so no weight of its own.
    """
    sizes = documents.filter(F.col(source_col).isNotNull()).groupBy(F.col(source_col).cast("string")).agg(F.sum(text_size(text_col)))
    return {source: float(max(size, 1)) ** power for source, size in sizes.collect()}  # one row for each source


def mix_sources(
    spark: SparkSession,
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``documents`` plus ``mix_block, mix_slot, mix_key``: sort by the last two to read the mixture.

    ``weights`` are the sources' target shares of text bytes, positive and of any
    sum; without them all sources weigh the same, and a source that is not named
    weighs as much as the lightest. Documents of a source come in an order given by
    a hash of the id. A null source is a source of its own; null and empty texts have
    size 0. Every row keeps its place, repeated rows too. The schedule has a
    period's rows for each time a source runs out, so sources may number hundreds.
    """
    names = [f for f in documents.columns if f not in ("mix_block", "mix_slot", "mix_key")]
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    own = [f"_column{i}" for i in range(len(names))]  # so that no name clashes
    rows = documents.select(
        *[F.col(name).alias(c) for name, c in zip(names, own)], F.col(id_col).alias("_id"), source.alias("_source"), text_size(text_col).alias("_size"), F.xxhash64(id_col).alias("mix_key")
    )
    totals = rows.groupBy("_source").agg(F.count("_size").alias("n"), F.sum("_size").alias("size")).collect()
    widest = max((r["n"] for r in totals), default=0)
    bits = max(1, (widest // CHUNK_ROWS).bit_length())
    rows = rows.withColumn("_chunk", F.shiftright("mix_key", 64 - bits))
    chunks = rows.groupBy("_source", "_chunk").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_source", "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_source", "_chunk").orderBy("mix_key", "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(chunks, ["_source", "_chunk"])
    placed = placed.withColumn("mix_block", F.floor((F.col("_start") + F.col("_before")) / F.lit(block_bytes)))

    counts = {r["_source"]: int(r["size"]) // block_bytes + 1 for r in totals}
    given = {f"={s}": float(w) for s, w in (weights or {}).items()}
    lightest = min(given.values(), default=1.0)
    plan = schedule(counts, {s: given.get(s, lightest) for s in counts})
    table = spark.createDataFrame(
        plan, "_source string, _first bigint, _last bigint, _quota bigint, _index bigint, _slot bigint, _period bigint"
    )
    phases = table.groupBy("_source", "_first", "_last", "_quota", "_period").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_index", "_slot"))), lambda x: x["_slot"]).alias("_slots")
    )
    phases = phases.groupBy("_source").agg(F.collect_list(F.struct("_first", "_last", "_quota", "_period", "_slots")).alias("_phases"))
    phase = F.filter("_phases", lambda p: (p["_first"] <= F.col("mix_block")) & (F.col("mix_block") < p["_last"]))[0]
    found = placed.join(phases, "_source").withColumn("_phase", phase)
    since = F.col("mix_block") - F.col("_phase._first")
    turn = F.expr("(mix_block - _phase._first) div _phase._quota")
    slot = F.get(F.col("_phase._slots"), (since % F.col("_phase._quota")).cast("int")) + turn * F.col("_phase._period")
    return found.select(*[F.col(c).alias(name) for name, c in zip(names, own)], "mix_block", slot.alias("mix_slot"), "mix_key")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture of all sources, each weighted by the square root of its amount of text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(spark, documents, tempered_weights(documents)).select("doc_id", "source", "mix_block", "mix_slot", "mix_key")
