"""Which execution filled which order, unit by unit and first in, first out.

The units that a trade's orders ask for lie in a row, and so do those that its executions
deliver. Every order and every execution is then a range in one of the two rows. The starts of
all ranges cut both rows into pieces that belong to one order and one execution at most, which
a single scan over the starts finds. There are no more pieces than ranges, however much they overlap.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.common import ChunkPlan, chunk_of, first_per_event, plan_chunks, running_values
from tallyspark.session import new_work_dir

KEYS = ["trade_id", "asset"]
# Starts are distinct whole numbers, so this also bounds the starts in one chunk.
CHUNK_UNITS = 1_000_000


def unit_ranges(rows: DataFrame, keys: list[str], chunk: Column) -> DataFrame:
    """``rows`` with the range of units, ``start`` to ``end`` (exclusive), that each takes of its key's in the order of ``seq``."""
    quantity = F.col("quantity").cast("decimal(20,0)")
    placed = running_values(rows, keys, ["seq"], chunk, sums={"end": quantity})
    return placed.withColumn("end", F.col("end").cast("decimal(38,0)")).withColumn("start", (F.col("end") - quantity).cast("decimal(38,0)"))


def paired_ranges(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The pieces of two tables of ``unit_ranges``: ``keys``, ``left``, ``right`` (rows as structs, null where a side has no units left) and ``quantity``.

    Both tables are read twice, so pass written ones.
    """
    # A side's entry is null where it brings no news, and has no row where its units have ended.
    row = F.struct(F.struct("*").alias("row"))
    types = {name: table.select(row.alias("v")).schema["v"].dataType for name, table in (("left", left), ("right", right))}
    starts = []
    for name, table in (("left", left), ("right", right)):
        ends = table.groupBy(*keys).agg(F.max("end").alias("at")).select(*keys, "at", F.struct(F.lit(None).cast(types[name]["row"].dataType).alias("row")).alias(name))
        starts += [table.select(*keys, F.col("start").alias("at"), row.alias(name)), ends]
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), starts)
    places = together.groupBy(*keys, "at").agg(*[F.first(name, ignorenulls=True).alias(name) for name in types])
    chunk = F.col("at") - F.col("at") % CHUNK_UNITS
    held = running_values(places, keys, ["at"], chunk, lasts={f"{name}_now": F.col(name) for name in types})
    until = F.least("left_now.row.end", "right_now.row.end")
    pieces = held.select(*keys, F.col("left_now.row").alias("left"), F.col("right_now.row").alias("right"), (until - F.col("at")).alias("quantity"))
    return pieces.filter("left is not null or right is not null")


def match_fills(orders: DataFrame, executions: DataFrame, seq_plan: ChunkPlan | None = None) -> DataFrame:
    """``order_seq, execution_seq, trade_id, asset, quantity``: the units that an order and an execution share.

    ``orders`` (approved) and ``executions`` have ``seq, event_id, trade_id, asset, quantity``. Units of a
    trade and asset are filled in the order of ``seq`` on both sides, whichever came first. Unfilled
    units have no ``execution_seq`` and units beyond all orders no ``order_seq``. Of rows with one
    event id the first counts; quantities that are null or below 1 don't. Both are read more than once;
    their ranges are written to the work area.
    """
    folder, ranges = new_work_dir(orders.sparkSession, "fills"), []
    for name, rows in (("orders", orders), ("executions", executions)):
        chunk = chunk_of(F.col("seq"), seq_plan or plan_chunks(rows, "seq"))
        counted = first_per_event(rows.filter("quantity >= 1").select("seq", "event_id", *KEYS, "quantity"))
        unit_ranges(counted, KEYS, chunk).select("seq", *KEYS, "start", "end").write.parquet(f"{folder}/{name}")
        ranges.append(orders.sparkSession.read.parquet(f"{folder}/{name}"))
    pieces = paired_ranges(*ranges, KEYS)
    return pieces.select(F.col("left.seq").alias("order_seq"), F.col("right.seq").alias("execution_seq"), *KEYS, F.col("quantity").cast("bigint").alias("quantity"))
