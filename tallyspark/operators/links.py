"""Groups of trades that are tied by ids which several of them use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """``id, group_id`` for every id in ``links`` (``a, b``); the group is its smallest id.

    Each round ties every id to the smallest one among its neighbours, and its neighbours to that
    too, so a chain gets shorter by half or more. Rounds are tables under ``folder``; a lost
    executor costs one of them. They end when no link changes.
    """
    spark, turn, seen = links.sparkSession, 0, None
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        state = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        # Larger neighbours first, then smaller ones, move to the smallest neighbour.
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = near.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        others = moved.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = others.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
    tops = links.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(tops)


def linked_trades(executions: DataFrame, settlements: DataFrame, custody: DataFrame) -> DataFrame:
    """``trade_id, group_id, trades``: the trades tied to others by an execution or settlement id that both use, over any number of steps.

    ``group_id`` is the group's smallest trade id, ``trades`` its size. Ids count in all feeds that hold them; null and
    empty ones tie nothing, and an execution's id is never one of a settlement.
    """
    uses = [(executions, "execution_id"), (settlements, "execution_id"), (settlements, "settlement_id"), (custody, "settlement_id")]
    parts = [feed.filter(F.col(name) != "").select(F.lit(name).alias("kind"), F.col(name).alias("shared"), "trade_id") for feed, name in uses]
    used = parts[0]
    for part in parts[1:]:
        used = used.unionByName(part)
    used = used.filter("trade_id is not null").distinct()
    several = used.groupBy("kind", "shared").agg(F.min("trade_id").alias("low"), F.max("trade_id").alias("high")).filter("low <> high")
    links = used.join(several, ["kind", "shared"]).select(F.col("trade_id").alias("a"), F.col("low").alias("b"))
    groups = connected_groups(links, new_work_dir(executions.sparkSession, "linked-trades"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("trades"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("trade_id"), "group_id", "trades")
