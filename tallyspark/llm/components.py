"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``: bigint); the component is its smallest id.

    Each pass hangs every node's larger neighbours, then its smaller ones, under
    the smallest neighbour, which halves the depth of what is left. Links stay
    in tables under ``folder``, so a lost executor costs one pass. The number of
    passes grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, turn = None, 0
    while True:
        path = f"{folder}/links-{turn}"
        ordered.write.parquet(path)
        ordered = spark.read.schema("a bigint, b bigint").parquet(path)
        state = tuple(ordered.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        large = (
            both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(lowest, "a")
        ordered = (
            small.filter("b <> _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
            .unionByName(lowest.select("a", F.col("_low").alias("b")))
            .distinct()
        )
    roots = ordered.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return ordered.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
