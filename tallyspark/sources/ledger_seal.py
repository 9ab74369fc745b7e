"""A seal over the ledger: a hash tree by id range, kept beside it.

The chain itself can't show that its tail was removed or that a suffix was hashed anew. The seal can,
as it holds what the ledger was: a hash for each range of ids, one over each thousand of these, and one
over all. It grows with the ledger; ranges that are full never change.

Hashing a suffix anew changes every row after it, and a missing tail is missing at the end, so
comparing the last sealed range is enough to notice either. Only then are all ranges compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import has_data_files, write_once

RANGE = 1024
_SCHEMA = "range BIGINT, rows BIGINT, last_id BIGINT, hash STRING, part INT"


def _joined_hash(key: str, text: Column) -> Column:
    """SHA-256 of the group's texts in the order of ``key``; a group has few rows."""
    parts = F.transform(F.sort_array(F.collect_list(F.struct(key, text.alias("text")))), lambda p: p["text"])
    return F.sha2(F.array_join(parts, ""), 256).alias("hash")


def range_hashes(ledger: DataFrame) -> DataFrame:
    """``range, rows, last_id, hash`` for each range of 1,024 ledger ids that holds a row."""
    line = F.concat(F.col("ledger_id").cast("string"), F.lit(":"), F.coalesce("event_hash", F.lit("")), F.lit("\n"))
    counts = [F.count(F.lit(1)).alias("rows"), F.max("ledger_id").alias("last_id")]
    return ledger.groupBy(F.floor(F.col("ledger_id") / RANGE).alias("range")).agg(*counts, _joined_hash("ledger_id", line))


def seal_tree(ranges: DataFrame) -> DataFrame:
    """``level, range, rows, hash``: the range hashes, one for each 1,024 ranges, and one over everything."""
    rows = F.sum("rows").alias("rows")
    middle = ranges.groupBy(F.floor(F.col("range") / RANGE).alias("range")).agg(rows, _joined_hash("range", F.col("hash")))
    top = middle.groupBy(F.lit(0).cast("bigint").alias("range")).agg(rows, _joined_hash("range", F.col("hash")))
    levels = [nodes.select(F.lit(i + 1).alias("level"), "range", "rows", "hash") for i, nodes in enumerate((ranges, middle, top))]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


class LedgerSeal:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def ranges(self) -> DataFrame:
        """The sealed ranges, each as it was last sealed."""
        if not has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], _SCHEMA).drop("part")
        stored = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return stored.groupBy("range").agg(F.max_by(F.struct("rows", "last_id", "hash"), "part").alias("_last")).select("range", "_last.*")

    def _end(self) -> tuple[int | None, int | None]:
        """The last sealed range and ledger id."""
        return tuple(self.ranges().agg(F.max("range"), F.max("last_id")).first())

    def extend(self, ledger: DataFrame) -> None:
        """Seal what came since; reads the ledger from the last sealed range on, which may have been filled up."""
        last, _ = self._end()
        part = 0
        if last is not None:
            ledger = ledger.filter(F.col("ledger_id") >= last * RANGE)
            part = self.spark.read.schema(_SCHEMA).parquet(self.path).agg(F.max("part")).first()[0] + 1
        write_once(range_hashes(ledger), self.path, f"part={part}")

    def _compared(self, ledger: DataFrame, first: int, last_id: int) -> DataFrame:
        now = range_hashes(ledger.filter(F.col("ledger_id").between(first * RANGE, last_id))).withColumnsRenamed({"rows": "rows_now", "hash": "hash_now"})
        both = self.ranges().filter(F.col("range") >= first).join(now.drop("last_id"), "range", "full")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "rows_now")]
        return both.filter(~F.col("hash").eqNullSafe(F.col("hash_now"))).select("range", *counts)

    def changed_ranges(self, ledger: DataFrame, thorough: bool = False) -> DataFrame:
        """``range, rows, rows_now`` of each sealed range that the ledger no longer holds as it was sealed.

        Rows added since are no change. If the last sealed range is intact, neither the tail nor a suffix was touched
        and nothing else is read, unless the audit is ``thorough``; that also finds single rows edited in place.
        """
        last, last_id = self._end()
        if last is None:
            return self._compared(ledger, 0, -1)
        recent = self._compared(ledger, last, last_id)
        return self._compared(ledger, 0, last_id) if thorough or not recent.isEmpty() else recent
