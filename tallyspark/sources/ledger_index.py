"""Which ledger files may hold an event id, kept beside a ledger that is too large to read for each batch.

For every ledger file the index has a 64-bit mark of each event id in it, in folders by hash
bucket. A batch reads the buckets of its own ids, opens only the ledger files whose marks match, and
confirms the ids there exactly. Growing ledgers add files, and only these are indexed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.session import has_data_files, write_once

# Files are listed in a bucket of their own, so that a file without rows counts as indexed too.
_FILES = -1
_SCHEMA = "mark BIGINT, file STRING, part INT, bucket INT"


class EventIdIndex:
    """An index in the folder ``path``. The number of ``buckets`` stays the same for good."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _marks(self, event_id: str = "event_id") -> list[Column]:
        mark = F.xxhash64(event_id)
        return [mark.alias("mark"), F.pmod(mark, F.lit(self.buckets)).cast("int").alias("bucket")]

    def _read(self) -> DataFrame:
        if not has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def extend(self, ledger: DataFrame) -> int:
        """Index the files of ``ledger`` (read straight from its files) that the index lacks; returns how many."""
        known = {(r.file, r.part) for r in self._read().filter(F.col("bucket") == _FILES).select("file", "part").collect()}
        new = sorted(set(ledger.inputFiles()) - {file for file, _ in known})
        if new:
            rows = self.spark.read.schema(S.LEDGER_EVENTS).parquet(*new)
            marks = rows.select(*self._marks(), F.col("_metadata.file_path").alias("file")).distinct()
            files = self.spark.createDataFrame([(file,) for file in new], "file string").select(F.lit(None).cast("bigint").alias("mark"), F.lit(_FILES).alias("bucket"), "file")
            both = marks.unionByName(files).repartition("bucket").sortWithinPartitions("bucket", "mark")
            write_once(both, self.path, f"part={max((part for _, part in known), default=-1) + 1}", partition_by="bucket")
        return len(new)

    def files(self, ids: DataFrame) -> list[str]:
        """The ledger files that may hold any ``event_id`` of ``ids``."""
        asked = ids.select(*self._marks()).distinct()
        touched = [r[0] for r in asked.select("bucket").distinct().collect()]  # no more than there are buckets
        found = self._read().filter(F.col("bucket").isin(touched)).join(asked.select("mark"), "mark", "semi")
        return sorted(r[0] for r in found.select("file").distinct().collect())

    def rows(self, ids: DataFrame) -> DataFrame:
        """The ledger rows with an ``event_id`` of ``ids``, exactly equal, read from the files that may have them. ``ids`` is read more than once."""
        files = self.files(ids)
        if not files:
            return self.spark.createDataFrame([], S.LEDGER_EVENTS)
        return self.spark.read.schema(S.LEDGER_EVENTS).parquet(*files).join(ids.select("event_id"), "event_id", "semi")


def recorded_orders(orders: DataFrame, index: EventIdIndex) -> DataFrame:
    """``seq, event_id, ledger_id, event_hash, recorded_at``: the stored row that already records each order.

    ``orders`` has ``seq`` and ``event_id``; those that the ledger lacks, or without an id, give no row. Of several stored rows
    with one id the lowest ``ledger_id`` counts. ``orders`` is read more than once, so pass a written table.
    """
    stored = index.rows(orders.filter("event_id is not null"))
    row = F.min_by(F.struct("ledger_id", "event_hash", F.col("created_at").alias("recorded_at")), "ledger_id").alias("_row")
    return orders.join(stored.groupBy("event_id").agg(row), "event_id").select("seq", "event_id", "_row.*")
