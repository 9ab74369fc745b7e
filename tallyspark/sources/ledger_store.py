"""The ledger as a Parquet table: read with its declared schema, extended by appends.

A store has one folder that new rows are appended to and, optionally,
read-only snapshots of earlier rows (for example a ledger exported from
another system). Reading returns all of them; appends never touch a stored
row. Each append writes new files only, so a failed append leaves the
previous files, and therefore a valid chain prefix, in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas as S
from tallyspark.session import has_data_files


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str, snapshots: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.snapshots = list(snapshots)

    def _paths(self) -> list[str]:
        paths = list(self.snapshots)
        if has_data_files(self.spark, self.path):
            paths.append(self.path)
        return paths

    def read(self) -> DataFrame:
        """All stored rows, snapshots and appended rows together."""
        paths = self._paths()
        if not paths:
            return self.spark.createDataFrame([], S.LEDGER_EVENTS)
        return self.spark.read.schema(S.LEDGER_EVENTS).parquet(*paths).select(*S.LEDGER_EVENTS.fieldNames())

    def append(self, rows: DataFrame) -> None:
        """Append rows in ledger form; created_at is the write time."""
        out = rows.select(*S.LEDGER_COLUMNS).withColumn("created_at", F.current_timestamp())
        out.write.mode("append").parquet(self.path)

    def tip(self, above: int | None = None) -> tuple[int, str] | None:
        """``(ledger_id, event_hash)`` of the highest row, or None when empty.

        ``above`` restricts the scan to ids above a known earlier tip, which
        Parquet statistics turn into skipping every older file.
        """
        ledger = self.read()
        if above is not None:
            ledger = ledger.filter(F.col("ledger_id") > F.lit(above))
        row = ledger.select("ledger_id", "event_hash").orderBy(F.desc("ledger_id")).limit(1).first()
        return None if row is None else (int(row["ledger_id"]), row["event_hash"])
