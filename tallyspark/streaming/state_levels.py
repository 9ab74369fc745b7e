"""States of a stream that never expire, kept so that a batch reads only what it touches.

Each batch writes the states it changed as a run, in a folder for each hash bucket of the key.
``fanout`` runs in a row are merged into one, ``fanout`` of these into one again, and so on, so
the states after thousands of batches lie in a few runs, and a state is rewritten once for each
level, not for each batch. Merging may run beside the stream: until a merged run is there
as a whole, readers use the runs it is made of.

A reader opens the buckets of its own keys only. Runs that a larger one has replaced are
left in place; a retention job of the storage may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyspark.session import path_exists, write_once


class StateLevels:
    """States with one row for each ``key``, of the given schema; ``path`` is a folder of their own.

    ``buckets`` stays the same for good. More of them make small batches read less, and each batch write more files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 16, fanout: int = 8):
        self.spark, self.path, self.schema, self.key, self.fanout = spark, path, schema, key, fanout
        self._stored = StructType([*schema.fields, StructField("batch", LongType()), StructField("bucket", IntegerType())])
        self._bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _name(self, first: int, size: int) -> str:
        return f"batches={first}-{first + size - 1}"

    def _blocks(self, batches: int) -> list[tuple[int, int]]:
        """The fewest ``(first batch, number of batches)`` of whole levels that make up the batches before number ``batches``."""
        size, first, found = 1, 0, []
        while size * self.fanout <= batches:
            size *= self.fanout
        while first < batches:
            while first + size > batches:
                size //= self.fanout
            found.append((first, size))
            first += size
        return found

    def runs(self, batches: int) -> list[str]:
        """The stored runs to read for the states before batch number ``batches``."""
        waiting, found = self._blocks(batches)[::-1], []
        while waiting:
            first, size = waiting.pop()
            if size == 1 or path_exists(self.spark, f"{self.path}/{self._name(first, size)}"):
                found.append(self._name(first, size))
            else:
                part = size // self.fanout
                waiting += [(first + i * part, part) for i in reversed(range(self.fanout))]
        return found

    def _newest(self, runs: list[str], buckets: list[int] | None = None) -> DataFrame:
        states = self.spark.read.schema(self._stored).option("basePath", self.path).parquet(*[f"{self.path}/{run}" for run in runs])
        if buckets is not None:
            states = states.filter(F.col("bucket").isin(buckets))
        newest = states.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.fieldNames(), "batch"), "batch").alias("_newest"))
        return newest.select("_newest.*")

    def read(self, batches: int, keys: DataFrame) -> DataFrame:
        """The states before batch number ``batches`` of the given keys, from their buckets only."""
        touched = [r[0] for r in keys.select(self._bucket.alias("b")).distinct().collect()]  # no more than there are buckets
        return self._newest(self.runs(batches), touched).drop("batch").join(keys.select(self.key), self.key, "semi")

    def write(self, batch: int, states: DataFrame) -> None:
        """Keep the states that a batch changed; a batch that is tried again changes nothing."""
        self._write(states.select(*self.schema.fieldNames(), F.lit(batch).cast("bigint").alias("batch")), self._name(batch, 1))

    def merge(self, batches: int) -> None:
        """Merge the runs before batch number ``batches`` wherever a level is full."""
        for first, size in self._blocks(batches):
            name = self._name(first, size)
            if size > 1 and not path_exists(self.spark, f"{self.path}/{name}"):
                before = set(self.runs(first))
                self._write(self._newest([run for run in self.runs(first + size) if run not in before]), name)

    def _write(self, states: DataFrame, name: str) -> None:
        write_once(states.withColumn("bucket", self._bucket).repartition("bucket"), self.path, name, partition_by="bucket")
