"""Readers for the five tables of the trade-event system.

A data folder holds one Parquet table per name (``order_messages``,
``executions``, ``settlements``, ``custody_movements``, ``ledger_events``).
Every reader declares its schema and selects only the declared columns, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas as S

# Session setting for inputs of few, large row groups, which Spark cannot split: the number
# of tasks that decode order messages. It shuffles all messages, so it is unset by default.
DECODE_PARTITIONS = "spark.tallyspark.decodePartitions"

TABLE_SCHEMAS = {
    "order_messages": S.ORDER_MESSAGES,
    "executions": S.EXECUTIONS,
    "settlements": S.SETTLEMENTS,
    "custody_movements": S.CUSTODY_MOVEMENTS,
    "ledger_events": S.LEDGER_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table (file or folder) with the declared schema of ``name``."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Tables:
    """The tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), name)

    @property
    def order_messages(self) -> DataFrame:
        """The raw order messages, dealt over ``DECODE_PARTITIONS`` tasks if the session sets that."""
        messages, tasks = self.read("order_messages"), self.spark.conf.get(DECODE_PARTITIONS, None)
        return messages.repartition(int(tasks)) if tasks else messages

    @property
    def executions(self) -> DataFrame:
        return self.read("executions")

    @property
    def settlements(self) -> DataFrame:
        return self.read("settlements")

    @property
    def custody_movements(self) -> DataFrame:
        return self.read("custody_movements")

    @property
    def ledger_events(self) -> DataFrame:
        return self.read("ledger_events")
