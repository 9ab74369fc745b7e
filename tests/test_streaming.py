from __future__ import annotations

import os
import re

import pytest
from pyspark.sql.types import StructType
from test_reconciliation import EVENT_SCHEMA, SEQUENCES
from tallyspark.session import new_work_dir
from tallyspark.streaming.state_levels import StateLevels


def _rows():
    """Lifecycle events of the edge-case trades (made up for the test), in arrival order."""
    rows, seq = [], 0
    for i, (events, _) in enumerate(SEQUENCES):
        for topic, status, reason in events:
            seq += 10
            rows.append((seq, topic, f"T{i}", f"ev{seq}", None, None, status, reason))
    return rows


def _release(spark, rows, folder):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_a_batch_reads_its_own_buckets_of_few_runs(spark):
    states = StateLevels(spark, new_work_dir(spark, "test_levels"), StructType.fromDDL("name string, n bigint"), "name", buckets=16, fanout=3)
    for batch in range(11):
        changed = [("every", batch), *[(f"{batch}-{i}", i) for i in range(20)]]
        states.write(batch, spark.createDataFrame(changed, "name string, n bigint"))
        if batch != 5:  # a merge that was missed is made up for
            states.merge(batch + 1)
    assert states.runs(11) == ["batches=0-8", "batches=9-9", "batches=10-10"]
    assert states.runs(6) == ["batches=0-2", "batches=3-5"]
    found = states.read(11, spark.createDataFrame([("every",), ("3-7",), ("unknown",)], "name string"))
    assert sorted(map(tuple, found.collect())) == [("3-7", 7), ("every", 10)]
    buckets = re.search(r"PartitionFilters: \[bucket#\d+ IN \(([\d,]+)\)", found._jdf.queryExecution().executedPlan().toString())
    assert 1 <= len(buckets[1].split(",")) <= 3
