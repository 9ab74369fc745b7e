"""Session settings and the shared work area.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the cluster names one, otherwise the
    SparkContext's checkpoint folder. A session that runs in one process on one
    machine may do without both and gets a temporary folder; a cluster may not.
    """
    context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[[^]]*\])?", context.master):
        return _local_root()
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


@functools.lru_cache(maxsize=1)
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyspark-")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared work area."""
    return f"{work_root(spark)}/tallyspark/{job}-{uuid.uuid4().hex}"


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds at least one Parquet file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that a job wrote, without rows if it had none to write and so left no file."""
    if has_data_files(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_once(df: DataFrame, folder: str, name: str, partition_by: str | None = None) -> None:
    """Write ``df`` as ``folder/name``, whole or not at all; a table that is there stays as it is.

    The rows are written aside and moved in place when complete, so a job that is
    tried again neither repeats rows nor leaves some behind. Needs a file system that
    renames folders at once, as HDFS does.
    """
    spark = df.sparkSession
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, attempt = make(f"{folder}/{name}"), f"{folder}/_attempts/{uuid.uuid4().hex}"
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    df.write.parquet(attempt, partitionBy=partition_by)
    if not fs.rename(make(attempt), target):
        raise OSError(f"could not move {attempt} to {folder}/{name}")
