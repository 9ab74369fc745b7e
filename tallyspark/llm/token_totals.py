"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes adds what it inserts, subtracts what it deletes, and adds the
difference where a count is revised. Only its sums are stored, as one committed
table for each batch, so totals are the sum over batches, and a batch that is
sent again changes nothing.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_pairs import load, read_ranks
from tallyspark.llm.textbytes import text_bytes
from tallyspark.session import new_work_dir

KEYS = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


class TokenTotals:
    """The totals stored under ``folder``, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _committed(self) -> dict[str, str]:
        """The first finished attempt of each batch; a failed attempt has no success marker."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        found: dict[str, str] = {}
        for attempt in sorted(f.getPath().getParent().toString() for f in files or []):
            found.setdefault(attempt.split("/")[-2], attempt)
        return found

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of ``changes``; false, and nothing changes, if that batch is in already.

        ``changes`` has ``source, lang, tokenizer, old_tokens, new_tokens``: an insert
        has no old count, a delete no new one, a revision both. Rows with neither
        count for nothing. ``batch`` names the batch with letters, digits and ``-``.
        """
        if batch in self._committed():
            return False
        old, new = F.col("old_tokens"), F.col("new_tokens")
        sums = changes.groupBy(*[F.col(k).cast("string").alias(k) for k in KEYS]).agg(
            F.sum(new.isNotNull().cast("bigint") - old.isNotNull().cast("bigint")).alias("documents"),
            F.sum(F.coalesce(new, F.lit(0)).cast("bigint") - F.coalesce(old, F.lit(0)).cast("bigint")).alias("tokens"),
        )
        sums.write.parquet(f"{self.folder}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all batches; groups without documents are left out."""
        paths = list(self._committed().values())
        rows = self.spark.read.schema(SUMS).parquet(*paths) if paths else self.spark.createDataFrame([], SUMS)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 or tokens <> 0")


def count_tokens(documents: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_bytes, tokens`` of whole texts; null texts have no tokens."""
    text = text_bytes("text")
    rows = documents.select(
        "doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text")
    )
    kept = rows.columns[:-1]

    def run(batches):
        coder = load(ranks)
        for batch in batches:
            tokens = [coder.encode(t.as_py().decode("utf-8", "replace")).size for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.int64())], [*kept, "tokens"])

    return rows.mapInArrow(run, rows.drop("text").schema.add("tokens", "long")).withColumn("tokenizer", F.lit(tokenizer))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, exact copies and null texts included.

    Documents arrive with an estimate of a token for every four bytes and without a
    language. Then they move to their language, and last their estimates are revised
    to true counts. The arrivals are sent twice, as a job that starts again would,
    and count once.
    """
    folder = new_work_dir(spark, "token-totals")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    count_tokens(documents, read_ranks(), "byte_bpe_50k").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = TokenTotals(spark, f"{folder}/totals")
    none, estimate = F.lit(None).cast("bigint"), F.ceil(F.col("n_bytes") / 4)

    def changes(old: Column, new: Column, lang: Column | None = None) -> DataFrame:
        rows = counts.select(*KEYS, old.alias("old_tokens"), new.alias("new_tokens"))
        return rows if lang is None else rows.withColumn("lang", lang)

    unknown = F.lit(None).cast("string")
    arrivals = changes(none, estimate, unknown)
    moves = changes(estimate, none, unknown).unionByName(changes(none, estimate))
    for batch, rows in (("arrivals", arrivals), ("languages", moves), ("counts", changes(estimate, F.col("tokens"))), ("arrivals", arrivals)):
        totals.commit(batch, rows)
    return totals.totals()
