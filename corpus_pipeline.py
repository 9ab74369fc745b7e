"""From raw documents to training tokens, in five stages.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document has are cut out, the rest is put in an order that mixes the
sources by target weights, and the texts are encoded, with their place in that order.
Each stage's result is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.byte_pairs import encode_texts, read_ranks
from tallyspark.llm.mixing import mix_sources, tempered_weights
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.repeated_passages import repeated_spans, with_text_key
from tallyspark.llm.toxicity import score_texts, train
from tallyspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.5, learned from the folder's ``labels``."""
    machine = train(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_texts(docs, machine).filter("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (80 % of their five-word shingles in common): the one with the smallest id."""
    gone = near_duplicates(spark, docs, percent=80).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 200 bytes or more that occur earlier, and documents of which nothing is left dropped."""
    cut = repeated_spans(spark, docs, keep_first=True).select("doc_id", F.col("text_key").alias("_text_key"), F.col("kept").alias("_kept"))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    joined = keyed.join(cut, ["doc_id", "_text_key"], "left")
    # A cut may fall inside a character; what is left of it goes.
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("�"), F.lit("")))
    left = joined.withColumn("text", text).filter("_kept is null or text <> ''")
    return left.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that every stretch mixes the sources by the square root of their amounts of text."""
    return mix_sources(spark, docs, tempered_weights(docs)).orderBy("mix_slot", "mix_key").select(docs.columns)


def with_positions(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``position``: each row's number, from 0, in the order in which the table was written.

    Spark reads a table's files in an order of its own; their names hold the order
    of writing. Rows that don't come from files are numbered as they stand.
    """
    try:
        name = F.col("_metadata.file_name")
        places = {"_part": F.regexp_extract(name, r"part-(\d+)", 1).try_cast("bigint"), "_file": name, "_row": F.col("_metadata.row_index")}
        rows = docs.withColumns(places)
    except AnalysisException:
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        rows = docs.withColumns({"_part": F.spark_partition_id().cast("bigint"), "_file": F.lit(""), "_row": row})
    before = Window.orderBy("_part", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_part", "_file").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select(F.col("_part").alias("_p"), F.col("_file").alias("_f"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    joined = rows.join(F.broadcast(files), F.col("_part").eqNullSafe(F.col("_p")) & (F.col("_file") == F.col("_f")))
    return joined.select(*docs.columns, (F.col("_first") + F.col("_row")).alias("position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, n_tokens, position`` of every document; sort by ``position`` to read the mixture."""
    encoded = encode_texts(with_positions(docs), read_ranks(), with_decoded=False, more=("position",))
    return encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
