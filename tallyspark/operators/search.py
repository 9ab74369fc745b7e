"""Keyword search over ledger rows, orders and the lifecycle feeds.

Every event becomes a document (its source, a key, its trade id and its
text). Text is split into lowercase tokens that keep hyphenated ids such as
``trd-100000123`` or a UUID whole. The posting list (term, source, key, hits)
is built with one explode and one aggregate; a search takes the query's few
terms from it and ranks documents by TF-IDF. On an index that isn't stored, the
terms are picked before the aggregate, so other postings are never shuffled. Only the requested top-k rows are returned.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas as S

TOKEN_PATTERN = r"[a-z0-9]+(?:[-_.][a-z0-9]+)*"


def _doc(df: DataFrame, source: str, key, trade_id, event_id, text) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        key.cast("string").alias("doc_key"),
        trade_id.alias("trade_id"),
        event_id.alias("event_id"),
        text.alias("text"),
    )


def event_documents(
    ledger: DataFrame, messages: DataFrame, executions: DataFrame, settlements: DataFrame, custody: DataFrame
) -> DataFrame:
    """One searchable document per ledger row, order message and feed event."""

    def joined(df: DataFrame, skip: tuple[str, ...]) -> F.Column:
        return F.concat_ws(" ", *[F.col(c).cast("string") for c in df.columns if c not in skip])

    return (
        _doc(ledger, "ledger_events", F.col("ledger_id"), F.lit(None).cast("string"), F.col("event_id"),
             F.concat_ws(" ", "event_id", "payload", "event_hash", "validation_status"))
        .unionByName(_doc(messages, S.TOPIC_RAW_ORDERS, F.col("seq"), F.col("msg_key"), F.lit(None).cast("string"),
                          F.col("msg_value")))
        .unionByName(_doc(executions, S.TOPIC_EXECUTIONS, F.col("seq"), F.col("trade_id"), F.col("event_id"),
                          joined(executions, ("seq", "broker_ts"))))
        .unionByName(_doc(settlements, S.TOPIC_SETTLEMENTS, F.col("seq"), F.col("trade_id"), F.col("event_id"),
                          joined(settlements, ("seq", "broker_ts"))))
        .unionByName(_doc(custody, S.TOPIC_CUSTODY, F.col("seq"), F.col("trade_id"), F.col("event_id"),
                          joined(custody, ("seq", "broker_ts"))))
    )


def tokens(text) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def posting_index(documents: DataFrame) -> DataFrame:
    """(term, source, doc_key, hits): how often each term occurs in each document."""
    exploded = documents.select("source", "doc_key", F.explode(tokens(F.col("text"))).alias("term"))
    return exploded.groupBy("term", "source", "doc_key").agg(F.count(F.lit(1)).alias("hits"))


def search(index: DataFrame, documents: DataFrame, query: str, top_k: int = 20) -> DataFrame:
    """The ``top_k`` documents best matching ``query`` by TF-IDF, with their text."""
    terms = sorted(set(re.findall(TOKEN_PATTERN, query.lower())))
    if not terms:
        return documents.limit(0).withColumn("score", F.lit(0.0))
    hits = index.filter(F.col("term").isin(terms))
    total_docs = documents.count()
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = hits.join(F.broadcast(df), "term").withColumn(
        "w", F.col("hits") * F.log(F.lit(float(total_docs)) / F.col("df"))
    )
    scored = weighted.groupBy("source", "doc_key").agg(
        F.sum("w").alias("score"), F.count(F.lit(1)).alias("matched_terms")
    )
    best = scored.orderBy(F.desc("matched_terms"), F.desc("score"), "source", "doc_key").limit(top_k)
    return best.join(documents, ["source", "doc_key"]).orderBy(F.desc("matched_terms"), F.desc("score"))


def asked_words(text) -> F.Column:
    """The distinct words of a text: runs of ASCII letters, digits, ``-`` and ``_``, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9_-]+"), F.lit(0)), F.lower))


def searchable(rows: DataFrame, source: str, key: str, values: list) -> DataFrame:
    """``source, doc_id, words`` of rows that are found by ``values``."""
    return rows.select(F.lit(source).alias("source"), F.col(key).alias("doc_id"), asked_words(F.concat_ws(" ", *values)).alias("words"))


def _words_by_frequency(rows: DataFrame, words: DataFrame, *keys: str) -> DataFrame:
    """One row for each of ``keys`` with its ``common`` words, in order, and its ``rare`` ones."""
    common = F.broadcast(words.filter("often").select("word", F.lit(True).alias("_often")))
    marked = rows.join(common, "word", "left")
    return marked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("_often"), F.col("word")))).alias("common"),
        F.collect_list(F.when(F.col("_often").isNull(), F.col("word"))).alias("rare"),
    )


def answer_questions(
    questions: DataFrame, documents: DataFrame, stage_dir: str, top_k: int = 10, common_from: int = 1000
) -> DataFrame:
    """The ``top_k`` documents for each question: ``question_id, rank, source, doc_id, score``.

    A word in ``d`` of ``N`` documents weighs ``ln(N / d)``; a document scores the
    weights of the words it shares with the question. Only words that are asked for
    leave the scan.

    Words in more than ``common_from`` documents, such as a status, would pair most
    questions with most documents. Documents with the same common words score alike
    by them, so the first ``top_k`` of each such set stand for it; only documents that
    share a rarer word with a question are scored one by one. The result is exact.
    ``documents`` is read more than once, so pass a written table; the words asked for
    and found are written to ``stage_dir``.
    """
    spark = documents.sparkSession
    asked = questions.select("question_id", F.explode(asked_words(F.col("question"))).alias("word"))
    hits = documents.select("source", "doc_id", F.explode("words").alias("word")).join(asked.select("word").distinct(), "word")
    total, found = F.lit(float(documents.count())), F.count(F.lit(1))
    hits.groupBy("word").agg(F.log(total / found).alias("weight"), (found > common_from).alias("often")).write.parquet(f"{stage_dir}/words")
    words = spark.read.parquet(f"{stage_dir}/words")
    _words_by_frequency(hits, words, "source", "doc_id").write.parquet(f"{stage_dir}/found")
    docs = spark.read.parquet(f"{stage_dir}/found").withColumnsRenamed({"common": "has", "rare": "_rare"})
    asks = _words_by_frequency(asked, words, "question_id").withColumnsRenamed({"common": "asks", "rare": "_rare"})

    topics = asks.select("asks").distinct().select("asks", F.explode("asks").alias("word")).join(words, "word")
    kinds = docs.select("has").distinct().select("has", F.explode("has").alias("word"))
    alike = topics.join(kinds, "word").groupBy("asks", "has").agg(F.sum("weight").alias("_alike"))

    place = F.row_number().over(Window.partitionBy("has").orderBy("source", "doc_id"))
    firsts = docs.select("has", "source", "doc_id").withColumn("_place", place).filter(F.col("_place") <= top_k)
    order = [F.desc(F.round("_alike", 6)), "source", "doc_id"]
    by_topic = alike.join(firsts, "has").withColumn("_place", F.row_number().over(Window.partitionBy("asks").orderBy(*order)))
    by_common = asks.join(by_topic.filter(F.col("_place") <= top_k), "asks").select("question_id", "source", "doc_id", F.col("_alike").alias("score"))

    rare = asks.select("question_id", "asks", F.explode("_rare").alias("word")).join(words.filter("not often"), "word")
    shared = rare.join(docs.select("source", "doc_id", "has", F.explode("_rare").alias("word")), "word")
    own = shared.groupBy("question_id", "asks", "source", "doc_id", "has").agg(F.sum("weight").alias("_own"))
    by_rare = own.join(alike, ["asks", "has"], "left").select(
        "question_id", "source", "doc_id", (F.col("_own") + F.coalesce("_alike", F.lit(0.0))).alias("score")
    )

    scored = by_common.unionByName(by_rare).groupBy("question_id", "source", "doc_id").agg(F.round(F.max("score"), 6).alias("score"))
    best = Window.partitionBy("question_id").orderBy(F.desc("score"), "source", "doc_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_k)
    return ranked.select("question_id", "rank", "source", "doc_id", "score")
