"""Search over many events: what is shuffled, and exact answers however common a word is."""

from __future__ import annotations

import math
import re

import pytest

from tallyspark.operators import search as SR
from tallyspark.session import new_work_dir


def test_only_postings_of_the_query_are_aggregated(spark):
    # made-up documents
    documents = spark.createDataFrame([("a", "1", "failed trade"), ("a", "2", "settled trade")], "source STRING, doc_key STRING, text STRING")
    found = SR.search(SR.posting_index(documents), documents, "failed")
    assert [(r.doc_key, r.matched_terms) for r in found.collect()] == [("1", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[term[^\n]*\n[^\n]*Filter [^\n]*term[^\n]*failed", plan), plan


def _plain_answers(questions, documents, top_k):
    rows = []
    count = {}
    for _, _, words in documents:
        for word in words:
            count[word] = count.get(word, 0) + 1
    for question, text in questions:
        asked = set(text.split())
        scored = []
        for source, doc_id, words in documents:
            if asked & set(words):
                score = round(sum(math.log(len(documents) / count[w]) for w in sorted(asked & set(words))), 6)
                scored.append((-score, source, doc_id))
        rows += [(question, rank, source, doc_id, -score) for rank, (score, source, doc_id) in enumerate(sorted(scored)[:top_k], 1)]
    return rows


@pytest.mark.parametrize("common_from", [0, 12, 1000])
def test_answers_are_exact_however_common_the_words(spark, common_from):
    # made-up events: few statuses and assets, many ids
    documents = [
        ("ab"[i % 2], i, [("settled", "failed", "blocked")[i % 3], ("tsla", "nvda")[i % 7 % 2], f"trd-{i // 4}"]) for i in range(120)
    ]
    texts = ["failed trd-3", "settled nvda", "blocked trd-7 trd-8 tsla", "why", "trd-29", "failed nvda trd-5 settled"]
    questions = list(enumerate(texts))
    got = SR.answer_questions(
        spark.createDataFrame(questions, "question_id BIGINT, question STRING"),
        spark.createDataFrame(documents, "source STRING, doc_id BIGINT, words ARRAY<STRING>"),
        new_work_dir(spark, "answers"),
        top_k=5,
        common_from=common_from,
    )
    rows = [tuple(r) for r in got.orderBy("question_id", "rank").collect()]
    assert [r[:4] for r in rows] == [r[:4] for r in _plain_answers(questions, documents, 5)]
    assert [r[4] for r in rows] == pytest.approx([r[4] for r in _plain_answers(questions, documents, 5)], abs=2e-6)
