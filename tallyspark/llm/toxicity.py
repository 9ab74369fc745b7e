"""Toxicity scores from a factorization machine over hashed terms.

A term is a whole word or the first four, five or six bytes of one, which covers
inflected forms. A linear model adds up what each term says alone; the
factorization machine also learns how terms act together, such as an insult
beside the mention of a group, by giving each a short vector and adding the inner
products of the vectors of all terms present.

The machine is fitted on a bounded sample of labelled documents and then scores
whole texts in one pass without a shuffle. It first gets the terms that toxic texts
have more often than others. Then it gets those that tell where it is still wrong, which
may say nothing alone: a word that makes an insult harmless, for example.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.textbytes import Words, slices, text_bytes
from tallyspark.session import new_work_dir

TRAINING_ROWS = 20_000  # labelled documents that the machine is fitted on, at most
# How far the toxic texts with a term must exceed what is expected of them, in standard deviations: first upwards only.
TELLING = "error > 4 * sqrt(spread + 0.5) and bad >= 3"
CORRECTING = "abs(error) > 5 * sqrt(spread + 1)"
ROUNDS = 2  # times that terms are added for what the machine still gets wrong
PREFIXES = (4, 5, 6)

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashed terms, text number)`` of a slice of texts, repeats included."""
    words = Words(data, offsets, _SEPARATORS)
    rows = np.repeat(np.arange(offsets.size - 1), np.diff(words.first))
    terms = [words.hashes(), *(words.hashes(length) for length in PREFIXES)]
    return np.concatenate(terms), np.tile(rows, len(terms))


@dataclass
class FactorizationMachine:
    """Sorted term hashes with a weight and a vector each, and the bias."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, terms: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ``(text number, place in self.terms)`` of the terms that the machine knows, sorted."""
        if not self.terms.size:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), self.terms.size - 1)
        hit = self.terms[place] == terms
        pairs = np.unique(rows[hit] * self.terms.size + place[hit])
        return pairs // self.terms.size, pairs % self.terms.size

    def scores(self, rows: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        """The probability of toxicity for each of ``count`` texts from what :meth:`known` returns."""
        return 1 / (1 + np.exp(-np.clip(self._margin(rows, places, count)[0], -30, 30)))

    def _margin(self, rows, places, count):
        sums = np.stack([np.bincount(rows, v, count) for v in self.vectors[places].T], 1)
        squares = np.bincount(rows, (self.vectors[places] ** 2).sum(1), count)
        return self.bias + np.bincount(rows, self.weights[places], count) + ((sums**2).sum(1) - squares) / 2, sums


def fit(
    terms: np.ndarray, rows: np.ndarray, places: np.ndarray, labels: np.ndarray,
    factors: int = 4, steps: int = 120, rate: float = 0.1, shrink: float = 2e-4,
) -> FactorizationMachine:
    """Fit by full-batch Adam on logistic loss with L2 shrinkage; ``rows, places`` name the terms present."""
    count, share = labels.size, np.clip(labels.mean(), 1e-3, 1 - 1e-3) if labels.size else 1e-3
    start = np.random.default_rng(7).normal(0, 0.05, (terms.size, factors))
    machine = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(terms.size), start)
    if not terms.size:
        return machine
    values = [np.array([machine.bias]), machine.weights, machine.vectors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        margin, sums = machine._margin(rows, places, count)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / count
        own = machine.vectors[places]
        pull = error[rows, None] * (sums[rows] - own)
        slopes = [
            np.array([error.sum()]),
            np.bincount(places, error[rows], terms.size) + shrink * machine.weights / 10,
            np.stack([np.bincount(places, p, terms.size) for p in pull.T], 1) + shrink * machine.vectors,
        ]
        for value, slope, m, v in zip(values, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        machine.bias = float(values[0][0])
    return machine


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``training_rows`` rows of ``labels`` (``doc_id, toxic``), chosen by a hash of the id.

    Equal texts count once, with the label that most of them have, on a tie as toxic. Only rows with an id and a label are used; without
    any, every text gets the same low score.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("toxic") > 0).cast("int").alias("toxic"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes("text").alias("text"))
    sample = f"{new_work_dir(spark, 'toxicity')}/sample"
    labelled = texts.join(F.broadcast(chosen), "doc_id").groupBy("text")
    labelled.agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic")).write.parquet(sample)
    sampled = spark.read.parquet(sample)

    total = sampled.agg(F.count("toxic").alias("n"), F.avg("toxic").alias("share")).first()
    machine = fit(np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int), np.array([total["share"] or 0.0]))
    if not total["n"] or total["share"] in (0.0, 1.0):
        return machine
    for turn in range(1 + ROUNDS):
        telling = _term_errors(sampled, machine).filter(CORRECTING if turn else TELLING)
        found = np.array([r["term"] for r in telling.select("term").collect()], np.int64).view(np.uint64)
        terms = np.union1d(machine.terms, found)
        if terms.size == machine.terms.size:
            break
        machine = fit(terms, *_present(sampled, terms))
    return machine


def _term_errors(sampled: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``term, error, spread, bad`` of each term's texts: how many more are toxic than ``machine`` expects, the variance of that, and how many are."""

    def sums(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, last, data, offsets in slices(batch.column("text")):
                terms, rows = document_terms(data, offsets)
                expected = machine.scores(*machine.known(terms, rows), last - first)
                order = np.argsort(terms, kind="stable")  # a term's texts stay in order
                terms, rows = terms[order], rows[order]
                fresh = np.ones(terms.size, bool)
                fresh[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                terms, rows = terms[fresh & (terms != 0)], rows[fresh & (terms != 0)]
                if terms.size:
                    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
                    values = (toxic[first:last] - expected, expected * (1 - expected), toxic[first:last].astype(np.int64))
                    added = [pa.array(np.add.reduceat(v[rows], starts)) for v in values]
                    yield pa.RecordBatch.from_arrays([pa.array(terms[starts].view(np.int64)), *added], ["term", "error", "spread", "bad"])

    names = ("error", "spread", "bad")
    return sampled.mapInArrow(sums, "term bigint, error double, spread double, bad bigint").groupBy("term").agg(*[F.sum(n).alias(n) for n in names])


def _present(sampled: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled texts' terms among ``terms`` as ``rows, places``, and their labels."""
    blank = FactorizationMachine(terms, 0.0, np.zeros(terms.size), np.zeros((terms.size, 1)))

    def present(batches):
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("text")):
                rows, places = blank.known(*document_terms(data, offsets))
                found = np.split(places.astype(np.int32), np.searchsorted(rows, np.arange(1, last - first)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.list_(pa.int32())), batch.column("toxic").slice(first, last - first)], ["places", "toxic"]
                )

    found = sampled.mapInArrow(present, "places array<int>, toxic int").collect()
    rows = np.repeat(np.arange(len(found)), [len(r["places"]) for r in found])
    return rows, np.array([p for r in found for p in r["places"]], np.int64), np.array([r["toxic"] for r in found], float)


def score_texts(documents: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``documents`` plus ``toxicity``, a double from 0 to 1 from the whole text, in place of a column of that name.

    Null texts count as empty. Every row gets a score, repeated rows the same one; without rows there is none.
    """
    kept = documents.drop("toxicity")
    schema = kept.select(F.struct("*").alias("row")).schema.add("toxicity", "double")

    def run(batches):
        for batch in batches:
            out = np.empty(batch.num_rows)
            texts = batch.column("row").field(text_col)  # a null text has no bytes
            for first, last, data, offsets in slices(texts):
                out[first:last] = machine.scores(*machine.known(*document_terms(data, offsets)), last - first)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out)], ["row", "toxicity"])

    return kept.select(F.struct("*").alias("row")).mapInArrow(run, schema).select("row.*", "toxicity")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; held-out labels are not learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_texts(documents, train(spark, documents, labels.filter(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
