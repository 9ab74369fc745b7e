"""The hash-chained ledger: new events, sequencing, chain building and the audit.

Writing. Approved orders that hold the three envelope strings and only finite
numbers are candidates; the rest are quarantined. The first arrival per
``event_id`` is kept and ids already stored are dropped with an anti join. Both
work on ids alone; only then are the payloads joined.
New rows get ``ledger_id`` = stored maximum + rank by ``seq``.

Building a chain is serial by definition: each hash needs the previous one.
The single chain folds in seq-range rounds of bounded size. Each round is one job
that appends its rows to the output table, so a crash leaves a valid chain prefix,
and a rerun resumes after it. Keyed chains (one per customer or bucket of trades) fold
in parallel in one pass over sorted rows.

Auditing needs no recursion: each row's hash is recomputed from its stored
``previous_hash`` and canonical payload, and each link is checked against the
previous row's stored hash. Links are checked per ``ledger_id`` chunk with a
small table carrying each chunk's last hash into the next, so the audit is
fully parallel. Known limits, kept on purpose: a removed tail, a fully
rehashed suffix and edits outside payload and the two hash columns pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark import schemas as S
from tallyspark.functions.hashchain import make_folder
from tallyspark.functions.jsoncodec import changed_keys, with_decoded_json
from tallyspark.operators.orders import field_string
from tallyspark.operators.common import (
    ORDERED_CHUNK_ROWS,
    ChunkPlan,
    dense_rank_by,
    with_previous,
)
from tallyspark.session import read_written

LEDGER_KEY = "ledger"


# ---------------------------------------------------------------- reading


def read_ledger(ledger: DataFrame) -> DataFrame:
    """The five audit columns, exactly as stored."""
    return ledger.select("ledger_id", "event_id", "payload", "previous_hash", "event_hash")


def ordered_ledger(ledger: DataFrame, chunk_rows: int = ORDERED_CHUNK_ROWS) -> DataFrame:
    """The ledger in chain order with each row's dense 1-based position."""
    rows = ledger.select("ledger_id", "event_id", "previous_hash", "event_hash")
    ranked = dense_rank_by(rows, "ledger_id", "position", chunk_rows)
    return ranked.select("position", "ledger_id", "event_id", "previous_hash", "event_hash").orderBy("ledger_id")


def ledger_tip(ledger: DataFrame) -> DataFrame:
    """The row with the highest ledger_id and its stored hash; empty for an empty ledger."""
    return ledger.select("ledger_id", "event_hash").orderBy(F.desc("ledger_id")).limit(1)


def max_ledger_id(ledger: DataFrame) -> int:
    """Highest stored ledger_id, 0 for an empty ledger (one aggregate job)."""
    row = ledger.agg(F.max("ledger_id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


# ---------------------------------------------------------------- candidates


def ledger_candidates(approved_full: DataFrame) -> DataFrame:
    """Approved orders with what the ledger stores, and whether they can be appended.

    ``approved_full`` is the output of ``orders.approved_orders_full``.
    """
    eligible = (
        field_string("event_id").isNotNull()
        & field_string("event_type").isNotNull()
        & field_string("source_network").isNotNull()
        & F.coalesce(F.col("finite"), F.lit(False))
    )
    return approved_full.select(
        "seq",
        field_string("event_id").alias("event_id"),
        field_string("event_type").alias("event_type"),
        field_string("source_network").alias("source_network"),
        field_string("trade_id").alias("trade_id"),
        field_string("customer_id").alias("customer_id"),
        field_string("rejection_reason").alias("rejection_reason"),
        "payload",
        eligible.alias("eligible"),
    )


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """``event_id`` and lowest ``seq`` of each eligible candidate."""
    return candidates.filter(F.col("eligible")).groupBy("event_id").agg(F.min("seq").alias("seq"))


def new_ledger_events(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """First arrivals whose event_id the ledger does not hold yet.

    The stored ids are first narrowed to those the batch mentions, with a
    semi join whose small side is the batch's ids. Adaptive execution turns
    that into a broadcast when the batch is small, so the ledger is scanned
    but never shuffled. The batch is then anti-joined against those few hits.
    All this takes ids only. Payloads join last, by id and ``seq``, so no task
    sorts those of a whole input split and a redelivered id is spread over tasks.
    ``candidates`` is read more than once, so pass a staged (written) table.
    """
    firsts = first_arrivals(candidates)
    stored = ledger.select("event_id").join(firsts.select("event_id"), "event_id", "left_semi")
    new = firsts.join(stored, "event_id", "left_anti")
    rows = candidates.filter(F.col("eligible")).drop("eligible").join(new, ["event_id", "seq"])
    return rows.dropDuplicates(["event_id", "seq"])


def discarded_versions(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates that the ledger drops as repeats of an event id although their content is another.

    The ledger keeps its stored row or, without one, the first arrival. Ids that
    come with one content only, nearly all of them, are sorted out by hash, so few
    payloads are shuffled. ``candidates`` is read more than once, so pass a staged
    (written) table.
    """
    eligible = candidates.filter("eligible").select("seq", "event_id", "payload")
    repeated = ledger.select("ledger_id", "event_id", "payload").join(eligible.select("event_id"), "event_id", "left_semi")
    stored = (
        canonical_payloads(repeated)
        .groupBy("event_id")
        .agg(F.min_by(F.struct("canonical_payload"), "ledger_id").alias("_stored"))
    )
    contents = eligible.select("event_id", "payload").unionByName(
        stored.select("event_id", F.coalesce("_stored.canonical_payload", F.lit("")).alias("payload"))
    )
    digest = F.sha2("payload", 256)
    several = contents.groupBy("event_id").agg(F.min(digest).alias("_a"), F.max(digest).alias("_b")).filter("_a <> _b")
    versions = eligible.join(several.select("event_id"), "event_id", "left_semi")
    first = versions.groupBy("event_id").agg(F.min_by("payload", "seq").alias("_first"))
    in_ledger = F.col("_stored").isNotNull()
    kept = first.join(stored, "event_id", "left").select(
        "event_id",
        F.when(in_ledger, F.lit("ledger")).otherwise(F.lit("messages")).alias("kept_in"),
        F.when(in_ledger, F.col("_stored.canonical_payload")).otherwise(F.col("_first")).alias("_kept"),
    )
    other = versions.join(kept, "event_id").filter(~F.col("payload").eqNullSafe(F.col("_kept")))
    return other.select("seq", "event_id", "kept_in", changed_keys("payload", "_kept").alias("changed_fields"))


def ledger_sequence(
    new_events: DataFrame,
    base_id: int,
    chunk_rows: int = ORDERED_CHUNK_ROWS,
    seq_plan: ChunkPlan | None = None,
) -> DataFrame:
    """New events numbered densely in seq order after ``base_id`` (the stored maximum)."""
    ranked = dense_rank_by(new_events.select("seq", "event_id"), "seq", "_rank", chunk_rows, seq_plan)
    return ranked.select("seq", "event_id", (F.lit(base_id) + F.col("_rank")).cast("bigint").alias("ledger_id"))


# ---------------------------------------------------------------- chain folding


_FOLD_EXTRA = [
    StructField("chain_position", LongType(), True),
    StructField("previous_hash", StringType(), True),
    StructField("event_hash", StringType(), True),
]


def fold_round(rows: DataFrame, key_col: str, tips: DataFrame | None) -> DataFrame:
    """Fold the chains of one round.

    ``rows`` holds ``key_col``, ``seq`` and ``payload``; ``tips`` holds
    ``key_col``, ``tip_hash`` and ``tip_position`` for chains that already
    have rows. Returns ``rows`` plus chain_position, previous_hash and
    event_hash.
    """
    if tips is None:
        joined = rows.withColumn("tip_hash", F.lit(None).cast("string")).withColumn(
            "tip_position", F.lit(0).cast("bigint")
        )
    else:
        joined = rows.join(tips, key_col, "left").fillna(0, subset=["tip_position"])
    ordered = joined.repartition(key_col).sortWithinPartitions(key_col, "seq")
    schema = StructType(list(ordered.schema.fields) + _FOLD_EXTRA)
    folded = ordered.mapInArrow(make_folder(key_col, "payload", "tip_hash", "tip_position"), schema)
    return folded.drop("tip_hash", "tip_position")


def build_chains(
    spark: SparkSession,
    rows: DataFrame,
    key_col: str,
    write_round: Callable[[DataFrame], None],
    rounds: int,
    tips: DataFrame | None = None,
    after_round: Callable[[DataFrame | None], DataFrame | None] | None = None,
    stage_dir: str | None = None,
) -> None:
    """Fold ``rows`` into chains round by round, appending each round through ``write_round``.

    With one round there is a single fold. Otherwise rows are staged once, partitioned
    into ``rounds`` ranges of ``seq`` that hold about as many rows each, however
    unevenly the values lie, and each round reads one range by partition pruning.
    A range is staged in up to four files, which different tasks can write. After a round,
    ``after_round(tips)`` returns the tips for the next one,
    read back from what the round wrote.
    """
    if rounds <= 1:
        write_round(fold_round(rows, key_col, tips))
        return
    if stage_dir is None or after_round is None:
        raise ValueError("multi-round chains need a staging folder and a tip reader")
    quarters = rows.repartitionByRange(4 * rounds, "seq")
    chunked = quarters.withColumn("_chunk", F.floor(F.spark_partition_id() / 4))
    chunked.write.mode("overwrite").partitionBy("_chunk").parquet(stage_dir)
    staged = read_written(spark, stage_dir, chunked.schema)
    for row in staged.select("_chunk").distinct().orderBy("_chunk").collect():
        part = staged.filter(F.col("_chunk") == row["_chunk"]).drop("_chunk")
        write_round(fold_round(part, key_col, tips))
        tips = after_round(tips)


def trade_bucket(trade_id: Column, buckets: int) -> Column:
    """The hash bucket of a trade: the first 32 bits of its id's SHA-256, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.sha2(trade_id, 256), 1, 8), 16, 10).cast("bigint"), F.lit(buckets)).cast("bigint")


def broken_chain_rows(chains: DataFrame, key_col: str) -> DataFrame:
    """Rows of stored chains (with ``payload``) whose position, link or hash is wrong."""
    w = Window.partitionBy(key_col).orderBy("chain_position")
    rows = chains.withColumns({"_hash": F.lag("event_hash").over(w), "_position": F.row_number().over(w)})
    right = (
        (F.col("chain_position") == F.col("_position"))
        & F.col("previous_hash").eqNullSafe(F.col("_hash"))
        & F.col("event_hash").eqNullSafe(expected_hash(F.col("previous_hash"), F.col("payload")))
    )
    return rows.filter(~right).select(key_col, "chain_position")


def ledger_rows(folded: DataFrame) -> DataFrame:
    """Folded single-chain rows in ledger form: the chain position is the ledger_id."""
    return folded.select(
        F.col("chain_position").alias("ledger_id"),
        "event_id",
        "event_type",
        "source_network",
        "payload",
        "previous_hash",
        "event_hash",
        F.lit(S.APPROVED).alias("validation_status"),
        "rejection_reason",
    )


# ---------------------------------------------------------------- audit


def canonical_payloads(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``canonical_payload``: the stored payload re-written canonically."""
    decoded = with_decoded_json(ledger, "payload", "_d")
    return decoded.withColumn(
        "canonical_payload", F.col("_d.canonical")
    ).drop("_d")


def canonicalize_payloads(ledger: DataFrame) -> DataFrame:
    return canonical_payloads(ledger.select("ledger_id", "payload")).select("ledger_id", "canonical_payload")


def expected_hash(previous_hash: Column, canonical: Column) -> Column:
    return F.when(
        canonical.isNotNull(), F.sha2(F.concat(F.coalesce(previous_hash, F.lit("")), canonical), 256)
    )


def with_expected_links(rows: DataFrame, chunk_rows: int = ORDERED_CHUNK_ROWS) -> DataFrame:
    """Ledger rows with ``expected_previous_hash``, the hash stored in the row before, and ``link_ok``."""
    linked = with_previous(rows, "ledger_id", ["event_hash"], chunk_rows)
    linked = linked.withColumnRenamed("prev_event_hash", "expected_previous_hash")
    return linked.withColumn("link_ok", F.col("previous_hash").eqNullSafe(F.col("expected_previous_hash")))


def audit_rows(ledger: DataFrame, chunk_rows: int = ORDERED_CHUNK_ROWS) -> DataFrame:
    """Every ledger row with its expected previous hash and expected hash.

    A row's hash depends on that row alone, so it is worked out where the payload
    is read; only ids and hashes are shuffled to find each row's predecessor.
    """
    hashed = canonical_payloads(ledger.select("ledger_id", "event_id", "payload", "previous_hash", "event_hash")).select(
        "ledger_id",
        "event_id",
        "previous_hash",
        "event_hash",
        expected_hash(F.col("previous_hash"), F.col("canonical_payload")).alias("expected_hash"),
    )
    return with_expected_links(hashed, chunk_rows).withColumn(
        "hash_ok", F.coalesce(F.col("expected_hash") == F.col("event_hash"), F.lit(False))
    )


def ledger_gaps(ledger: DataFrame, chunk_rows: int = ORDERED_CHUNK_ROWS) -> DataFrame:
    """Ranges of ledger_id missing between stored rows, and whether the chain still links across.

    A gap whose next row still holds the previous row's hash is a skipped id
    (the store used up a value without writing a row); a gap where the link
    fails points at a removed row.
    """
    rows = ledger.select("ledger_id", "previous_hash", "event_hash")
    prev = with_previous(rows, "ledger_id", ["ledger_id", "event_hash"], chunk_rows)
    gaps = prev.filter(F.col("prev_ledger_id").isNotNull() & (F.col("ledger_id") - F.col("prev_ledger_id") > 1))
    return gaps.select(
        F.col("prev_ledger_id").alias("after_ledger_id"),
        F.col("ledger_id").alias("before_ledger_id"),
        (F.col("ledger_id") - F.col("prev_ledger_id") - 1).alias("missing_ids"),
        F.col("previous_hash").eqNullSafe(F.col("prev_event_hash")).alias("still_linked"),
    )


def check_links(audit: DataFrame) -> DataFrame:
    return audit.filter(~F.col("link_ok")).select("ledger_id", "expected_previous_hash", "previous_hash")


def check_hashes(audit: DataFrame) -> DataFrame:
    return audit.filter(~F.col("hash_ok")).select("ledger_id", "expected_hash", "event_hash")


def _violations(audit: DataFrame) -> DataFrame:
    failing = audit.filter(~F.col("link_ok") | ~F.col("hash_ok"))
    return failing.select(
        "ledger_id",
        "event_id",
        F.when(~F.col("link_ok"), F.lit(S.CHAIN_BROKEN)).otherwise(F.lit(S.HASH_MISMATCH)).alias("violation"),
        F.when(~F.col("link_ok"), F.col("expected_previous_hash")).otherwise(F.col("expected_hash")).alias("expected"),
        F.when(~F.col("link_ok"), F.col("previous_hash")).otherwise(F.col("event_hash")).alias("actual"),
    )


def first_violation(audit: DataFrame) -> DataFrame:
    """The failing row with the lowest ledger_id (link judged before hash); one row or none."""
    return _violations(audit).orderBy("ledger_id").limit(1)


def failures(audit: DataFrame) -> DataFrame:
    """Every link and hash failure: ``ledger_id, violation, expected, actual``; a row may fail both checks."""
    links = audit.filter(~F.col("link_ok")).select(
        "ledger_id", F.lit(S.CHAIN_BROKEN).alias("violation"), F.col("expected_previous_hash").alias("expected"), F.col("previous_hash").alias("actual")
    )
    hashes = audit.filter(~F.col("hash_ok")).select(
        "ledger_id", F.lit(S.HASH_MISMATCH).alias("violation"), F.col("expected_hash").alias("expected"), F.col("event_hash").alias("actual")
    )
    return links.unionByName(hashes)


def verify_ledger(audit: DataFrame) -> DataFrame:
    """One verdict row: EMPTY, CHAIN_VALID, or the first CHAIN_BROKEN / HASH_MISMATCH."""
    failing = ~F.col("link_ok") | ~F.col("hash_ok")
    verdict_kind = F.when(~F.col("link_ok"), F.lit(S.CHAIN_BROKEN)).otherwise(F.lit(S.HASH_MISMATCH))
    summary = audit.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.struct(F.col("ledger_id").alias("ledger_id"), verdict_kind.alias("verdict")), F.when(failing, F.col("ledger_id"))).alias("_first"),
    )
    verdict = (
        F.when(F.col("rows") == 0, F.lit(S.EMPTY))
        .when(F.col("_first").isNull(), F.lit(S.CHAIN_VALID))
        .otherwise(F.col("_first.verdict"))
    )
    return summary.select(verdict.alias("verdict"), F.col("_first.ledger_id").alias("ledger_id"), F.col("rows").cast("bigint").alias("rows"))


# Reference SQL (DuckDB dialect) for the ledger reads, the link check and id gaps, used by the tests.
READ_LEDGER_SQL = """
SELECT ledger_id, event_id, payload, previous_hash, event_hash FROM ledger_events
"""

ORDERED_LEDGER_SQL = """
SELECT row_number() OVER (ORDER BY ledger_id) AS position, ledger_id, event_id, previous_hash, event_hash
FROM ledger_events
"""

LEDGER_TIP_SQL = """
SELECT ledger_id, event_hash FROM ledger_events ORDER BY ledger_id DESC LIMIT 1
"""

CHECK_LINKS_SQL = """
SELECT ledger_id, expected_previous_hash, previous_hash FROM (
  SELECT ledger_id, previous_hash, lag(event_hash) OVER (ORDER BY ledger_id) AS expected_previous_hash
  FROM ledger_events
) WHERE previous_hash IS DISTINCT FROM expected_previous_hash
"""

LEDGER_GAPS_SQL = """
SELECT after_ledger_id, before_ledger_id, missing_ids, still_linked FROM (
  SELECT lag(ledger_id) OVER (ORDER BY ledger_id) AS after_ledger_id,
         ledger_id AS before_ledger_id,
         ledger_id - lag(ledger_id) OVER (ORDER BY ledger_id) - 1 AS missing_ids,
         previous_hash IS NOT DISTINCT FROM lag(event_hash) OVER (ORDER BY ledger_id) AS still_linked
  FROM ledger_events
) WHERE missing_ids > 0
"""
