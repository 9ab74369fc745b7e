"""The trie of conversation prefixes, for conversations built from another one's head and turns of their own.

No conversation is rebuilt as text. Each turn is stored as a digest and a size, and a
sequence of turns has as its fingerprint the product of hashes of (turn, depth), in the
monoid of 128-bit values under exclusive or. The products of the head taken over from the
base and of the conversation's own later turns are worked out apart and then combined.
Prefixes with one fingerprint form a node. That they are equal is checked on what they
refer to: the stored turn that each ends with, and the node before it.

Each node belongs to its smallest conversation. A conversation's own nodes are the last ones
of its path, so the depth at which they begin tells for each of its prefixes what it adds to
the subtree there. All counts over subtrees are then plain sums over the members of a node.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir

PART_TURNS = 4096
PART_IDS = 1024
NODE = ["hash_a", "hash_b", "depth"]


def _running(rows: DataFrame, order: list[Column | str], sums: list[str], products: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with running sums and products (exclusive or) of the named columns, in the parts of each conversation.

    Parts follow each other by number. A long conversation has many, so no task takes a
    whole one; what earlier parts come to is combined with the values inside a part.
    """
    columns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(products, F.bit_xor)}
    keys = ["conv_id", "part"]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(*keys).agg(*[total(c).alias(c) for c, total in columns.items()])
    before = whole.select(*keys, *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"_{c}") for c, total in columns.items()])
    joined = rows.withColumns({c: total(c).over(inside) for c, total in columns.items()}).join(before, keys)
    combined = {c: F.col(c) + F.col(f"_{c}") for c in sums} | {c: F.col(c).bitwiseXOR(F.col(f"_{c}")) for c in products}
    return joined.withColumns(combined).drop(*[f"_{c}" for c in columns])


def stored_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, size`` of every turn; a null role or text counts as empty, and ``size`` is the text's UTF-8 bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return conversations.filter("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))


def placed_turns(turns: DataFrame) -> DataFrame:
    """``stored_turns`` with their ``place`` in the conversation, from 1: by ``turn``, nulls first, ties by digest."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62)))
    return _running(turns.withColumns({"part": part, "place": F.lit(1)}), [F.asc_nulls_first("turn"), "digest"], ["place"]).drop("part")


def rebuilt_turns(placed: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """The turns that each conversation has once rebuilt: ``conv_id, length, part, depth, digest, size``, and its empty start at depth 0.

    A conversation takes the first ``head`` turns (at most ``longest_head``) of conversation
    ``base``, all if it has fewer and none if it is missing, then its own after its first ``head``.
    ``part`` is -1 for what comes from the base.
    """
    first = F.when(F.col("place") <= longest_head, F.struct(F.col("place").alias("depth"), "digest", "size"))
    own = placed.groupBy("conv_id").agg(F.max("place").alias("own"), F.sort_array(F.collect_list(first)).alias("head"))
    asked = own.select("conv_id", "own", base.alias("base"), head.cast("int").alias("skip"))
    taken = F.coalesce(F.slice(F.col("head"), F.lit(1), F.col("skip")), F.array().cast(own.schema["head"].dataType))
    joined = asked.join(own.select(F.col("conv_id").alias("base"), "head"), "base", "left").withColumn("head", taken)
    built = joined.withColumn("length", F.size("head") + F.greatest(F.col("own") - F.col("skip"), F.lit(0)))
    start = F.array(F.struct(F.lit(0).cast("bigint").alias("depth"), F.lit(b"").alias("digest"), F.lit(0).cast("bigint").alias("size")))
    heads = built.select("conv_id", "length", F.lit(-1).cast("bigint").alias("part"), F.inline(F.concat(start, "head")))
    later = placed.join(built.select("conv_id", "length", "skip", F.size("head").alias("kept")), "conv_id").filter("place > skip")
    later = later.withColumn("depth", F.col("place") - F.col("skip") + F.col("kept")).withColumn("part", F.floor(F.col("depth") / PART_TURNS))
    return heads.unionByName(later.select(heads.columns))


def rebuilt_prefixes(turns: DataFrame) -> DataFrame:
    """The prefixes that end with each of the ``rebuilt_turns``: its node and the node before it, and ``total``, the summed sizes.

    What comes from the base and each part of the conversation's own turns has a product of its own.
    """
    # The same turn at another depth has another hash, so the order of turns counts.
    hashes = {c: F.when(F.col("depth") > 0, F.xxhash64(*of)).otherwise(0) for c, of in (("hash_a", ("digest", "depth")), ("hash_b", ("depth", "digest")))}
    rows = _running(turns.withColumns({**hashes, "total": F.col("size")}), ["depth"], ["total"], ("hash_a", "hash_b"))
    return rows.withColumns({f"before_{c[-1]}": F.col(c).bitwiseXOR(last) for c, last in hashes.items()}).drop("part")


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the comma-joined ids of the conversations that end there, from id ranges read in order."""

    def run(batches):
        node, done = None, None
        for batch in batches:
            found = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own != node:
                    if node is not None:
                        found.append((*node, done.hexdigest()))
                    node, done = own, hashlib.sha256()
                else:
                    done.update(b",")
                done.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*NODE, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, done.hexdigest())], [*NODE, "ends_sha256"])

    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PART_IDS).alias("part")).agg(F.concat_ws(",", ids).alias("ids"))
    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(run, "hash_a bigint, hash_b bigint, depth bigint, ends_sha256 string")


def prefix_nodes(prefixes: DataFrame) -> DataFrame:
    """One row for each distinct prefix among ``rebuilt_prefixes``, written to a table.

    ``conv_id`` is the smallest conversation that starts with it, ``parent_conv_id`` that of the
    prefix one turn shorter (null for the empty one), ``n_convs`` the number of conversations
    that start with it, ``n_children`` and ``n_leaves`` the nodes right after it and the
    childless ones in its subtree, itself included. ``saved_tokens`` is what storing each prefix
    once saves in the subtree, in bytes. ``ends_sha256`` covers the conversations that end here.
    """
    before = F.struct((F.col("total") - F.col("size")).alias("bytes"), "before_a", "before_b")
    alike = (F.min("digest") == F.max("digest")) & (F.min("before_a") == F.max("before_a")) & (F.min("before_b") == F.max("before_b"))
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"),
        F.min_by(before, "conv_id").alias("before"),
        F.max("length").alias("longest"),
        alike.alias("alike"),
    )
    nodes = nodes.withColumn("owner", F.when(F.col("alike"), F.col("owner")).otherwise(F.raise_error(F.lit("different prefixes have one fingerprint"))))
    owned = nodes.groupBy("owner").agg(
        F.min("depth").alias("first"),
        F.min_by("before", "depth").alias("before"),
        F.bool_or(F.col("longest") == F.col("depth")).alias("leaf"),
    )
    above = nodes.select(F.col("owner").alias("above"), F.col("hash_a").alias("before_a"), F.col("hash_b").alias("before_b"), (F.col("depth") + 1).alias("first"))
    owned = owned.select(F.col("owner").alias("conv_id"), "first", "leaf", "before.*").join(above, ["before_a", "before_b", "first"], "left")
    whole = prefixes.groupBy("conv_id").agg(F.max("total").alias("whole"))
    known = whole.join(owned, "conv_id", "left").select("conv_id", "first", "leaf", "above", F.coalesce("bytes", "whole").alias("repeated"))

    saved = F.greatest(F.lit(0), F.col("repeated") - F.col("total") + F.col("size"))
    found = prefixes.join(known, "conv_id").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min_by(F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("above")), "conv_id").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("first"))).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(saved).alias("saved_tokens"),
    )
    ends = _end_hashes(prefixes.filter("depth = length").select(*NODE, "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.join(ends, NODE, "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_trie(spark: SparkSession, conversations: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """The ``prefix_nodes`` of ``conversations`` (``conv_id, turn, role, text``), rebuilt as ``rebuilt_turns`` says.

    ``base`` and ``head`` are expressions over ``conv_id``. Rows without a ``conv_id`` are
    ignored, further columns too; repeated rows are turns of their own. Without rows there are no nodes.
    """
    folder = new_work_dir(spark, "prefix-trie")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    placed = written(placed_turns(written(stored_turns(conversations), "stored")), "placed")
    rebuilt = written(rebuilt_turns(placed, base, head, longest_head), "rebuilt")
    return prefix_nodes(written(rebuilt_prefixes(rebuilt), "prefixes"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all ``conversations``, each continuing up to eight turns of the first one in its group of five."""
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(5))
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return prefix_trie(spark, spark.read.parquet(f"{data_dir}/conversations.parquet"), base, head, 8)
