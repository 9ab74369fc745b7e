"""The prefix trie against one built node by node from whole texts."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from tallyspark.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
        own[conv_id].append((turn is not None, turn, digest, role, text))
    own = {c: [turn[3:] for turn in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    built = {}
    for c in sorted(own):
        head = zlib.crc32(str(c).encode()) % 9
        built[c] = tuple(own.get(c - c % 5, [])[:head] + own[c][head:])
        for depth in range(len(built[c]) + 1):
            members[built[c][:depth]].append(c)
    nodes = {}
    for path in sorted(members, key=len, reverse=True):
        children = [n for n in nodes.values() if n["path"][:-1] == path and len(n["path"]) == len(path) + 1]
        size = len(path[-1][1].encode()) if path else 0
        nodes[path] = {
            "path": path,
            "leaves": sum(n["leaves"] for n in children) or 1,
            "saved": sum(n["saved"] for n in children) + (len(members[path]) - 1) * size,
            "children": len(children),
        }
    found = []
    for path, n in nodes.items():
        ends = ",".join(str(c) for c in members[path] if built[c] == path)
        parent = members[path[:-1]][0] if path else None
        found.append((members[path][0], len(path), parent, len(members[path]), n["children"], n["leaves"], n["saved"], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def check(spark, folder, rows):
    spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3).write.parquet(f"{folder}/conversations.parquet")
    found = prefix_trie.conversation_trie(spark, str(folder))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows)


def test_made_up_conversations(spark, tmp_path, monkeypatch):
    """Invented turns: copies, shared openings, nulls, gaps between turn numbers, and a conversation of several parts."""
    monkeypatch.setattr(prefix_trie, "PART_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "PART_IDS", 4)
    rows = [(c, t, "user" if t % 2 else None, f"é{t * (c % 3 == 0 and t > 4)}") for c in range(40) if c % 10 for t in range(c % 12 + 1)]
    rows += [(60, t, "user", "again") for t in range(50)] + [(61, None, None, None), (61, None, None, None), (61, -7, "a", "b"), (61, -7, "ab", "")]
    rows += [(c, 1, "user", "short") for c in range(62, 80)]
    check(spark, tmp_path, rows)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_given_conversations(spark, tmp_path, scale, request):
    table = spark.read.parquet(f"{request.getfixturevalue(scale)}/conversations.parquet")
    check(spark, tmp_path, [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()])


def test_no_conversations(spark, tmp_path):
    check(spark, tmp_path, [])
