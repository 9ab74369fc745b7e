"""Byte-level BPE of whole texts as a tree reduction: encode halves, join neighbours at their boundary.

Encoded pieces form a monoid under :meth:`ByteBPE.join`. Only tokens near the
boundary can change when two pieces meet. Text that follows a non-space
character with a space or line feed always starts a new match of the split
pattern, whatever surrounds it, so tokens before the last such place on the left
and from the first such place on the right are final. The window between them
grows until both are found and is encoded again.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.textbytes import text_bytes

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

_STABLE = re.compile(r"\S(?=[ \n])")
LEAF_CHARS, LEAF_TOKENS = 4096, 4096
FIRST_WINDOW = 64


class ByteBPE:
    """Encoder and decoder for one vocabulary of ``base64-token rank`` lines."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._leaves = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={})
        self._tokens = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self._tokens[rank] = token
        self._lengths = np.array([len(t) for t in self._tokens])

    def _leaf(self, text: str) -> np.ndarray:
        return self._leaves.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of a whole text."""
        if len(text) <= leaf_chars:
            return self._leaf(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left, leaf_chars), right, self.encode(right, leaf_chars))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Ids of ``left + right`` from the ids of both."""
        begin = end = None
        window = FIRST_WINDOW
        while begin is None or end is None:
            if begin is None:
                from_ = max(0, len(left) - window)
                last = max((m.end() for m in _STABLE.finditer(left, from_)), default=None)
                begin = last if last is not None else 0 if from_ == 0 else None
            if end is None:
                first = _STABLE.search(right, 0, window)
                end = first.end() if first else len(right) if window >= len(right) else None
            window *= 2
        kept_left = left_ids[: left_ids.size - self._count(left_ids[::-1], len(left[begin:].encode()))]
        kept_right = right_ids[self._count(right_ids, len(right[:end].encode())) :]
        return np.concatenate([kept_left, self._leaf(left[begin:] + right[:end]), kept_right])

    def _count(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes; every token has one byte or more."""
        return int(np.searchsorted(np.cumsum(self._lengths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids."""
        if ids.size <= LEAF_TOKENS:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        half = ids.size // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=4)
def load(ranks: bytes) -> ByteBPE:
    """The encoder for a rank file's contents, built once for each Python worker."""
    return ByteBPE(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names; its size is that of a vocabulary."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_texts(
    documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = True, more: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id, ids, decoded``: every whole text's token ids (array<int>) and, if wanted, the bytes they decode to.

    The columns named in ``more`` follow as they are.

    Null texts count as empty and give no ids. Ids may be null or repeat: each
    row gives one row. Special tokens in a text are ordinary text. Bytes that are
    not UTF-8 are read as U+FFFD. An empty table gives an empty result.
    """

    def run(batches):
        coder = load(ranks)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                ids = [coder.encode(text.as_py().decode("utf-8", "replace")) for text in part.column("text")]
                offsets = np.concatenate([[0], np.cumsum([x.size for x in ids])]).astype(np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                decoded = [coder.decode(x) if with_decoded else None for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, flat), pa.array(decoded, pa.binary()), *(part.column(c) for c in more)],
                    ["doc_id", "ids", "decoded", *more],
                )

    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), text_bytes(text_col).alias("text"), *more)
    kinds = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in more]
    return texts.mapInArrow(run, ", ".join(["doc_id bigint, ids array<int>, decoded binary", *kinds]))


def with_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``; ids are hashed as little-endian unsigned 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids = [x.values.to_numpy(zero_copy_only=False).astype("<u4") for x in batch.column("ids")]
            columns = [
                batch.column("doc_id"),
                pa.array([x.size for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in batch.column("decoded")], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the 50k byte-level vocabulary and decoded again."""
    return with_digests(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks()))
