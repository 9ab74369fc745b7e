"""SHA-256 hash chains.

A row's hash is the lowercase hex SHA-256 of the UTF-8 bytes of the previous
row's hash text (empty for the first row) followed by the row's canonical
payload. Each hash needs the one before, so a chain is folded in order. The
fold streams Arrow batches of rows already partitioned by chain key and
sorted by (key, seq), carrying the running hash across batches and resetting
it at each new key; memory stays bounded by the batch size.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa


def make_folder(key_col: str, payload_col: str, start_hash_col: str, start_position_col: str):
    """An ``Iterator[RecordBatch] -> Iterator[RecordBatch]`` that folds chains.

    Input batches carry the key, payload, the key's starting hash (null for a
    new chain) and starting position (0 for a new chain). Output batches are
    the input plus ``chain_position``, ``previous_hash`` and ``event_hash``.
    """

    def fold(batches):
        current_key = object()
        previous = None
        position = 0
        for batch in batches:
            keys = batch.column(key_col).to_pylist()
            payloads = batch.column(payload_col).to_pylist()
            starts = batch.column(start_hash_col).to_pylist()
            start_positions = batch.column(start_position_col).to_pylist()
            positions, previous_hashes, hashes = [], [], []
            sha = hashlib.sha256
            for key, payload, start, start_position in zip(keys, payloads, starts, start_positions):
                if key != current_key:
                    current_key = key
                    previous = start
                    position = start_position or 0
                position += 1
                digest = sha(((previous or "") + payload).encode("utf-8")).hexdigest()
                positions.append(position)
                previous_hashes.append(previous)
                hashes.append(digest)
                previous = digest
            columns = list(batch.columns) + [
                pa.array(positions, pa.int64()),
                pa.array(previous_hashes, pa.string()),
                pa.array(hashes, pa.string()),
            ]
            names = list(batch.schema.names) + ["chain_position", "previous_hash", "event_hash"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return fold
