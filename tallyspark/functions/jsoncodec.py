"""JSON decoding and canonical JSON for event payloads.

Messages arrive as JSON text in any key order and spacing. The hash chain and
the payload comparisons need one exact byte form, the canonical JSON: keys
sorted by code point at every level, no white space, ASCII only with lowercase
``\\uXXXX`` escapes, integers as integers and doubles in shortest round-trip
form (``100.0``, ``1e-05``, ``1.5e+16``, ``NaN``).

Spark's own JSON writer differs from that form for doubles, non-ASCII and
control characters, so decoding runs once per message in an Arrow-batched
Python function built on the standard ``json`` module. It returns the
object's top-level members, each already canonical, and every later step
(rules, routing, payload assembly, hashing) runs as native Spark expressions
over those members.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyspark.schemas import DECODED_OBJECT, JSON_MEMBER


_ENCODE = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=True, allow_nan=True
).encode

_MEMBER_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("scalar", pa.string()),
        ("text", pa.string()),
    ]
)


def load_json(text: str):
    """``json.loads`` for text of any depth and numbers of any length.

    The fast decoder gives up on deeply nested text. The standard library's
    Python version goes as deep as the recursion limit, which no text needs
    to exceed by more than a few frames for each of its characters.
    """
    sys.set_int_max_str_digits(0)
    try:
        return json.loads(text)
    except RecursionError:
        decoder = json.JSONDecoder()
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(limit + 3 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(limit)


def canonical_json(value) -> str:
    """The canonical JSON text of a decoded value of any depth."""
    try:
        return _ENCODE(value)
    except RecursionError:
        return _deep_text(value)


def _deep_text(value) -> str:
    out, waiting = [], [(False, value)]
    while waiting:
        is_text, item = waiting.pop()
        if is_text:
            out.append(item)
        elif isinstance(item, dict) and item:
            waiting.append((True, "}"))
            for i, key in enumerate(sorted(item, reverse=True), 1):
                comma = "" if i == len(item) else ","
                waiting += [(False, item[key]), (True, comma + _escape(key) + ":")]
            waiting.append((True, "{"))
        elif isinstance(item, list) and item:
            waiting.append((True, "]"))
            for i in range(len(item) - 1, -1, -1):
                waiting += [(False, item[i]), (True, "," if i else "")]
            waiting.append((True, "["))
        else:
            out.append(_ENCODE(item))
    return "".join(out)


_escape = json.encoder.encode_basestring_ascii
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _float_text(value: float) -> str:
    if value != value:
        return "NaN"
    if value == math.inf:
        return "Infinity"
    if value == -math.inf:
        return "-Infinity"
    return float.__repr__(value)


def _describe(value):
    """``(kind, scalar, canonical text)`` of one decoded value."""
    t = type(value)
    if t is str:
        return "string", _utf8_safe(value), _escape(value)
    if t is bool:
        text = "true" if value else "false"
        return "boolean", text, text
    if t is int:
        text = int.__repr__(value)
        return "integer", text, text
    if t is float:
        text = _float_text(value)
        return "float", text, text
    if value is None:
        return "null", None, "null"
    if t is dict:
        return "object", None, canonical_json(value)
    return "array", None, canonical_json(value)


def _all_finite(value) -> bool:
    waiting = [value]
    while waiting:
        item = waiting.pop()
        if isinstance(item, float) and not math.isfinite(item):
            return False
        if isinstance(item, dict):
            waiting += item.values()
        elif isinstance(item, list):
            waiting += item
    return True


def _utf8_safe(text: str) -> str:
    """Arrow needs valid UTF-8; lone surrogates from ``\\ud800`` escapes become U+FFFD."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _value_text(value) -> str:
    """Canonical text of one decoded value."""
    t = type(value)
    if t is str:
        return _escape(value)
    if t is int:
        return int.__repr__(value)
    if t is float:
        return _float_text(value)
    if t is bool:
        return "true" if value else "false"
    if value is None:
        return "null"
    return canonical_json(value)


def split_fragments(keys: list, fragments: list, split: tuple[str, ...]) -> list:
    """Canonical text of the members between the split keys, in key order.

    ``keys`` are sorted and ``fragments`` are their canonical ``"key":value``
    texts. Returns ``len(split) + 1`` segments; segment ``i`` joins the
    members whose key sorts after ``split[i-1]`` and before ``split[i]``,
    ``None`` when empty. Members whose key is a split key are left out.
    """
    buckets = [[] for _ in range(len(split) + 1)]
    position = 0
    for key, fragment in zip(keys, fragments):
        while position < len(split) and key > split[position]:
            position += 1
        if position < len(split) and key == split[position]:
            continue
        buckets[position].append(fragment)
    return [",".join(b) if b else None for b in buckets]


def _make_batch_decoder(pick: tuple[str, ...], split: tuple[str, ...]):
    def decode_batch(texts: pa.Array) -> pa.Array:
        readable, finite, canonical = [], [], []
        picked = {key: ([], [], [], []) for key in pick}
        segments, segment_offsets = [], [0]
        for text in texts.to_pylist():
            obj = None
            if text is not None:
                try:
                    obj = load_json(text)
                except ValueError:
                    obj = None
            if type(obj) is not dict:
                readable.append(False)
                finite.append(None)
                canonical.append(None)
                for kinds, scalars, fragments, absent in picked.values():
                    kinds.append(None)
                    scalars.append(None)
                    fragments.append(None)
                    absent.append(True)
                segment_offsets.append(len(segments))
                continue
            keys = sorted(obj)
            values = [_value_text(obj[k]) for k in keys]
            fragments_all = [_escape(k) + ":" + v for k, v in zip(keys, values)]
            ok_finite = True
            for v, k in zip(values, keys):
                if ("NaN" in v or "Infinity" in v) and not _all_finite(obj[k]):
                    ok_finite = False
                    break
            readable.append(True)
            finite.append(ok_finite)
            canonical.append("{" + ",".join(fragments_all) + "}")
            for key, (kinds, scalars, fragments, absent) in picked.items():
                if key in obj:
                    kind, scalar, value_text = _describe(obj[key])
                    kinds.append(kind)
                    scalars.append(scalar)
                    fragments.append(_escape(key) + ":" + value_text)
                    absent.append(False)
                else:
                    kinds.append(None)
                    scalars.append(None)
                    fragments.append(None)
                    absent.append(True)
            if split:
                segments.extend(split_fragments(keys, fragments_all, split))
            segment_offsets.append(len(segments))
        unreadable = pa.array([not ok for ok in readable], pa.bool_())
        arrays = [pa.array(readable, pa.bool_()), pa.array(finite, pa.bool_()), pa.array(canonical, pa.string())]
        names = ["readable", "finite", "canonical"]
        if pick:
            columns = []
            for key in pick:
                kinds, scalars, fragments, absent = picked[key]
                columns.append(
                    pa.StructArray.from_arrays(
                        [pa.array(kinds, pa.string()), pa.array(scalars, pa.string()), pa.array(fragments, pa.string())],
                        fields=list(_MEMBER_TYPE),
                        mask=pa.array(absent, pa.bool_()),
                    )
                )
            arrays.append(pa.StructArray.from_arrays(columns, names=list(pick), mask=unreadable))
            names.append("picked")
        if split:
            arrays.append(
                pa.ListArray.from_arrays(pa.array(segment_offsets, pa.int32()), pa.array(segments, pa.string()), mask=unreadable)
            )
            names.append("segments")
        return pa.StructArray.from_arrays(arrays, names=names)

    return decode_batch


def _decoded_type(pick: tuple[str, ...], split: tuple[str, ...]) -> StructType:
    fields = list(DECODED_OBJECT.fields)
    if pick:
        fields.append(StructField("picked", StructType([StructField(key, JSON_MEMBER, True) for key in pick]), True))
    if split:
        fields.append(StructField("segments", ArrayType(StringType(), True), True))
    return StructType(fields)


def with_decoded_json(
    df: DataFrame, text_col: str, out_col: str, pick: tuple[str, ...] = (), split: tuple[str, ...] = ()
) -> DataFrame:
    """``df`` plus ``out_col``: ``struct<readable, finite, canonical[, picked][, segments]>`` decoded from ``text_col``.

    ``canonical`` is the whole object in canonical form. ``picked`` holds the
    member (kind, scalar, canonical ``"key":value`` text) of each requested
    top-level key, null when absent. ``segments`` splits the canonical
    members around the sorted ``split`` keys (see ``split_fragments``), so an
    object with those keys replaced is one ``concat_ws`` away.

    Runs as one Arrow-batched ``mapInArrow`` step over the rows. The optimizer
    treats it as opaque, so filters on the decoded fields stay above it and
    each message is decoded exactly once, deterministically.
    """
    split = tuple(sorted(split))
    decode = _make_batch_decoder(tuple(pick), split)
    out_type = _decoded_type(tuple(pick), split)
    schema = StructType(list(df.schema.fields) + [StructField(out_col, out_type, True)])

    def run(batches):
        for batch in batches:
            decoded = decode(batch.column(text_col))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [decoded], names=list(batch.schema.names) + [out_col])

    return df.mapInArrow(run, schema)


@F.pandas_udf(ArrayType(StringType()))
def changed_keys(left: pd.Series, right: pd.Series) -> pd.Series:
    """Sorted top-level keys that only one of two JSON objects has or whose canonical values differ; null if either text is null."""

    def changed(one: str | None, other: str | None) -> list[str] | None:
        if one is None or other is None:
            return None
        a, b = ({key: _value_text(value) for key, value in load_json(text).items()} for text in (one, other))
        return [_utf8_safe(key) for key in sorted(a.keys() | b.keys()) if a.get(key) != b.get(key)]

    return pd.Series([changed(one, other) for one, other in zip(left, right)], dtype=object)


def string_value(m: Column) -> Column:
    """The scalar of a member when it is a JSON string, else null."""
    return F.when(m["kind"] == "string", m["scalar"])


def string_fragment(key: str, value: Column) -> Column:
    """The canonical member text ``"key":"value"`` for plain ASCII text without quotes or backslashes."""
    return F.concat(F.lit(canonical_json(key) + ':"'), value, F.lit('"'))


def object_with(segments: Column, fragments: list[Column]) -> Column:
    """Canonical object text from split segments and one member fragment (or null) per split key."""
    parts = []
    for i, fragment in enumerate(fragments):
        parts.extend([segments.getItem(i), fragment])
    parts.append(segments.getItem(len(fragments)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
