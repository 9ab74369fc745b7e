from __future__ import annotations

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.functions.jsoncodec import _make_batch_decoder

keys = st.text(min_size=0, max_size=6)
scalars = st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.floats(allow_nan=True, allow_infinity=True) | st.text(max_size=8)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(keys, inner, max_size=3), max_leaves=8)
objects = st.dictionaries(keys, values, max_size=8)


def decoded(text, split=()):
    return _make_batch_decoder((), split)(pa.array([text], pa.string())).to_pylist()[0]


def json_module_text(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=True, allow_nan=True)


@settings(max_examples=300, deadline=None)
@given(objects, st.sampled_from([None, 0, 2]))
def test_canonical_text_equals_json_module(obj, indent):
    result = decoded(json.dumps(obj, indent=indent))
    assert result["readable"] and result["canonical"] == json_module_text(obj)


@settings(max_examples=300, deadline=None)
@given(objects, st.text(max_size=5), st.text(max_size=5))
def test_segments_rebuild_the_annotated_object(obj, reason, status):
    split = ("rejection_reason", "validation_status")
    segments = decoded(json.dumps(obj), split)["segments"]
    added = [json_module_text({"rejection_reason": reason})[1:-1], json_module_text({"validation_status": status})[1:-1]]
    parts = [segments[0], added[0], segments[1], added[1], segments[2]]
    rebuilt = "{" + ",".join(p for p in parts if p is not None) + "}"
    expected = dict(obj)
    expected["rejection_reason"] = reason
    expected["validation_status"] = status
    assert rebuilt == json_module_text(expected)


def test_unreadable_texts():
    for text in ["", "{", "[1]", "null", "1", '"x"', "{} {}", "{'a': 1}", None]:
        assert decoded(text)["readable"] is False
