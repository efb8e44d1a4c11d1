"""Property tests of the codec over generated schemas and values."""

from __future__ import annotations

import json
import math
import struct
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from framevault.functions import avro_codec as codec

PRIMS = ["boolean", "int", "long", "float", "double", "string", "bytes"]


def schemas():
    counter = iter(range(10**9))

    def named(kind):
        return f"{kind}{next(counter)}"

    leaf = st.one_of(
        st.sampled_from(PRIMS),
        st.builds(lambda n: {"type": "enum", "name": named("E"), "symbols": [f"S{i}" for i in range(n)]}, st.integers(1, 4)),
        st.builds(lambda n: {"type": "fixed", "name": named("F"), "size": n}, st.integers(0, 5)),
        st.just({"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 3}),
    )

    def extend(inner):
        return st.one_of(
            st.builds(lambda t: {"type": "array", "items": t}, inner),
            st.builds(lambda t: {"type": "map", "values": t}, inner),
            st.builds(lambda t: ["null", t], inner.filter(lambda t: not isinstance(t, list))),
            st.builds(lambda ts: {"type": "record", "name": named("R"),
                                  "fields": [{"name": f"f{i}", "type": t} for i, t in enumerate(ts)]},
                      st.lists(inner, min_size=1, max_size=4)),
        )

    return st.recursive(leaf, extend, max_leaves=8).map(
        lambda t: {"type": "record", "name": named("Top"), "fields": [{"name": "v", "type": t}]})


def value_for(draw, node):
    t = node["type"]
    if t == "boolean":
        return draw(st.booleans())
    if t == "int":
        return draw(st.integers(-(2**31), 2**31 - 1))
    if t == "long":
        return draw(st.integers(-(2**63), 2**63 - 1))
    if t == "float":
        return struct.unpack("<f", struct.pack("<f", draw(st.floats(width=32, allow_nan=True))))[0]
    if t == "double":
        return draw(st.floats(allow_nan=True))
    if t == "string":
        return draw(st.text(max_size=8))
    if t == "bytes" and node.get("logical") == "decimal":
        return Decimal(draw(st.integers(-(10**17), 10**17))).scaleb(-3)
    if t == "bytes":
        return draw(st.binary(max_size=8))
    if t == "fixed":
        return draw(st.binary(min_size=node["size"], max_size=node["size"]))
    if t == "enum":
        return draw(st.sampled_from(node["symbols"]))
    if t == "array":
        return [value_for(draw, node["items"]) for _ in range(draw(st.integers(0, 3)))]
    if t == "map":
        keys = draw(st.lists(st.text(max_size=4), max_size=3, unique=True))
        return {k: value_for(draw, node["values"]) for k in keys}
    if t == "union":
        inner = next(b for b in node["branches"] if b["type"] != "null")
        return None if draw(st.booleans()) else value_for(draw, inner)
    if t == "record":
        return {f["name"]: value_for(draw, f["type"]) for f in node["fields"]}
    raise AssertionError(t)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


@settings(max_examples=300, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.data(), schemas())
def test_round_trip_skip_and_json(data, schema):
    node = codec.parse_schema(json.dumps(schema))
    value = value_for(data.draw, node)
    body = codec.encode(node, value)
    decoded, end = codec.compile_reader(node)(body, 0)
    assert end == len(body) and same(decoded, value)
    assert codec.compile_skipper(node)(body + b"\x00\x01", 0) == len(body)
    text, end = codec.compile_json_reader(node)(body, 0)
    assert end == len(body)
    json.loads(text)
    fast = codec.compile_fast_skipper(node)
    assert fast(body + b"\x00\x01", 0) == len(body)
    for cut in range(len(body)):
        outcomes = []
        for skip in (codec.compile_skipper(node), fast):
            try:
                outcomes.append(skip(body[:cut], 0))
            except codec.AvroError:
                outcomes.append("error")
        assert outcomes[0] == outcomes[1]
        assert outcomes[0] == "error" or outcomes[0] <= cut


@settings(max_examples=200, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(schemas(), st.binary(max_size=24))
def test_fast_skipper_agrees_on_arbitrary_bytes(schema, junk):
    node = codec.parse_schema(json.dumps(schema))
    outcomes = []
    for skip in (codec.compile_skipper(node), codec.compile_fast_skipper(node)):
        try:
            outcomes.append(skip(junk, 0))
        except codec.AvroError:
            outcomes.append("error")
    assert outcomes[0] == outcomes[1]
