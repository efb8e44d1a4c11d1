"""The Avro body codec: golden bytes, round trips, malformed bodies, JSON rules."""

from __future__ import annotations

import json
import math
import struct
from decimal import Decimal

import pytest

from framevault.functions import avro_codec as codec

USER = ('{"type":"record","name":"User","namespace":"fixtures","fields":[{"name":"name","type":"string"},'
        '{"name":"type","type":{"type":"enum","name":"UserType","symbols":["ADMIN","REGULAR"]}},'
        '{"name":"details","type":{"type":"record","name":"UserDetails","fields":[{"name":"detailsId","type":["null","string"]}]}}]}')

# Body of the User record {name: TestName, type: ADMIN, details: {detailsId: detailsId}}.
GOLDEN_BODY = bytes.fromhex("10546573744e616d65" "00" "02" "1264657461696c734964")
VALUE = {"name": "TestName", "type": "ADMIN", "details": {"detailsId": "detailsId"}}


def test_golden_body_both_ways():
    node = codec.parse_schema(USER)
    assert codec.encode(node, VALUE) == GOLDEN_BODY
    value, end = codec.compile_reader(node)(GOLDEN_BODY, 0)
    assert value == VALUE and end == len(GOLDEN_BODY)


@pytest.mark.parametrize("body,ok", [
    (GOLDEN_BODY, True),
    (GOLDEN_BODY + bytes.fromhex("0e00"), True),   # trailing bytes are ignored
    (GOLDEN_BODY[:-3], False),                      # ran out of bytes
    (GOLDEN_BODY[:9] + b"\x04" + GOLDEN_BODY[10:], False),  # enum index 2 of 2 symbols
    (GOLDEN_BODY[:10] + b"\x04" + GOLDEN_BODY[11:], False),  # union branch 2 of 2
    (b"\x01", False),                               # negative length
    (b"", False),
])
def test_skipper_finds_complete_record(body, ok):
    skip = codec.compile_skipper(codec.parse_schema(USER))
    if ok:
        assert skip(body, 0) == len(GOLDEN_BODY)
    else:
        with pytest.raises(codec.AvroError):
            skip(body, 0)


def test_varints_and_extremes():
    node = codec.parse_schema('{"type":"record","name":"N","fields":[{"name":"i","type":"int"},{"name":"l","type":"long"}]}')
    for i, l in [(0, 0), (-1, -1), (2**31 - 1, 2**63 - 1), (-(2**31), -(2**63))]:
        body = codec.encode(node, {"i": i, "l": l})
        assert codec.compile_reader(node)(body, 0)[0] == {"i": i, "l": l}
    assert codec.encode(node, {"i": -1, "l": 1}) == b"\x01\x02"


def test_json_rules():
    schema = json.dumps({"type": "record", "name": "T", "fields": [
        {"name": "d", "type": "double"}, {"name": "f", "type": "float"},
        {"name": "b", "type": "bytes"}, {"name": "x", "type": {"type": "fixed", "name": "F2", "size": 2}},
        {"name": "amt", "type": {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 2}},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "m", "type": {"type": "map", "values": "long"}},
        {"name": "u", "type": ["null", "string"]},
    ]})
    node = codec.parse_schema(schema)
    body = codec.encode(node, {"d": float("nan"), "f": -0.0, "b": b"\x00\xff", "x": b"ab", "amt": Decimal("-0.05"),
                               "day": -1, "ts": -1, "m": {"k": 1}, "u": None})
    text, end = codec.compile_json_reader(node)(body, 0)
    assert end == len(body)
    parsed = json.loads(text)
    assert parsed["d"] == "NaN" and math.copysign(1, parsed["f"]) == -1
    assert parsed["b"] == "AP8=" and parsed["x"] == "YWI="
    assert parsed["amt"] == -0.05 and text.count("-0.05") == 1
    assert parsed["day"] == "1969-12-31"
    assert parsed["ts"] == "1969-12-31T23:59:59.999999Z"
    assert parsed["m"] == {"k": 1} and parsed["u"] is None
    assert list(parsed) == ["d", "f", "b", "x", "amt", "day", "ts", "m", "u"]


def test_decimal_bytes_are_minimal_twos_complement():
    node = codec.parse_schema('{"type":"bytes","logicalType":"decimal","precision":18,"scale":2}')
    assert codec.encode(node, Decimal("0.00")) == b"\x02\x00"
    assert codec.encode(node, Decimal("1.28")) == b"\x04\x00\x80"
    assert codec.encode(node, Decimal("-1.28")) == b"\x02\x80"


def test_recursive_record_any_depth():
    schema = ('{"type":"record","name":"Step","fields":[{"name":"who","type":"string"},'
              '{"name":"next","type":["null","Step"],"default":null}]}')
    node = codec.parse_schema(schema)
    value = None
    for i in range(40):
        value = {"who": f"s{i}", "next": value}
    body = codec.encode(node, value)
    assert codec.compile_skipper(node)(body, 0) == len(body)
    text, _ = codec.compile_json_reader(node)(body, 0)
    assert text.count('"next":{') == 39


def test_huge_count_of_empty_items_is_skipped_without_looping():
    node = codec.parse_schema('{"type":"record","name":"Z","fields":[{"name":"a","type":{"type":"array","items":"null"}}]}')
    body = bytearray()
    codec.write_long(body, 2**60)
    body.append(0)
    assert codec.compile_skipper(node)(bytes(body), 0) == len(body)
    assert codec.compile_fast_skipper(node)(bytes(body), 0) == len(body)


def test_deep_chains_and_far_dates():
    codec.allow_deep_nesting()
    node = codec.parse_schema('{"type":"record","name":"Link","fields":[{"name":"next","type":["null","Link"]}]}')
    levels = 5_000
    body = b"\x02" * levels + b"\x00"
    assert codec.compile_fast_skipper(node)(body, 0) == len(body)
    assert codec.compile_json_reader(node)(body, 0)[0] == '{"next":' * (levels + 1) + "null" + "}" * (levels + 1)
    assert codec.format_timestamp_micros(-1) == "1969-12-31T23:59:59.999999Z"
    assert codec.format_timestamp_micros(2**63 - 1).startswith("294247-01-10T04:00:54.775807")
    assert codec.format_date_days(2**31 - 1).startswith("5881580-07-11")


def test_unions_count_branches_as_spark_does():
    node = codec.parse_schema('["null", "int", "string"]')
    for value, body in ((None, b"\x00"), ({"member0": 3}, b"\x02\x06"), ({"member1": "a"}, b"\x04\x02a")):
        assert codec.compile_reader(node)(body, 0)[0] == value
        assert codec.encode(node, value) == body
    number = codec.parse_schema('["int", "long"]')
    for value in (3, 2**40):
        assert codec.compile_reader(number)(codec.encode(number, value), 0)[0] == value
