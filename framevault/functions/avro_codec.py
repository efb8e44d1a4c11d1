"""Avro binary encoding of single record bodies, used inside Spark tasks.

The Spark build this library targets has no ``from_avro``/``to_avro`` and
Python has no Avro package installed, so the few per-row steps that must
look inside a body (validating it, decoding it to columns or JSON, encoding
table rows as bodies) use this module from ``mapInArrow`` functions. It is
deliberately small: a schema is compiled once per task into closures, and
each closure reads or writes one value of the Avro binary encoding
(https://avro.apache.org/docs/current/specification/#binary-encoding).

Container files, routing, windows and everything else stay in Spark.
"""

from __future__ import annotations

import base64
import datetime as _dt
import json
import math
import re
import struct
import sys
from decimal import Decimal

import numpy as np

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

_F32 = struct.Struct("<f")
_F64 = struct.Struct("<d")
_EPOCH_DAY = _dt.date(1970, 1, 1)
_EPOCH_TS = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


class AvroError(ValueError):
    """A body or a schema that cannot be read."""


def allow_deep_nesting() -> None:
    """Let this process follow records nested some 300,000 levels deep.

    The readers below are plain Python functions, whose calls take no C stack."""
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1_000_000))


# --------------------------------------------------------------------------
# Schema model
# --------------------------------------------------------------------------


def parse_schema(text: str | dict | list):
    """Parse Avro schema JSON into a tree of dicts with named types resolved.

    Every node has ``type``; named types carry ``fullname`` and ``name``;
    references to a named type (including recursive ones) point at the same
    dict object, so the tree may contain cycles.
    """
    obj = json.loads(text) if isinstance(text, str) else text
    return _parse(obj, None, {})


def _split_name(name: str, namespace: str | None) -> tuple[str, str]:
    if "." in name:
        return name, name.rsplit(".", 1)[1]
    if namespace:
        return f"{namespace}.{name}", name
    return name, name


def _parse(obj, namespace, names):
    if isinstance(obj, str):
        if obj in PRIMITIVES:
            return {"type": obj}
        for candidate in ((f"{namespace}.{obj}" if namespace and "." not in obj else obj), obj):
            if candidate in names:
                return names[candidate]
        raise AvroError(f"unknown type name {obj!r}")
    if isinstance(obj, list):
        return {"type": "union", "branches": [_parse(b, namespace, names) for b in obj]}
    if not isinstance(obj, dict):
        raise AvroError(f"not a schema: {obj!r}")
    kind = obj.get("type")
    if isinstance(kind, (dict, list)):
        return _parse(kind, namespace, names)
    if kind in PRIMITIVES:
        node = {"type": kind}
        logical = obj.get("logicalType")
        if logical:
            node["logical"] = logical
            if logical == "decimal":
                node["scale"] = int(obj.get("scale", 0))
                node["precision"] = int(obj.get("precision", 0))
        return node
    if kind in ("record", "error", "enum", "fixed"):
        ns = obj.get("namespace", namespace)
        ns = ns or None
        fullname, simple = _split_name(obj["name"], ns)
        own_ns = fullname.rsplit(".", 1)[0] if "." in fullname else None
        node = {"type": "record" if kind == "error" else kind, "fullname": fullname, "name": simple,
                "aliases": [_split_name(a, own_ns)[0] for a in obj.get("aliases", [])]}
        names[fullname] = node
        if kind == "enum":
            node["symbols"] = list(obj["symbols"])
            if "default" in obj:
                node["default"] = obj["default"]
        elif kind == "fixed":
            node["size"] = int(obj["size"])
            if obj.get("logicalType") == "decimal":
                node["logical"] = "decimal"
                node["scale"] = int(obj.get("scale", 0))
                node["precision"] = int(obj.get("precision", 0))
        else:
            fields = []
            for f in obj["fields"]:
                field = {"name": f["name"], "type": _parse(f["type"], own_ns, names),
                         "aliases": list(f.get("aliases", []))}
                if "default" in f:
                    field["default"] = f["default"]
                fields.append(field)
            node["fields"] = fields
        return node
    if kind == "array":
        return {"type": "array", "items": _parse(obj["items"], namespace, names)}
    if kind == "map":
        return {"type": "map", "values": _parse(obj["values"], namespace, names)}
    if isinstance(kind, str):
        return _parse(kind, namespace, names)
    raise AvroError(f"bad schema node {obj!r}")


# --------------------------------------------------------------------------
# Primitive readers
# --------------------------------------------------------------------------


def read_long(buf, pos):
    try:
        b = buf[pos]
        pos += 1
        n = b & 0x7F
        shift = 7
        while b & 0x80:
            if shift > 63:
                raise AvroError("invalid long encoding")
            b = buf[pos]
            pos += 1
            n |= (b & 0x7F) << shift
            shift += 7
    except IndexError:
        raise AvroError("ran out of bytes") from None
    n &= 0xFFFFFFFFFFFFFFFF
    return (n >> 1) ^ -(n & 1), pos


def read_int(buf, pos):
    try:
        b = buf[pos]
        pos += 1
        n = b & 0x7F
        shift = 7
        while b & 0x80:
            if shift > 28:
                raise AvroError("invalid int encoding")
            b = buf[pos]
            pos += 1
            n |= (b & 0x7F) << shift
            shift += 7
    except IndexError:
        raise AvroError("ran out of bytes") from None
    n &= 0xFFFFFFFF
    return (n >> 1) ^ -(n & 1), pos


def _read_bytes(buf, pos):
    n, pos = read_long(buf, pos)
    if n < 0:
        raise AvroError("negative length")
    end = pos + n
    if end > len(buf):
        raise AvroError("ran out of bytes")
    return buf[pos:end], end


def _need(buf, end):
    if end > len(buf):
        raise AvroError("ran out of bytes")


def _blocks(buf, pos, read_item):
    """Read an array or map body; ``read_item`` returns (item, pos)."""
    items = []
    while True:
        count, pos = read_long(buf, pos)
        if count == 0:
            return items, pos
        if count < 0:
            count = -count
            size, pos = read_long(buf, pos)
            if size < 0:
                raise AvroError("negative length")
        for _ in range(count):
            item, pos = read_item(buf, pos)
            items.append(item)


# --------------------------------------------------------------------------
# Decoding to Python values (typed tables)
# --------------------------------------------------------------------------


def _unscaled(raw: bytes) -> int:
    return int.from_bytes(raw, "big", signed=True) if raw else 0


def _members(union) -> list[int]:
    """Positions of a union's branches other than null."""
    return [i for i, b in enumerate(union["branches"]) if b["type"] != "null"]


def compile_reader(node, _memo=None):
    """Return ``read(buf, pos) -> (value, pos)`` for a schema node.

    Values: enums are symbols, decimals ``Decimal``, dates days since 1970,
    timestamps microseconds since 1970 (UTC), maps dicts, records dicts,
    a null-or-T, int-or-long or float-or-double union the value or None, other
    unions a dict ``{"member<i>": value}`` as Spark represents them, counting
    the branches other than null.
    """
    memo = {} if _memo is None else _memo
    if id(node) in memo:
        cell = memo[id(node)]
        return lambda buf, pos: cell[0](buf, pos)
    t = node["type"]
    logical = node.get("logical")
    if t == "null":
        return lambda buf, pos: (None, pos)
    if t == "boolean":
        def rd(buf, pos):
            _need(buf, pos + 1)
            return buf[pos] == 1, pos + 1
        return rd
    if t in ("int", "long"):
        base = read_int if t == "int" else read_long
        if logical == "timestamp-millis":
            def rd(buf, pos):
                v, pos = base(buf, pos)
                return v * 1000, pos
            return rd
        return base
    if t == "float":
        def rd(buf, pos):
            _need(buf, pos + 4)
            return _F32.unpack_from(buf, pos)[0], pos + 4
        return rd
    if t == "double":
        def rd(buf, pos):
            _need(buf, pos + 8)
            return _F64.unpack_from(buf, pos)[0], pos + 8
        return rd
    if t == "bytes":
        if logical == "decimal":
            scale = node["scale"]
            def rd(buf, pos):
                raw, pos = _read_bytes(buf, pos)
                return Decimal(_unscaled(raw)).scaleb(-scale), pos
            return rd
        def rd(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            return bytes(raw), pos
        return rd
    if t == "string":
        def rd(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            return bytes(raw).decode("utf-8", "replace"), pos
        return rd
    if t == "fixed":
        size = node["size"]
        if logical == "decimal":
            scale = node["scale"]
            def rd(buf, pos):
                _need(buf, pos + size)
                return Decimal(_unscaled(buf[pos:pos + size])).scaleb(-scale), pos + size
            return rd
        def rd(buf, pos):
            _need(buf, pos + size)
            return bytes(buf[pos:pos + size]), pos + size
        return rd
    if t == "enum":
        symbols = node["symbols"]
        def rd(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < len(symbols):
                raise AvroError("enum index out of range")
            return symbols[i], pos
        return rd
    if t == "array":
        item = compile_reader(node["items"], memo)
        return lambda buf, pos: _blocks(buf, pos, item)
    if t == "map":
        value = compile_reader(node["values"], memo)
        def entry(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            v, pos = value(buf, pos)
            return (bytes(raw).decode("utf-8", "replace"), v), pos
        def rd(buf, pos):
            pairs, pos = _blocks(buf, pos, entry)
            return dict(pairs), pos
        return rd
    if t == "union":
        branches = node["branches"]
        readers = [compile_reader(b, memo) for b in branches]
        members = _members(node)
        kinds = {branches[i]["type"] for i in members}
        plain = len(members) == 1 or kinds in ({"int", "long"}, {"float", "double"})
        keys = {i: f"member{n}" for n, i in enumerate(members)}
        def rd(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < len(readers):
                raise AvroError("union branch out of range")
            v, pos = readers[i](buf, pos)
            if plain or v is None:
                return v, pos
            return {keys[i]: v}, pos
        return rd
    if t == "record":
        cell = [None]
        memo[id(node)] = cell
        fields = [(f["name"], compile_reader(f["type"], memo)) for f in node["fields"]]
        def rd(buf, pos):
            out = {}
            for name, reader in fields:
                out[name], pos = reader(buf, pos)
            return out, pos
        cell[0] = rd
        return rd
    raise AvroError(f"unsupported type {t}")


# --------------------------------------------------------------------------
# Decoding straight to JSON text
# --------------------------------------------------------------------------


def _json_float(v: float) -> str:
    if math.isnan(v):
        return '"NaN"'
    if math.isinf(v):
        return '"Infinity"' if v > 0 else '"-Infinity"'
    return repr(v)


def _json_decimal(unscaled: int, scale: int) -> str:
    if scale <= 0:
        return str(unscaled * 10 ** (-scale))
    sign = "-" if unscaled < 0 else ""
    digits = str(abs(unscaled)).rjust(scale + 1, "0")
    return f"{sign}{digits[:-scale]}.{digits[-scale:]}"


_NEEDS_ESCAPE = re.compile(r'["\\\x00-\x1f]')


def _json_str(s: str) -> str:
    if _NEEDS_ESCAPE.search(s) is None:
        return '"' + s + '"'
    return json.dumps(s, ensure_ascii=False)


def format_timestamp_micros(micros: int) -> str:
    """ISO-8601 UTC text with six fractional digits, e.g. 2026-03-02T00:42:01.318328Z, for any year."""
    return f"{np.datetime64(micros // 1_000_000, 's')}.{micros % 1_000_000:06d}Z"


def format_date_days(days: int) -> str:
    return str(np.datetime64(days, "D"))


def compile_json_reader(node, _memo=None, sort_maps: bool = False):
    """Return ``read(buf, pos) -> (json_text, pos)`` rendering one value.

    Rules: NaN and infinities as the strings "NaN", "Infinity", "-Infinity";
    bytes and fixed as standard base64; enums as symbols; a union as its
    branch's value; decimals as numbers at their scale; dates as yyyy-MM-dd;
    timestamps as yyyy-MM-ddTHH:mm:ss.ffffffZ (UTC). With ``sort_maps`` map
    entries are ordered by key, giving one text per value for comparisons.
    """
    memo = {} if _memo is None else _memo
    if id(node) in memo:
        cell = memo[id(node)]
        return lambda buf, pos: cell[0](buf, pos)
    t = node["type"]
    logical = node.get("logical")
    if t == "null":
        return lambda buf, pos: ("null", pos)
    if t == "boolean":
        def rd(buf, pos):
            _need(buf, pos + 1)
            return ("true" if buf[pos] == 1 else "false"), pos + 1
        return rd
    if t in ("int", "long"):
        base = read_int if t == "int" else read_long
        if logical == "date":
            def rd(buf, pos):
                v, pos = base(buf, pos)
                return f'"{format_date_days(v)}"', pos
            return rd
        if logical in ("timestamp-micros", "timestamp-millis"):
            mult = 1000 if logical == "timestamp-millis" else 1
            def rd(buf, pos):
                v, pos = base(buf, pos)
                return f'"{format_timestamp_micros(v * mult)}"', pos
            return rd
        def rd(buf, pos):
            v, pos = base(buf, pos)
            return str(v), pos
        return rd
    if t == "float":
        def rd(buf, pos):
            _need(buf, pos + 4)
            return _json_float(_F32.unpack_from(buf, pos)[0]), pos + 4
        return rd
    if t == "double":
        def rd(buf, pos):
            _need(buf, pos + 8)
            return _json_float(_F64.unpack_from(buf, pos)[0]), pos + 8
        return rd
    if t in ("bytes", "fixed"):
        if t == "bytes":
            def raw_of(buf, pos):
                return _read_bytes(buf, pos)
        else:
            size = node["size"]
            def raw_of(buf, pos):
                _need(buf, pos + size)
                return buf[pos:pos + size], pos + size
        if logical == "decimal":
            scale = node["scale"]
            def rd(buf, pos):
                raw, pos = raw_of(buf, pos)
                return _json_decimal(_unscaled(raw), scale), pos
            return rd
        def rd(buf, pos):
            raw, pos = raw_of(buf, pos)
            return '"' + base64.b64encode(bytes(raw)).decode("ascii") + '"', pos
        return rd
    if t == "string":
        def rd(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            return _json_str(bytes(raw).decode("utf-8", "replace")), pos
        return rd
    if t == "enum":
        symbols = [_json_str(s) for s in node["symbols"]]
        def rd(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < len(symbols):
                raise AvroError("enum index out of range")
            return symbols[i], pos
        return rd
    if t == "array":
        item = compile_json_reader(node["items"], memo, sort_maps)
        def rd(buf, pos):
            items, pos = _blocks(buf, pos, item)
            return "[" + ",".join(items) + "]", pos
        return rd
    if t == "map":
        value = compile_json_reader(node["values"], memo, sort_maps)
        def entry(buf, pos):
            raw, pos = _read_bytes(buf, pos)
            v, pos = value(buf, pos)
            return _json_str(bytes(raw).decode("utf-8", "replace")) + ":" + v, pos
        def rd(buf, pos):
            items, pos = _blocks(buf, pos, entry)
            if sort_maps:
                items.sort()
            return "{" + ",".join(items) + "}", pos
        return rd
    if t == "union":
        readers = [compile_json_reader(b, memo, sort_maps) for b in node["branches"]]
        def rd(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < len(readers):
                raise AvroError("union branch out of range")
            return readers[i](buf, pos)
        return rd
    if t == "record":
        cell = [None]
        memo[id(node)] = cell
        fields = [(_json_str(f["name"]) + ":", compile_json_reader(f["type"], memo, sort_maps)) for f in node["fields"]]
        def rd(buf, pos):
            parts = []
            for prefix, reader in fields:
                v, pos = reader(buf, pos)
                parts.append(prefix + v)
            return "{" + ",".join(parts) + "}", pos
        cell[0] = rd
        return rd
    raise AvroError(f"unsupported type {t}")


# --------------------------------------------------------------------------
# Skipping (validation and trimming)
# --------------------------------------------------------------------------


def _zero_width(node, _seen=None) -> bool:
    """True when every value of the schema is encoded in zero bytes."""
    seen = set() if _seen is None else _seen
    if id(node) in seen:
        return False
    t = node["type"]
    if t == "null":
        return True
    if t == "fixed":
        return node["size"] == 0
    if t == "record":
        seen.add(id(node))
        return all(_zero_width(f["type"], seen) for f in node["fields"])
    return False


def compile_skipper(node, _memo=None):
    """Return ``skip(buf, pos) -> pos`` that checks one value and returns its end."""
    memo = {} if _memo is None else _memo
    if id(node) in memo:
        cell = memo[id(node)]
        return lambda buf, pos: cell[0](buf, pos)
    t = node["type"]
    if t == "null":
        return lambda buf, pos: pos
    if t in ("boolean", "float", "double", "fixed"):
        width = {"boolean": 1, "float": 4, "double": 8}.get(t) or node["size"]
        def sk(buf, pos):
            end = pos + width
            _need(buf, end)
            return end
        return sk
    if t == "int":
        return lambda buf, pos: read_int(buf, pos)[1]
    if t == "long":
        return lambda buf, pos: read_long(buf, pos)[1]
    if t in ("bytes", "string"):
        return lambda buf, pos: _read_bytes(buf, pos)[1]
    if t == "enum":
        n = len(node["symbols"])
        def sk(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < n:
                raise AvroError("enum index out of range")
            return pos
        return sk
    if t == "array" and _zero_width(node["items"]):
        # Items of no bytes: a block of any count ends where it starts.
        def sk(buf, pos):
            while True:
                count, pos = read_long(buf, pos)
                if count == 0:
                    return pos
                if count < 0:
                    size, pos = read_long(buf, pos)
                    if size < 0:
                        raise AvroError("negative length")
        return sk
    if t in ("array", "map"):
        inner = compile_skipper(node["items"] if t == "array" else node["values"], memo)
        if t == "map":
            value = inner
            def inner(buf, pos):
                return value(buf, _read_bytes(buf, pos)[1])
        def sk(buf, pos):
            while True:
                count, pos = read_long(buf, pos)
                if count == 0:
                    return pos
                if count < 0:
                    count = -count
                    size, pos = read_long(buf, pos)
                    if size < 0:
                        raise AvroError("negative length")
                for _ in range(count):
                    pos = inner(buf, pos)
        return sk
    if t == "union":
        skippers = [compile_skipper(b, memo) for b in node["branches"]]
        def sk(buf, pos):
            i, pos = read_int(buf, pos)
            if not 0 <= i < len(skippers):
                raise AvroError("union branch out of range")
            return skippers[i](buf, pos)
        return sk
    if t == "record":
        cell = [None]
        memo[id(node)] = cell
        fields = [compile_skipper(f["type"], memo) for f in node["fields"]]
        def sk(buf, pos):
            for f in fields:
                pos = f(buf, pos)
            return pos
        cell[0] = sk
        return sk
    raise AvroError(f"unsupported type {t}")


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------


def write_long(out: bytearray, v: int) -> None:
    n = ((v << 1) ^ (v >> 63)) & 0xFFFFFFFFFFFFFFFF
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)


def _write_bytes(out: bytearray, raw: bytes) -> None:
    write_long(out, len(raw))
    out += raw


def _unscaled_of(v, scale: int) -> int:
    if isinstance(v, int):
        return v
    return int(Decimal(v).scaleb(scale).to_integral_exact())


def _minimal_twos_complement(n: int) -> bytes:
    length = max(1, (n + (n < 0)).bit_length() // 8 + 1)
    return n.to_bytes(length, "big", signed=True)


def _micros_of(v) -> int:
    if isinstance(v, int):
        return v
    if v.tzinfo is None:
        v = v.replace(tzinfo=_dt.timezone.utc)
    delta = v - _EPOCH_TS
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def _days_of(v) -> int:
    return v if isinstance(v, int) else (v - _EPOCH_DAY).days


def _fits(node, v) -> bool:
    t = node["type"]
    if t == "null":
        return v is None
    if v is None:
        return False
    if t == "boolean":
        return isinstance(v, bool)
    if t in ("int", "long"):
        if t == "int" and isinstance(v, int) and not -(2**31) <= v < 2**31:
            return False
        return not isinstance(v, bool) and isinstance(v, (int, _dt.date))
    if t in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if t in ("bytes", "fixed"):
        return isinstance(v, (bytes, bytearray, Decimal)) or (t == "bytes" and node.get("logical") == "decimal")
    if t in ("string", "enum"):
        return isinstance(v, str)
    if t == "array":
        return isinstance(v, (list, tuple))
    if t in ("map", "record"):
        return isinstance(v, (dict, list))
    return False


def compile_writer(node, _memo=None):
    """Return ``write(value, out: bytearray)`` appending one Avro value.

    Accepts the value forms ``compile_reader`` produces, plus ``datetime``
    and ``date`` objects for timestamp and date fields and lists of
    (key, value) pairs for maps. Raises AvroError for values the schema
    does not admit.
    """
    memo = {} if _memo is None else _memo
    if id(node) in memo:
        cell = memo[id(node)]
        return lambda v, out: cell[0](v, out)
    t = node["type"]
    logical = node.get("logical")
    if t == "null":
        def wr(v, out):
            if v is not None:
                raise AvroError("expected null")
        return wr
    if t == "boolean":
        def wr(v, out):
            out.append(1 if v else 0)
        return wr
    if t in ("int", "long"):
        if logical in ("timestamp-micros", "local-timestamp-micros"):
            return lambda v, out: write_long(out, _micros_of(v))
        if logical in ("timestamp-millis", "local-timestamp-millis"):
            return lambda v, out: write_long(out, _micros_of(v) // 1000)
        if logical == "date":
            return lambda v, out: write_long(out, _days_of(v))
        def wr(v, out):
            if v is None:
                raise AvroError("null for non-null field")
            write_long(out, int(v))
        return wr
    if t == "float":
        return lambda v, out: out.extend(_F32.pack(v))
    if t == "double":
        return lambda v, out: out.extend(_F64.pack(v))
    if t == "bytes":
        if logical == "decimal":
            scale = node["scale"]
            return lambda v, out: _write_bytes(out, _minimal_twos_complement(_unscaled_of(v, scale)))
        return lambda v, out: _write_bytes(out, bytes(v))
    if t == "string":
        def wr(v, out):
            _write_bytes(out, v.encode("utf-8"))
        return wr
    if t == "fixed":
        size = node["size"]
        if logical == "decimal":
            scale = node["scale"]
            return lambda v, out: out.extend(_unscaled_of(v, scale).to_bytes(size, "big", signed=True))
        def wr(v, out):
            if len(v) != size:
                raise AvroError("fixed value of wrong size")
            out += v
        return wr
    if t == "enum":
        index = {s: i for i, s in enumerate(node["symbols"])}
        def wr(v, out):
            if v not in index:
                raise AvroError(f"not an enum symbol: {v!r}")
            write_long(out, index[v])
        return wr
    if t == "array":
        item = compile_writer(node["items"], memo)
        def wr(v, out):
            if v is None:
                raise AvroError("null for non-null field")
            if v:
                write_long(out, len(v))
                for x in v:
                    item(x, out)
            out.append(0)
        return wr
    if t == "map":
        value = compile_writer(node["values"], memo)
        def wr(v, out):
            if v is None:
                raise AvroError("null for non-null field")
            pairs = list(v.items()) if isinstance(v, dict) else list(v)
            if pairs:
                write_long(out, len(pairs))
                for k, x in pairs:
                    _write_bytes(out, k.encode("utf-8"))
                    value(x, out)
            out.append(0)
        return wr
    if t == "union":
        branches = node["branches"]
        writers = [compile_writer(b, memo) for b in branches]
        members = _members(node)
        def wr(v, out):
            if isinstance(v, dict) and len(v) == 1 and next(iter(v)).startswith("member"):
                i = members[int(next(iter(v))[6:])]
                write_long(out, i)
                writers[i](v[next(iter(v))], out)
                return
            for i, b in enumerate(branches):
                if _fits(b, v):
                    write_long(out, i)
                    writers[i](v, out)
                    return
            raise AvroError("no union branch admits the value")
        return wr
    if t == "record":
        cell = [None]
        memo[id(node)] = cell
        fields = [(f["name"], compile_writer(f["type"], memo)) for f in node["fields"]]
        def wr(v, out):
            if v is None:
                raise AvroError("null for non-null field")
            for name, writer in fields:
                writer(v.get(name), out)
        cell[0] = wr
        return wr
    raise AvroError(f"unsupported type {t}")


def encode(node, value) -> bytes:
    out = bytearray()
    compile_writer(node)(value, out)
    return bytes(out)


# --------------------------------------------------------------------------
# Skipping with one generated function per schema
# --------------------------------------------------------------------------


def _is_recursive(node, _stack=None) -> bool:
    stack = [] if _stack is None else _stack
    if any(node is s for s in stack):
        return True
    t = node["type"]
    children = []
    if t == "record":
        children = [f["type"] for f in node["fields"]]
    elif t == "union":
        children = node["branches"]
    elif t == "array":
        children = [node["items"]]
    elif t == "map":
        children = [node["values"]]
    stack.append(node)
    found = any(_is_recursive(c, stack) for c in children)
    stack.pop()
    return found


class _Source:
    def __init__(self):
        self.lines: list[str] = []
        self.counter = 0

    def name(self, prefix: str) -> str:
        self.counter += 1
        return f"{prefix}{self.counter}"

    def emit(self, depth: int, line: str) -> None:
        self.lines.append("    " * depth + line)


def _emit_varint(src: _Source, depth: int, target: str | None, reader: str) -> None:
    """Read one zigzag varint at ``pos`` into ``target`` (or just skip it)."""
    b = src.name("b")
    src.emit(depth, f"{b} = buf[pos]")
    src.emit(depth, f"if {b} & 0x80:")
    src.emit(depth + 1, f"{target or '_'}, pos = {reader}(buf, pos)")
    src.emit(depth, "else:")
    src.emit(depth + 1, "pos += 1")
    if target:
        src.emit(depth + 1, f"{target} = ({b} >> 1) ^ -({b} & 1)")


def _emit_skip(src: _Source, depth: int, node) -> None:
    t = node["type"]
    if t == "null":
        return
    if t in ("boolean", "float", "double", "fixed"):
        width = {"boolean": 1, "float": 4, "double": 8}.get(t) or node["size"]
        if width:
            src.emit(depth, f"pos += {width}")
            src.emit(depth, "if pos > end: raise AvroError('ran out of bytes')")
        return
    if t in ("int", "long"):
        _emit_varint(src, depth, None, "read_int" if t == "int" else "read_long")
        return
    if t in ("bytes", "string"):
        n = src.name("n")
        _emit_varint(src, depth, n, "read_long")
        src.emit(depth, f"if {n} < 0: raise AvroError('negative length')")
        src.emit(depth, f"pos += {n}")
        src.emit(depth, "if pos > end: raise AvroError('ran out of bytes')")
        return
    if t == "enum":
        i = src.name("i")
        _emit_varint(src, depth, i, "read_int")
        src.emit(depth, f"if not 0 <= {i} < {len(node['symbols'])}: raise AvroError('enum index out of range')")
        return
    if t == "union":
        i = src.name("i")
        _emit_varint(src, depth, i, "read_int")
        branches = node["branches"]
        for k, branch in enumerate(branches):
            src.emit(depth, f"{'if' if k == 0 else 'elif'} {i} == {k}:")
            before = len(src.lines)
            _emit_skip(src, depth + 1, branch)
            if len(src.lines) == before:
                src.emit(depth + 1, "pass")
        src.emit(depth, "else:")
        src.emit(depth + 1, "raise AvroError('union branch out of range')")
        return
    if t in ("array", "map"):
        count = src.name("c")
        src.emit(depth, "while True:")
        _emit_varint(src, depth + 1, count, "read_long")
        src.emit(depth + 1, f"if {count} == 0: break")
        src.emit(depth + 1, f"if {count} < 0:")
        src.emit(depth + 2, f"{count} = -{count}")
        size = src.name("s")
        _emit_varint(src, depth + 2, size, "read_long")
        src.emit(depth + 2, f"if {size} < 0: raise AvroError('negative length')")
        if t == "array" and _zero_width(node["items"]):
            return
        src.emit(depth + 1, f"for _ in range({count}):")
        before = len(src.lines)
        if t == "map":
            _emit_skip(src, depth + 2, {"type": "string"})
        _emit_skip(src, depth + 2, node["items"] if t == "array" else node["values"])
        if len(src.lines) == before:
            src.emit(depth + 2, "pass")
        return
    if t == "record":
        for f in node["fields"]:
            _emit_skip(src, depth, f["type"])
        return
    raise AvroError(f"unsupported type {t}")


def compile_fast_skipper(node):
    """Like ``compile_skipper`` but as one generated function, avoiding a
    Python call per field; recursive schemas use ``compile_skipper``."""
    if _is_recursive(node):
        return compile_skipper(node)
    src = _Source()
    src.emit(0, "def skip(buf, pos):")
    src.emit(1, "end = len(buf)")
    src.emit(1, "try:")
    body_start = len(src.lines)
    _emit_skip(src, 2, node)
    if len(src.lines) == body_start:
        src.emit(2, "pass")
    src.emit(1, "except IndexError:")
    src.emit(2, "raise AvroError('ran out of bytes') from None")
    src.emit(1, "return pos")
    scope = {"AvroError": AvroError, "read_int": read_int, "read_long": read_long}
    exec("\n".join(src.lines), scope)
    return scope["skip"]
