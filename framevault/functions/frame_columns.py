"""Column expressions for the wire frame: 0x00, a 4-byte big-endian signed
schema id, then the Avro binary body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = bytearray(b"\x00")
HEADER_BYTES = 5


def has_magic(value: Column) -> Column:
    """True when the payload is non-empty and starts with 0x00 (null for a null payload)."""
    return (F.length(value) > 0) & (F.substring(value, 1, 1) == F.lit(MAGIC))


def frame_schema_id(value: Column) -> Column:
    """Bytes 2 to 5 as a big-endian signed 32-bit int (ff ff ff ff is -1)."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    return F.shiftright(F.shiftleft(unsigned, 32), 32).cast("int")


def frame_body(value: Column) -> Column:
    """Every byte from the sixth on, possibly empty."""
    return F.substring(value, HEADER_BYTES + 1, 2147483647)


def frame_header(schema_id: Column) -> Column:
    """The five header bytes for a schema id."""
    return F.concat(F.lit(MAGIC), F.unhex(F.lpad(F.hex(schema_id.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, each maximal invalid subsequence becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
