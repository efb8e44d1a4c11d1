"""Fill-in-the-middle examples: cut a text in three and put the middle last.

A model that reads prefix and suffix first learns to write what is between.
Cuts fall between units of text (by default a run of ASCII letters, or any
other single character), never inside a word or a character.

Spark draws the cuts and builds the outputs. Finding the place of the k-th unit
end is the only Python step. It treats the UTF-8 bytes of a whole Arrow batch as
64-bit words: a few additions and masks mark the unit-ending bytes of eight bytes
at once, a population count per word and a running sum count them, a binary
search finds the word that holds the k-th mark, and clearing lower marks leaves
its byte. No text is decoded or looped over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import slices
from framevault.sources.tables import spread, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_HIGH = np.uint64(0x8080808080808080)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)
_CASE = np.uint64(0x2020202020202020)
_ONES = 0x0101010101010101
_1, _8, _56 = np.uint64(1), np.uint64(8), np.uint64(56)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """For every byte, the mark of the byte after it."""
    after = marks >> _8
    after[:-1] |= marks[1:] << _56
    return after


def unit_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words whose bytes have their high bit set where a unit of a text ends.

    Text i takes bytes ``starts[i]`` to ``ends[i]`` of ``data``; texts follow each other."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    x = padded.view("<u8")
    # Adding 0x80 - 'a' sets the high bit of bytes from 'a' on, 0x7F - 'z' that of bytes after 'z'.
    lower = (x & _LOW7) | _CASE
    letter = (lower + np.uint64(_ONES * (0x80 - 0x61))) & ~(lower + np.uint64(_ONES * (0x7F - 0x7A))) & ~x & _HIGH
    # Continuation bytes are 10xxxxxx.
    inside = x & ~(x << _1) & _HIGH
    marks = _HIGH & ~_next_byte(inside) & ~(letter & _next_byte(letter))
    # A text's last byte always ends a unit, whatever the next text starts with.
    flags = marks.view(np.uint8)
    flags[ends[ends > starts] - 1] = 0x80
    return marks


def _rank(marks: np.ndarray, before: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Marked bytes before each byte position."""
    word, byte = position >> 3, (position & 7).astype(np.uint64)
    below = (_1 << (byte * _8)) - _1
    return before[word] + np.bitwise_count(marks[word] & below).astype(np.int64)


def _select(marks: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position after the k-th marked byte of the data, for k from 1."""
    word = np.searchsorted(before, k, "left") - 1
    left = k - before[word]
    bits = marks[word]
    for drop in range(1, 8):
        bits = np.where(left > drop, bits & (bits - _1), bits)
    lowest = bits & (~bits + _1)
    return word * 8 + np.bitwise_count(lowest - _1).astype(np.int64) // 8 + 1


def cut_positions(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the byte positions of its two cuts in order.

    A draw d of a text with n units cuts it after ``d % (n + 1)`` of them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    marks = unit_ends(data, starts, ends)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])
    # The data ends inside the last word, whose padding may be marked but is never counted.
    first = _rank(marks, before, starts)
    n = _rank(marks, before, ends) - first
    cuts = []
    for draw in draws:
        k = draw % (n + 1)
        cuts.append(np.where(k > 0, _select(marks, before, np.maximum(first + k, 1)) - starts, 0))
    return n, np.minimum(*cuts), np.maximum(*cuts)


def _add_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch]):
            draws = [part.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3)]
            n, first, second = cut_positions(part.column(1), draws)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n), pa.array(first), pa.array(second)],
                                             [*part.schema.names, "n", "_first", "_second"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, of these ``suffix_first`` percent with the suffix in front.

    Returns one row per input row: ``key, n`` (units), ``form, prefix_chars, middle_chars, output``. Form ``psm`` is
    prefix, suffix, middle, each after its marker; ``spm`` is suffix, prefix, middle; ``plain`` is the text as it was,
    with null lengths. All draws come from a hash of ``seed`` and the key, so a rerun gives the same examples.

    A null text counts as empty, and empty texts and those that contain a marker stay plain. Rows without a key share
    one draw; repeated rows are kept and come out alike. Other columns are neither read nor returned."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), name.alias("name")).select(
        "key", "text", *[F.conv(F.substring("name", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)])
    cut = drawn.mapInArrow(_add_cuts, f"key {docs.schema[key].dataType.simpleString()}, text string, h1 long, h2 long, "
                                      "h3 long, h4 long, n long, _first long, _second long")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col("text").contains(marker)
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= rate), "plain").when(
        F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    raw = F.col("text").cast("binary")

    def part(start: Column, end: Column | None = None) -> Column:
        size = F.lit(2**31 - 1) if end is None else (end - start).cast("int")
        return F.substring(raw, (start + 1).cast("int"), size).cast("string")

    parts = cut.withColumn("form", form).select(
        "key", "n", "form", "text", part(F.lit(0), F.col("_first")).alias("prefix"),
        part(F.col("_first"), F.col("_second")).alias("middle"), part(F.col("_second")).alias("suffix"))
    moved = F.col("form") != "plain"
    prefix, suffix = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    return parts.select(
        F.col("key").alias(key), "n", "form", F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"),
        F.when(~moved, F.col("text")).otherwise(F.concat(
            F.when(F.col("form") == "spm", F.concat(suffix, prefix)).otherwise(F.concat(prefix, suffix)),
            F.lit(MIDDLE), "middle")).alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made from.

    No part contains a marker, so the first one found of each kind is the one that was put there."""
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    front = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    first_suffix = F.split_part(front, F.lit(PREFIX), F.lit(1))
    return (
        F.when(form == "psm", F.concat(
            F.split_part(F.split_part(front, F.lit(SUFFIX), F.lit(1)), F.lit(PREFIX), F.lit(2)), middle,
            F.split_part(front, F.lit(SUFFIX), F.lit(2))))
        .when(form == "spm", F.concat(
            F.split_part(front, F.lit(PREFIX), F.lit(2)), middle, F.split_part(first_suffix, F.lit(SUFFIX), F.lit(2))))
        .otherwise(output)
    )


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, as digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(spread(table(spark, tables_dir, "documents")))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
