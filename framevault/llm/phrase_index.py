"""Phrase search in a positional inverted index, to find benchmark leaks.

The index is a table of segments. Each holds the postings of some documents:
every word's places in them, in order. A phrase is looked up in each segment by
itself: the places of its rarest word come first, and each further word, from
rare to common, keeps those that it follows at its own offset. No step needs the
postings of one word from all documents together, so a word that is everywhere
costs no more than its share of each segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from framevault.llm.common import slices, written
from framevault.sources.tables import table

#: Word characters: digits, letters after A-Z are lower-cased, and everything beyond ASCII.
WORD_BYTES = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
#: Places left free between documents, and the furthest a word may stray in proximity search.
GAP = 64
SEGMENT_BYTES = 6 << 20


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, in order."""
    return (text or "").encode().lower().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Positional index of all words of all documents, as a stored table.

    One row per segment: its documents (``keys``), their word counts (``sizes``),
    the hashes of its distinct words in order (``terms``), how often each occurs
    (``counts``) and, word by word, the distances between its places.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, limit=SEGMENT_BYTES)):
            known: dict[bytes, int] = {}
            sizes, of = [], []
            for x in batch.column(1).to_pylist():
                words = split_words(x)
                sizes.append(len(words))
                of.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words)))
            sizes = np.array(sizes, np.int32)
            places = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(np.arange(len(sizes), dtype=np.int32) * GAP, sizes)
            terms = np.fromiter(map(xxh3_64_intdigest, known), np.uint64, len(known))
            order = np.argsort(terms)
            rank = np.empty(len(terms), np.int32)
            rank[order] = np.arange(len(terms))
            ids = rank[np.concatenate(of)] if len(known) else np.empty(0, np.int32)
            steps = np.diff(places[np.argsort(ids, kind="stable")], prepend=np.int32(0))
            row = [part + number, batch.column(0).to_pylist(), sizes, terms[order].tobytes(), np.bincount(ids, minlength=len(terms)).astype(np.int32).tobytes(), steps.tobytes()]
            types = [pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], ["segment", "keys", "sizes", "terms", "counts", "steps"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return written(rows.mapInArrow(index, f"segment long, keys array<{kind}>, sizes array<int>, terms binary, counts binary, steps binary"), "phrase-index")


@dataclass
class Phrases:
    """Distinct phrases to look up: the words of each by number, and the items that hold it."""

    terms: np.ndarray
    words: list[np.ndarray]
    items: list[list]


def phrase_blocks(items: DataFrame, window: int, text: str, key: str, block_words: int) -> Iterator[Phrases]:
    """All windows of ``window`` words of the items, in blocks of about
    ``block_words`` words; an item with fewer words is one phrase."""
    found: dict[tuple[int, ...], list] = {}
    held = 0

    def packed() -> Phrases:
        terms, numbers = np.unique(np.array([t for p in found for t in p], np.uint64), return_inverse=True)
        return Phrases(terms, np.split(numbers, np.cumsum([len(p) for p in found])[:-1]), list(found.values()))

    for row in items.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        hashes = [xxh3_64_intdigest(x) for x in split_words(row.text)]
        for i in range(max(len(hashes) - window, 0) + 1 if hashes else 0):
            phrase = tuple(hashes[i : i + window])
            found.setdefault(phrase, []).append(row.key)
            held += len(phrase)
            if held >= block_words:
                yield packed()
                found, held = {}, 0
    if found:
        yield packed()


def _find(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray]]:
    """Phrases found in a segment, each with the places of its words, one row per occurrence."""
    at = np.searchsorted(terms, phrases.terms)
    at[at == len(terms)] = 0
    present = terms[at] == phrases.terms if len(terms) else np.zeros(len(at), bool)
    counts = np.where(present, ends[at + 1] - ends[at], 0) if len(terms) else np.zeros(len(at), int)
    for number, words in enumerate(phrases.words):
        frequency = counts[words]
        if not frequency.all():
            continue
        order = np.argsort(frequency, kind="stable")
        first = order[0]
        starts = places[ends[at[words[first]]] : ends[at[words[first]] + 1]]
        found = np.empty((len(starts), len(words)), np.int32)
        found[:, first] = starts
        for i in order[1:]:
            own = places[ends[at[words[i]]] : ends[at[words[i]] + 1]]
            aim = found[:, first] + (i - first)
            near = np.searchsorted(own, aim - slop)
            own = np.append(own, np.iinfo(np.int32).max)
            keep = own[near] <= aim + slop
            found[:, i] = own[near]
            found = found[keep]
            if not len(found):
                break
        if len(found):
            yield number, found


def search_index(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, text: str = "text", key: str = "item_id", block_words: int = 2_000_000) -> DataFrame:
    """Find every window of every item in the indexed documents.

    With ``slop`` 0 the words must follow each other exactly; else each may be up
    to ``slop`` (at most 63) places off its offset from the rarest one. Returns
    one row per document and item that match in a block of phrases: ``segment``
    and ``nth`` name the document, ``item`` is the item's key and ``places`` are
    the document's words that matched, counted from 0. Items are read in blocks,
    so their number isn't bounded by memory; null and wordless ones match nothing.
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must be from 0 to {GAP - 1}")
    spark = index.sparkSession
    kind = items.schema[key].dataType.simpleString()
    schema = f"segment long, nth int, item {kind}, places array<int>"
    hits = spark.createDataFrame([], schema)

    def searcher(sent):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ends = np.concatenate([[0], np.cumsum(np.frombuffer(row["counts"], np.int32))])
                    places = np.cumsum(np.frombuffer(row["steps"], np.int32), dtype=np.int32)
                    sizes = np.array(row["sizes"])
                    starts = np.cumsum(sizes + GAP) - sizes - GAP
                    matched: dict[tuple, list[np.ndarray]] = {}
                    for number, found in _find(sent.value, np.frombuffer(row["terms"], np.uint64), ends, places, slop):
                        of = np.searchsorted(starts, found[:, 0], "right") - 1
                        for nth in np.unique(of):
                            words = found[of == nth].ravel() - starts[nth]
                            for item in dict.fromkeys(sent.value.items[number]):
                                matched.setdefault((int(nth), item), []).append(words)
                    if matched:
                        yield pa.RecordBatch.from_pylist(
                            [{"segment": row["segment"], "nth": nth, "item": item, "places": np.unique(np.concatenate(x))} for (nth, item), x in matched.items()],
                            pa.schema([("segment", pa.int64()), ("nth", pa.int32()), ("item", item_type), ("places", pa.list_(pa.int32()))]),
                        )

        return search

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(items.schema[key].dataType)
    for phrases in phrase_blocks(items, window, text, key, block_words):
        found = index.select("segment", "sizes", "terms", "counts", "steps").mapInArrow(searcher(spark.sparkContext.broadcast(phrases)), schema)
        hits = hits.unionByName(found)
    return hits


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, text: str = "text", key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """Documents with the benchmark items they hold passages of.

    Returns, for each row of ``docs``, ``key``, ``n_words``, ``n_hit`` (words
    inside a matching window) and ``items`` (distinct item keys as sorted
    strings). Null text has no words; a null item key counts as an item named
    "null". Other columns are ignored.
    """
    index = build_index(docs, text, key)
    hits = search_index(index, items, window, slop, key=item_key)
    matched = hits.groupBy("segment", "nth").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("item").cast("string"), F.lit("null")))).alias("items"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
    )
    every = index.select("segment", F.posexplode(F.arrays_zip("keys", "sizes")).alias("nth", "doc"))
    return every.join(matched, ["segment", "nth"], "left").select(
        F.col("doc.keys").alias(key),
        F.col("doc.sizes").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
