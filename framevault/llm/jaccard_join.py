"""Near-duplicate groups by an exact metric-space join on Jaccard distance.

Documents are sets of word shingles, and 1 - Jaccard similarity is a metric.
Documents that may be close first meet at shared shingles, since most pairs of a
corpus share nothing and a pivot tells nothing about them. If all sets are sorted
in one order, two close ones share a shingle among the first few of each: with a
similarity of 75 percent, the first quarter. Any order will do, so the rarest come
first, as far as a sketch of all shingle counts can tell. Documents that only have
a common passage in common then never meet. The place of a shared shingle in both
orders also bounds what two sets can share, so edited copies of one text that have
drifted too far apart are told apart without a comparison. Each meeting group is
then joined around pivots: every member's distance to the pivot is
judged once; those within the radius belong to the pivot's region and are
linked to it, so pairs among them need no comparison. Members outside the region
become the next pivots. They meet only the boundary of other regions: by the
triangle inequality, members whose distances to the first pivot differ by more
than the radius can't be close. The recursion ends when every group is one region.

Shingles take more room than the text they come from, so they travel only for pairs
that may be close. The others are told by a parity sketch, a few bits a shingle: each
bit says whether an odd number of the set's shingles fall on it. Bits in which two
sketches differ need a shingle that only one set has, so their number never exceeds
the true difference, and no close pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from framevault.llm.common import slices, written
from framevault.sources.tables import table

#: Cells of the sketch of shingle counts. It only sets the order of shingles: where many share a cell, documents meet
#: more often than they need to, but no link is lost.
CELLS, CELL_BLOCK = 1 << 22, 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words_per_shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than a shingle has one, of all its words."""
    known: dict[bytes, int] = {}
    for text in texts:
        words = (text or "").encode().lower().split()
        own = np.fromiter((known.get(w) or known.setdefault(w, xxh3_64_intdigest(w)) for w in words), np.uint64, len(words))
        width = min(words_per_shingle, len(own))
        if not width:
            yield own
            continue
        n = len(own) - width + 1
        hashes = np.full(n, width, np.uint64)
        for i in range(width):
            hashes = hashes * STEP + own[i : i + n]
        hashes = np.sort(_mixed(hashes))
        yield hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of the places, two to four a shingle, on which an odd number of ``shingles`` fall."""
    places = 1 << max(2 * len(shingles) - 1, 63).bit_length()
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least only one of two sets has, by their sketches."""
    a, b = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    # Places are counted modulo a power of two, so a longer sketch folds to the length of a shorter one.
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), 0)).sum())


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each cell are, as powers of two above chance: one byte per cell, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices([batch]):
                for own in shingle_sets(part.column(1).to_pylist(), width):
                    np.add.at(counts, own & np.uint64(CELLS - 1), 1)
        yield from _blocks(dict(enumerate(counts.reshape(-1, CELL_BLOCK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(pa.decompress(packed, CELL_BLOCK * 8, "zstd"), np.int64)
                sums[block] = sums[block] + part if block in sums else part
        yield from _blocks(sums)

    def _blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, part in sums.items():
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)], pa.binary())], ["block", "counts"])

    kind = "block int, counts binary"
    counts = np.zeros((CELLS // CELL_BLOCK, CELL_BLOCK))
    for block, packed in docs.mapInArrow(count, kind).repartition(CELLS // CELL_BLOCK, "block").mapInArrow(add, kind).collect():
        counts[block] = np.frombuffer(pa.decompress(bytes(packed), CELL_BLOCK * 8, "zstd"), np.int64)
    usual = np.median(counts)
    return np.log2(np.maximum(counts.ravel() - usual - 6 * np.sqrt(usual + 1), 1)).astype(np.uint8)


def _profiles(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Size, set hash (null if empty), sketch and meeting places of each document: its rarest shingles, as many as a set
    can have that a set close to it lacks, and one more."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = common.value
        for batch in slices(batches):
            sizes, names, sketches, keys = [], [], [], []
            for own in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(own))
                names.append(np.uint64(xxh3_64_intdigest(own.tobytes())).astype(np.int64) if len(own) else None)
                sketches.append(parity_sketch(own) if len(own) else None)
                order = np.argsort(levels[own & np.uint64(CELLS - 1)], kind="stable")
                keys.append(own[order[: len(own) + 1 - -(-len(own) * similarity // 100)]].view(np.int64) if len(own) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "size", "set", "sketch", "keys"])

    return docs.mapInArrow(profile, f"key {docs.schema['key'].dataType.simpleString()}, size long, set long, sketch binary, keys array<long>")


def _bounds(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """The most shingles that each pair ``set``, ``pivot`` can share, and the fewest it then has in all, by the sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            apart = np.fromiter(map(least_difference, batch.column(3).to_pylist(), batch.column(4).to_pylist()), np.int64, len(sizes))
            shared = (sizes - apart) // 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared), pa.array(sizes - shared)], ["set", "pivot", "shared", "total"])

    others = names.select(F.col("set").alias("pivot"), F.col("size").alias("other_size"), F.col("sketch").alias("other"))
    sides = pairs.join(names.select("set", "size", "sketch"), "set").join(others, "pivot")
    return sides.select("set", "pivot", F.col("size") + F.col("other_size"), "sketch", "other").mapInArrow(compare, "set long, pivot long, shared long, total long")


def _distances(pairs: DataFrame, docs: DataFrame, names: DataFrame, width: int, similarity: int) -> DataFrame:
    """Shared and total shingles of each pair ``set``, ``pivot``: exact if it can be close, else as near as its sketches allow.

    Shingles are made for the sets in question only, each from the document that ``names`` has for it."""
    bounds = written(_bounds(pairs, names), "bounds")
    pairs = bounds.where(_near(similarity)).select("set", "pivot")
    asked = written(pairs.select("set").union(pairs.select("pivot")).distinct().join(names, "set").select("key").distinct(), "asked")
    # Rows that repeat a key give a set more than once, and sets that nobody asked for.
    shingles = written(_shingles(docs.join(asked, "key", "left_semi"), width), "shingles")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())], ["set", "pivot", "shared", "total"])

    sides = pairs.join(shingles, "set").join(shingles.select(F.col("set").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    measured = sides.select("set", "pivot", "shingles", "others").mapInArrow(measure, "set long, pivot long, shared long, total long")
    return written(measured.distinct().union(bounds.where(~_near(similarity))), "distances")


def _near(similarity: int) -> Column:
    return 100 * F.col("shared") >= similarity * F.col("total")


def _components(links: DataFrame) -> DataFrame:
    """Smallest set reachable from each linked set, as ``set`` and ``root``.

    Every round takes the smallest root among the neighbours and then the root
    of that root, so long chains halve each time."""
    both = written(links.select("set", "pivot").union(links.select("pivot", "set")).distinct(), "links")
    roots = written(both.groupBy("set").agg(F.least("set", F.min("pivot")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("set").alias("pivot"), "root"), "pivot").groupBy("set").agg(F.min("root").alias("near"))
        lower = roots.join(near, "set").select("set", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("set").alias("root"), F.col("root").alias("above"))
        moved = written(lower.join(above, "root").select("set", "was", F.least("root", "above").alias("root")), "roots")
        roots = moved.select("set", "root")
        if moved.where("root != was").isEmpty():
            return roots


def _join_regions(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` once further links join some of the regions: only the regions'
    names are searched anew, not all links within them."""
    ends = links.select("set").union(links.select("pivot")).distinct()
    named = written(roots.join(ends, "set", "full").select("set", F.coalesce("root", "set").alias("root")), "roots")
    across = links.join(named, "set").join(named.select(F.col("set").alias("pivot"), F.col("root").alias("other")), "pivot")
    joined = _components(across.select(F.col("root").alias("set"), F.col("other").alias("pivot")))
    lowest = joined.select(F.col("set").alias("root"), F.col("root").alias("lowest"))
    return written(named.join(lowest, "root", "left").select("set", F.coalesce("lowest", "root").alias("root")), "roots")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: int = 75, width: int = 5) -> DataFrame:
    """Group documents linked by a similarity of ``similarity`` percent or more.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key
    reachable by links. Equal sets are joined once, whatever their number. Null,
    empty or wordless text has no shingles and links with nothing. Rows that
    repeat a key are judged each by its own text.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    profiles = written(_profiles(docs, width, similarity), "profiles")
    classes = profiles.where("set is not null").groupBy("set").agg(F.min("key").alias("least"), F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"))
    group = Window.partitionBy("meeting")
    # Only three numbers travel for each meeting place, of which there are many.
    placed = classes.select("set", "size", F.posexplode("keys").alias("place", "meeting")).select(
        "set", "meeting", (F.shiftleft("size", 32) + F.col("place")).alias("spot")).repartition("meeting")
    placed = placed.select("set", "meeting", F.shiftright("spot", 32).alias("size"), F.col("spot").bitwiseAND(0xFFFFFFFF).alias("place"))
    meetings = written(_with_partners(placed, similarity), "meetings")
    # The member that meets the most others is the centre of its copies and the best first pivot.
    central = meetings.groupBy("set").agg(F.sum("members").alias("met"))
    first = meetings.join(central, "set").withColumn("first", F.max(F.struct("met", "set", "size", "place")).over(group)).where("set != first.set")
    apart = first.withColumn("possible", _can_be_close("", "first.", similarity))
    meetings = written(apart.select("meeting", "set", "size", "place", F.col("first.set").alias("pivot"), "possible"), "meetings")

    names = written(classes.select("set", F.col("least").alias("key"), "size", "sketch"), "names")
    measured = _distances(meetings.where("possible").select("set", "pivot").distinct(), docs, names, width, similarity)
    links = measured.where(_near(similarity)).select("set", "pivot")
    distance = (1 - F.col("shared") / F.col("total")).alias("distance")
    rest = meetings.join(measured, ["set", "pivot"], "left").select("meeting", "set", "size", "place", distance)
    roots, pivots = _components(links), 8
    while True:
        rest = written(_open_groups(rest, roots), "meetings")
        if rest.isEmpty():
            break
        pairs = _boundary_pairs(rest, pivots, similarity)
        more = _distances(pairs, docs, names, width, similarity).where(_near(similarity)).select("set", "pivot")
        if not more.isEmpty():
            roots = _join_regions(roots, more)
        rest, pivots = rest.where(F.col("turn") > pivots).select("meeting", "set", "size", "place", "distance"), pivots * 8
    named = names.select("set", F.col("key").alias("least")).join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component"))
    found = named.join(smallest, "root").select("set", "component")
    return profiles.drop("keys", "sketch").join(found, "set", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component")).alias("component_id")
    )


def _shingles(docs: DataFrame, width: int) -> DataFrame:
    """Set hash and shingles of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [x.tobytes() for x in shingle_sets(batch.column(1).to_pylist(), width) if len(x)]
            names = np.array([xxh3_64_intdigest(x) for x in own], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(own, pa.binary())], ["set", "shingles"])

    return docs.select("key", "text").mapInArrow(collect, "set long, shingles binary")


def _open_groups(meetings: DataFrame, roots: DataFrame) -> DataFrame:
    """Meeting groups whose members are not all linked yet, and each member's
    turn as a pivot: members of the group's smallest regions come first."""
    group = Window.partitionBy("meeting")
    rooted = meetings.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    several = rooted.withColumn("linked", F.min("root").over(group) == F.max("root").over(group)).where("not linked")
    sized = several.withColumn("region", F.count("*").over(Window.partitionBy("meeting", "root")))
    return sized.withColumn("turn", F.row_number().over(group.orderBy("region", "root", "set"))).select("meeting", "set", "size", "place", "distance", "root", "turn")


def _with_partners(meetings: DataFrame, similarity: int) -> DataFrame:
    """Members that can be close to another at this meeting, and how many there are.

    By the rule of ``_can_be_close``, a partner's size has a limit for each member. Someone else must be small enough, and
    someone else's limit must be large enough; for a meeting of two that is exact."""
    limited = meetings.withColumn("limit", (F.col("size") - F.col("place")) * (100 + similarity) / similarity - F.col("size") + 1e-6)
    # Running values from both ends leave out the member itself.
    sides = [Window.partitionBy("meeting").orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in ("set", F.desc("set"))]
    smallest, widest = F.least(*[F.min("size").over(x) for x in sides]), F.greatest(*[F.max("limit").over(x) for x in sides])
    paired = limited.withColumns({"smallest": smallest, "widest": widest}).where("smallest <= limit and widest >= size")
    return paired.select("set", "size", "place", "meeting", F.count("*").over(Window.partitionBy("meeting")).alias("members"))


def _can_be_close(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can reach the similarity if the shingle they meet at is the first they share.

    They share at most what comes from there on in the shorter remainder."""
    room = F.least(F.col(f"{a}size") - F.col(f"{a}place"), F.col(f"{b}size") - F.col(f"{b}place"))
    return room * (100 + similarity) >= similarity * (F.col(f"{a}size") + F.col(f"{b}size"))


def _boundary_pairs(groups: DataFrame, pivots: int, similarity: int) -> DataFrame:
    """Pairs of the next pivots with members of other regions that the triangle inequality leaves: if one is within the
    radius of the first pivot, the other is at most the radius farther from it. Only distances within the radius are
    sure to be exact; others may be larger than they say."""
    other = F.struct("set", "size", "place", "distance", "root", "turn").alias("next")
    chosen = groups.where(F.col("turn") <= pivots).select("meeting", other)
    radius, ends = 1 - similarity / 100 + 1e-9, [F.col("distance"), F.col("next.distance")]
    known = ends[0].isNotNull() & ends[1].isNotNull() & (F.least(*ends) <= radius)
    close = ~known | (F.greatest(*ends) - F.least(*ends) <= radius)
    apart = groups.join(chosen, "meeting").where((F.col("turn") > F.col("next.turn")) & (F.col("root") != F.col("next.root")) & close & _can_be_close("", "next.", similarity))
    return apart.select(F.least("set", "next.set").alias("set"), F.greatest("set", "next.set").alias("pivot")).distinct()


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: five-word shingles, 75 percent."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))
