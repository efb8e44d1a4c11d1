"""Hard negatives for contrastive training: rows of another label that score almost as well as a true match.

Every anchor is compared with all rows, exactly, by a vertical scan. Vectors are
stored in segments; a task holds one segment at a time, turned so that each
dimension is one column, and reads the columns in the order of the anchor's own
magnitudes, largest first. After every few columns, the smallest and largest
contributions still possible bound each row's final score, and rows that can no
longer fall into a wanted range leave the candidate bitmap. What is left at the
end has its exact score.

Anchors are dealt out in groups, and each group goes through the segments in
slices of bounded size, so no task grows with the data. Best rows found so far
narrow the range for the segments that follow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevault.session import new_work_dir
from framevault.sources.files import Storage

#: Vector components in one segment, held by a task as 4-byte numbers (8 for very large values).
SEGMENT_VALUES = 1 << 22
#: Segments that one task goes through, and anchors that it takes along.
SLICE_SEGMENTS, GROUP_ANCHORS = 256, 1024
#: Rows scored together, so that partial scores stay in the processor's cache.
BLOCK_ROWS = 1 << 14
#: Columns read between two looks at the bounds.
STEP = 8
#: Scaled components are limited to this, so that scores fit 64 bits.
LARGEST = 1 << 26


def scaled(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per dimension, one column per vector; shorter vectors end in zeros."""
    sizes = np.diff(np.frombuffer(vectors.buffers()[1], np.int32, len(vectors) + 1, vectors.offset * 4))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return np.ascontiguousarray(out.T)


class Segment:
    """Vectors of one stored segment by dimension, with ids, labels and each block's range per dimension."""

    def __init__(self, rows: pa.Table, largest_weight: int):
        rows = rows.combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = rows["vector"].chunk(0) if rows.num_rows else pa.array([], pa.list_(pa.int32()))
        columns = _matrix(vectors)
        # Whole numbers are exact in floating point while sums stay below the precision's limit.
        limit = float(np.abs(columns).max(initial=1)) * largest_weight * max(len(columns), 1)
        columns = columns.astype(np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64)
        self.blocks = []
        for start in range(0, len(self.ids), BLOCK_ROWS):
            block = columns[:, start:start + BLOCK_ROWS]
            self.blocks.append((start, np.ascontiguousarray(block), block.min(axis=1), block.max(axis=1)))


def scores_between(block: tuple, anchor: np.ndarray, low: float, high: float, bitmap: np.ndarray | None = None):
    """Places in the block and exact scores of all rows whose score is from ``low`` to ``high``."""
    _, columns, smallest, largest = block
    dims = min(len(anchor), len(columns))
    order = np.argsort(-np.abs(anchor[:dims]), kind="stable")
    weights = anchor[order].astype(columns.dtype)
    ends = np.stack([weights * smallest[order], weights * largest[order]])
    # Least and most that the columns from each place on can still add.
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    places = None if bitmap is None else np.flatnonzero(bitmap)
    partial = np.zeros(columns.shape[1] if places is None else len(places), columns.dtype)
    for start in range(0, dims, STEP):
        read = order[start:start + STEP]
        part = columns[read] if places is None else columns[read[:, None], places]
        partial += weights[start:start + STEP] @ part
        left = min(start + STEP, dims)
        alive = (partial >= low - most[left]) & (partial <= high - least[left])
        kept = np.count_nonzero(alive)
        if kept < 0.7 * len(partial) or left == dims:
            places = np.flatnonzero(alive) if places is None else places[alive]
            partial = partial[alive]
        if not len(partial):
            break
    if dims == 0:
        alive = (partial >= low) & (partial <= high)
        places = np.flatnonzero(alive) if places is None else places[alive]
        partial = partial[alive]
    return places, partial.astype(np.int64)


@dataclass
class Best:
    """The ``size`` best rows seen so far: highest score first, ties by smaller id."""

    size: int
    low: float = -np.inf
    high: float = np.inf
    ids: np.ndarray = None
    scores: np.ndarray = None

    def __post_init__(self):
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def floor(self) -> float:
        """A score below this no longer counts."""
        return self.low if len(self.ids) < self.size else self.scores[-1]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        if len(ids) > self.size:
            # Among thousands of equal scores only the smallest ids need sorting.
            last = np.partition(scores, -self.size)[-self.size]
            tied = scores == last
            room = self.size - np.count_nonzero(scores > last)
            keep = (scores > last) | (tied & (ids <= np.partition(ids[tied], room - 1)[room - 1]))
            ids, scores = ids[keep], scores[keep]
        order = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[order], scores[order]


@dataclass(frozen=True)
class Vectors:
    """Stored vectors ``id, label, vector``: the folder, the table in it, and the names of its segments."""

    folder: str
    table: DataFrame
    segments: list[str]


def store_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> Vectors:
    """Write the rows that take part, scaled to whole numbers, as segments in the shared folder.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part. Rows that share a key
    count as one, that with the smallest label and vector. Vectors may differ in length: missing components are 0."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    values = rows.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    segments = max(1, -(-values // SEGMENT_VALUES))
    path = new_work_dir(spark, "vectors")
    rows.select("id", "label", scaled(F.col("vector")).alias("vector")).repartition(segments, "id").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").sortWithinPartitions("label", "id").write.option(
        "compression", "zstd").parquet(path)
    fs, folder = Storage.of(spark).open(path)
    names = sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(folder)) if i.base_name.endswith(".parquet"))
    return Vectors(path, spark.read.schema("id long, label long, vector array<int>").parquet(path), names)


def _scan(vectors: Vectors, anchors: DataFrame, wanted: Callable, result: str) -> DataFrame:
    """Run ``wanted(anchor row, segments)`` for groups of anchors over slices of the segments.

    ``wanted`` makes the state of one anchor: a function that takes each segment in turn, and a function that gives
    the anchor's result rows for the slice."""
    spark = anchors.sparkSession
    storage, stored = Storage.of(spark), vectors.folder
    slices = [vectors.segments[i:i + SLICE_SEGMENTS] for i in range(0, len(vectors.segments), SLICE_SEGMENTS)] or [[]]
    groups = max(-(-anchors.count() // GROUP_ANCHORS), spark.sparkContext.defaultParallelism)
    names = [field.split()[0] for field in result.split(", ")]

    def run(group: pa.Table) -> pa.Table:
        fs, folder = storage.open(stored)
        anchors = group.to_pylist()
        largest = max((abs(x) for row in anchors for x in row["vector"]), default=1) or 1
        states = [wanted(row) for row in anchors]
        for name in slices[anchors[0]["slice"]]:
            segment = Segment(pq.read_table(f"{folder}/{name}", filesystem=fs), largest)
            for see, _ in states:
                see(segment)
        rows = [row for _, found in states for row in found()]
        return pa.table([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)

    dealt = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(len(slices) - 1))))
    return dealt.repartition(groups * len(slices), "group", "slice").groupBy("group", "slice").applyInArrow(run, result)


def _first(size: int, row_id: str) -> Column:
    """Merge the slices' best rows of a group: ``size`` pairs of negated score and id, best first."""
    return F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col(row_id).alias("id")))), 1, size)


def best_positives(vectors: Vectors, anchors: DataFrame, size: int = 5) -> DataFrame:
    """``anchor_id, positives``: the ``size`` best other rows of each anchor's label, as (-score, id), best first."""

    def wanted(row: dict):
        anchor, best = np.array(row["vector"], np.int64), Best(size)

        def see(segment: Segment) -> None:
            first, last = np.searchsorted(segment.labels, [row["label"], row["label"] + 1])
            for block in segment.blocks:
                start, width = block[0], block[1].shape[1]
                if start < last and start + width > first:
                    bitmap = np.zeros(width, bool)
                    bitmap[max(first - start, 0):last - start] = True
                    places, scores = scores_between(block, anchor, best.floor(), np.inf, bitmap)
                    ids = segment.ids[start + places]
                    other = ids != row["id"]
                    best.add(ids[other], scores[other])

        return see, lambda: [(row["id"], int(i), int(s)) for i, s in zip(best.ids, best.scores)]

    found = _scan(vectors, anchors, wanted, "anchor_id long, positive_id long, score long")
    # At most ``size`` rows for each slice.
    return found.groupBy("anchor_id").agg(_first(size, "positive_id").alias("positives"))


def hard_negatives(vectors: Vectors, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score from ``low`` to ``high``
    percent of the positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` are rows of ``vectors.table``. Scores are inner products of the scaled vectors, ties go to the smaller
    id. Anchors without positives, and positives without such rows, give no result; so does an empty table."""
    matched = anchors.join(best_positives(vectors, anchors, positives), F.col("id") == F.col("anchor_id")).drop("anchor_id")

    def wanted(row: dict):
        anchor = np.array(row["vector"], np.int64)
        # Whole scores between the two percentages of the positive's score.
        windows = [Best(negatives, -(low * p["order"] // 100), high * -p["order"] // 100) for p in row["positives"]]
        open_ = [w for w in windows if w.low <= w.high]

        def see(segment: Segment) -> None:
            if not open_:
                return
            first, last = np.searchsorted(segment.labels, [row["label"], row["label"] + 1])
            for block in segment.blocks:
                start, width = block[0], block[1].shape[1]
                bitmap = None
                if start < last and start + width > first:
                    bitmap = np.ones(width, bool)
                    bitmap[max(first - start, 0):last - start] = False
                places, scores = scores_between(block, anchor, min(w.floor() for w in open_), max(w.high for w in open_), bitmap)
                ids = segment.ids[start + places]
                for window in open_:
                    window.add(ids, scores)

        return see, lambda: [(row["id"], p["id"], -p["order"], int(i), int(s))
                             for p, w in zip(row["positives"], windows) for i, s in zip(w.ids, w.scores)]

    found = _scan(vectors, matched, wanted, "anchor_id long, positive_id long, positive_score long, negative_id long, score long")
    ranked = found.groupBy("anchor_id", "positive_id", "positive_score").agg(
        _first(negatives, "negative_id").alias("best"))
    return ranked.select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "row")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("negative_id"), "positive_score",
        (-F.col("row.order")).alias("negative_score"))
