"""Quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its n-grams: every three-byte string, plus indicators of
how many of its word pairs repeat one word. Each indicator is scaled
by the log ratio of its frequency in good and bad documents, and a hinge-loss
linear model is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import fold, slices, written
from framevault.sources.tables import table

#: Shares of repeated words in a text from which an indicator is set.
REPEATED_SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6)
#: Slots that three-byte strings are hashed to, followed by those indicators.
SLOTS = 1 << 18
PATTERNS = SLOTS - len(REPEATED_SHARES)


@dataclass
class QualityModel:
    """Weight of each n-gram slot, and the logistic curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margins = np.array([self.weights[x].sum() / _length(x) for x in map(ngram_slots, texts)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def ngram_slots(text: bytes) -> np.ndarray:
    """Distinct n-gram slots of a text, in order."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    hashed = ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(14)
    slots = np.sort(np.minimum(hashed, np.uint32(PATTERNS - 1)))
    slots = slots[np.diff(slots, prepend=np.uint32(SLOTS)) != 0]
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    levels = sum(repeats > share * len(words) for share in REPEATED_SHARES)
    return np.concatenate([slots, np.arange(PATTERNS, PATTERNS + levels, dtype=np.uint32)]).astype(np.int64)


def _length(slots: np.ndarray) -> float:
    """Euclidean length of a text's indicators, at least 1."""
    return max(len(slots), 1) ** 0.5


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for batch in slices(batches, text=1):
        yield batch.column(0).to_pylist(), [ngram_slots((x or "").encode()) for x in batch.column(1).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that hold each slot, summed over a partition."""
    counts = np.zeros((2, SLOTS), np.int64)
    total = np.zeros(2, np.int64)
    for labels, documents in _labelled(batches):
        for label, slots in zip(labels, documents, strict=True):
            counts[label][slots] += 1
            total[label] += 1
    held = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array([*held, -1]), pa.array([*counts[0][held], total[0]]), pa.array([*counts[1][held], total[1]])], ["slot", "bad", "good"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labels, documents in _labelled(batches):
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array([x.astype(np.int32).tobytes() for x in documents], pa.binary())], ["label", "slots"])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, rounds: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised hinge loss over unit-length scaled indicators.

    Dual coordinate descent: each step solves one document's multiplier exactly
    and moves the weights along that document. ``labels`` are 1 and -1."""
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(len(scale)), 0.0
    alpha = np.zeros(len(rows))
    values = [scale[x] / _length(x) for x in rows]
    squares = np.array([v @ v + 1 for v in values])
    share = np.where(labels > 0, 0.5 / max((labels > 0).mean(), 1e-9), 0.5 / max((labels < 0).mean(), 1e-9))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slope = labels[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), cost * share[i])
            step = (new - alpha[i]) * labels[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights * scale, bias


def draw_rows(rows: DataFrame, wanted: int, total: float) -> DataFrame:
    """About ``wanted`` of ``total`` rows, in the order of their hashes in ``draw``."""
    highest = min(int(wanted / total * 2**64) - 2**63, 2**63 - 1)
    return rows.where(F.col("draw") <= highest).orderBy("draw").limit(2 * wanted)


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", sample_rows: int = 6_000, count_rows: int = 60_000, cost: float = 1.0) -> QualityModel:
    """Learn from documents with a 0 or 1 in ``labels``.

    A hash of the key gives every labelled document the same chance. The n-gram
    counts come from about ``count_rows`` of them (all, if fewer), whose keys and
    labels are small enough to go to the texts. The linear model is fitted on the
    driver to about ``sample_rows`` of these, and the curve that turns margins
    into scores to every fourth of those, held out first. Without both labels,
    every score is the share of good documents (0.5 if none).
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.min(label).cast("int").alias("label")).withColumn("draw", F.xxhash64("key"))
    labelled = marks.count()
    chosen = written(draw_rows(marks, count_rows, max(labelled, 1)), "labels")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("label", "text", "draw")
    counted = rows.select("label", "text").mapInArrow(_count, "slot long, bad long, good long").groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts, total = np.zeros((2, SLOTS)), np.zeros(2)
    for i, side in enumerate(("bad", "good")):
        total[i] = counted[side][counted.slot == -1].sum()
        held = counted[counted.slot >= 0]
        counts[i][held.slot] = held[side]
    if not total.all():
        chance = (total[1] + 1e-3) / (total.sum() + 2e-3)
        return QualityModel(np.zeros(SLOTS), 0.0, 1.0, float(np.log(chance / (1 - chance))))
    ratios = np.log((counts[1] + 1) / (total[1] + 2)) - np.log((counts[0] + 1) / (total[0] + 2))

    sample = draw_rows(rows, sample_rows, labelled).select("label", "text").mapInArrow(_features, "label int, slots binary").toPandas()
    slots = [np.frombuffer(x, np.int32) for x in sample.slots]
    signs = 2 * sample.label.to_numpy() - 1
    if len(set(signs)) < 2:
        return QualityModel(ratios, 0.0, 1.0, 0.0)
    test = np.arange(len(slots)) % 4 == 0
    first = fit_hinge([x for x, t in zip(slots, test, strict=True) if not t], signs[~test], ratios, cost)
    margins = np.array([first[0][x].sum() / _length(x) + first[1] for x, t in zip(slots, test, strict=True) if t])
    slope, offset = _curve(margins, signs[test] > 0)
    weights, bias = fit_hinge(slots, signs, ratios, cost)
    return QualityModel(weights, bias, slope, offset)


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels on margins, by Newton steps with a weak prior."""
    x, beta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = 0.1 * (beta - [1.0, 0.0])
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - good) + pull)
    return max(float(beta[0]), 1e-3), float(beta[1])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", key: str = "doc_id", threshold: float = 0.3, carry: list[str] | None = None) -> DataFrame:
    """Score each text from 0 to 1 and predict 1 from ``threshold`` on.

    Returns ``key``, ``score`` and ``predicted``, or, with ``carry``, those
    columns of ``docs`` and ``predicted``. Null text scores like an empty
    one: the score of a document without n-grams. Repeated rows repeat.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.scores([(x or "").encode() for x in batch.column(1).to_pylist()]))], ["key", "score"])

    rows = docs.select((F.struct(*carry) if carry else F.col(key)).alias("key"), F.col(text).alias("text"))
    scored = rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double")
    returned = [F.col("key")[x].alias(x) for x in carry] if carry else [F.col("key").alias(key), F.col("score")]
    return scored.select(*returned, (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the
    labelled ones; ``held_out`` marks the fifth that the model has not seen."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels")
    model = learn_quality(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
