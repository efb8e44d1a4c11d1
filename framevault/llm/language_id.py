"""Language identification by cross-parsing.

A suffix automaton holds sample text of each language. A text is cut greedily
into the longest phrases that occur in that sample; the fewer phrases it needs
per character, the closer it is to the language (Ziv-Merhav cross-parsing).
Text is parsed as UTF-8 bytes and each automaton has the bytes of its own
language as its alphabet, so scripts of any size are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from framevault.llm.common import fold, slices
from framevault.sources.tables import table

#: Bytes that are parsed in one go; a phrase also ends where a piece ends.
PIECE = 1024
#: Tasks that merge the samples of all others before the driver does.
MERGED_BY = 16


@dataclass
class LanguageModel:
    """``tables[i]`` is the automaton of ``languages[i]``, one row of next
    states per state and one column per symbol; ``symbols[i]`` gives the symbol
    of each byte. A negative entry ends the phrase; its complement is the state
    after the byte that starts the next one."""

    languages: list[str]
    symbols: list[np.ndarray]
    tables: list[np.ndarray]


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Next-state table of all substrings of ``codes``, which are under ``alphabet``."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new, p = len(length), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and code not in following[p]:
            following[p][code] = new
            p = link[p]
        if p >= 0:
            q = following[p][code]
            if length[q] != length[p] + 1:
                copy = len(length)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(code) == q:
                    following[p][code] = copy
                    p = link[p]
                link[q] = q = copy
            link[new] = q
        last = new
    states = np.full((len(length), alphabet), -1, np.int32)
    for state, edges in enumerate(following):
        states[state, list(edges)] = list(edges.values())
    restart = np.maximum(states[0], 0)
    return np.where(states < 0, ~restart, states)


class Sample:
    """The distinct pieces of text with the smallest hashes, about ``size`` characters of them.

    Every distinct piece has the same chance, however often it occurs, and the
    samples of parts of a corpus hold the sample of the whole."""

    def __init__(self, size: int):
        self.size, self.chars, self.bound = size, 0, 1 << 64
        self.held: dict[int, str] = {}

    def add(self, piece: str) -> None:
        place = xxh3_64_intdigest(piece.encode("utf-8", "replace"))
        if place < self.bound and place not in self.held:
            self.held[place] = piece
            self.chars += len(piece)
            if self.chars > 2 * self.size + PIECE:
                self.pieces()

    def pieces(self) -> list[str]:
        """The sample in hash order; what is beyond its size is let go."""
        held, self.held, self.chars = self.held, {}, 0
        for place in sorted(held):
            if self.chars >= self.size:
                self.bound = place
                break
            self.held[place] = held[place]
            self.chars += len(held[place])
        return list(self.held.values())


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_chars: int = 20_000, piece_chars: int = 500) -> LanguageModel:
    """Learn one automaton per value of ``lang``.

    Each holds about ``sample_chars`` characters in pieces of ``piece_chars``,
    drawn by their hashes from all places of all texts, so the sample that
    reaches the driver depends on the number of languages only. Rows without
    text or language are left out; a language with less text gives all it has.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples: dict[str, Sample] = {}
        for batch in slices(batches):
            for name, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sample = samples.setdefault(name, Sample(sample_chars))
                x = x.lower()
                for at in range(0, len(x), piece_chars):
                    sample.add(x[at : at + piece_chars])
        for name, sample in samples.items():
            pieces = sample.pieces()
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(pieces), pa.string()), pa.array(pieces, pa.string())], ["lang", "text"])

    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    drawn = known.mapInArrow(draw, "lang string, text string").repartition(MERGED_BY, F.xxhash64("text")).mapInArrow(draw, "lang string, text string")
    samples: dict[str, Sample] = {}
    for row in drawn.collect():
        samples.setdefault(row.lang, Sample(sample_chars)).add(row.text)
    texts = {name: "".join(x + "\0" for x in samples[name].pieces()) for name in sorted(samples)}
    languages, symbols, tables = sorted(texts), [], []
    for x in languages:
        sample = np.frombuffer(texts[x].encode("utf-8", "replace"), np.uint8)
        own = np.unique(sample[sample > 0])
        # Two more symbols: the break between pieces, and any byte that the sample lacks.
        pause, other = len(own), len(own) + 1
        symbols.append(np.full(256, other, np.uint8))
        symbols[-1][own] = np.arange(len(own))
        tables.append(suffix_automaton(np.where(sample == 0, pause, symbols[-1][sample]).tolist(), other + 1))
    return LanguageModel(languages, symbols, tables)


def count_phrases(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Phrases that each text needs in each language, [texts, languages].

    All pieces of all texts advance together, one byte at a time."""
    encoded = [x.encode("utf-8", "replace") for x in texts]
    lengths = np.array([len(x) for x in encoded], np.int64)
    whole = np.frombuffer(b"".join(encoded), np.uint8)
    pieces = -(-lengths // PIECE)
    of = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * PIECE
    sizes = np.minimum(PIECE, lengths[of] - nth * PIECE)
    order = np.argsort(-sizes, kind="stable")
    of, starts, sizes = of[order], starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(PIECE), "left")
    out = np.zeros((len(texts), len(model.tables)), np.int64)
    for i, next_state in enumerate(model.tables):
        flat, alphabet, codes = next_state.ravel(), next_state.shape[1], model.symbols[i][whole]
        state, phrases = np.zeros(len(of), np.int32), np.ones(len(of), np.int32)
        for t in range(PIECE):
            n = active[t]
            if not n:
                break
            to = flat[state[:n] * alphabet + codes[starts[:n] + t]]
            ended = to >> 31
            phrases[:n] -= ended
            state[:n] = to ^ ended
        out[:, i] = np.bincount(of, phrases, len(texts))
    return out


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Predict the language of each text.

    Returns ``key``, ``lang_pred`` and ``score``: the runner-up's share of the
    phrases that the two best languages need, 0.5 for a tie (the first name
    wins) and more for a clearer choice; 1 if only one language is known. Null,
    empty or letterless text, or a model without languages, gives ``und`` and
    0. Rows are judged one by one, so repeated rows repeat their result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slices(batches):
            texts = [x.lower() if x and any(map(str.isalpha, x)) else "" for x in batch.column(1).to_pylist()]
            found, scores = ["und"] * len(texts), np.zeros(len(texts))
            if known.languages and any(texts):
                counts = count_phrases(known, texts)
                best = counts.argmin(1)
                two = np.sort(counts, 1)[:, :2].astype(float)
                share = two[:, 1] / np.maximum(two.sum(1), 1) if counts.shape[1] > 1 else np.ones(len(texts))
                for i, x in enumerate(texts):
                    if x:
                        found[i], scores[i] = known.languages[best[i]], share[i]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(scores)], ["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the quarter that the model has not seen."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_language(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
