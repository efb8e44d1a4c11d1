"""Encoding text to subword pieces and back.

The words of a batch are sorted, which lines them up like the leaves of a trie.
Walking them in order, the encoder keeps one forward table: for each prefix of
the current word, the last piece of its best segmentation. The next word reuses
the table for all characters that both share and extends it for the rest.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import slices
from framevault.sources.tables import table

#: Stands for a space inside pieces.
MARK = "▁"
#: Ways to cut text where no piece spans the cut, the finest first: runs of letters or
#: of other characters, or words, each with the marks before it.
LETTER = r"[^\W\d_¹²³]"
CUTS = (re.compile(f"{MARK}*{LETTER}+|{MARK}*(?:(?!{LETTER})[^{MARK}])+|{MARK}+"), re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+"))
#: Bytes of words and their ids that a worker process remembers between batches and tasks, and the longest such word.
REMEMBERED_BYTES, REMEMBERED_LENGTH = 64 << 20, 64
#: What a remembered word takes besides its characters and ids.
WORD_OVERHEAD = 180


@dataclass
class Pieces:
    """A subword vocabulary whose longer pieces are merged from shorter ones, best score first.

    ``whole`` are the pieces that merging their own text gives back, and
    ``tails`` the lengths of those with the same last three characters.
    ``ends`` remembers the lengths to try after three characters, ``pairs``
    which pieces can follow each other, and ``known`` the ids of words.
    ``words`` cuts text into what is encoded at once."""

    ids: dict[str, int]
    scores: dict[str, float]
    text: list[bytes]
    byte_ids: list[int]
    words: re.Pattern[str]
    whole: frozenset[str] = frozenset()
    tails: dict[str, set[int]] = field(default_factory=dict)
    ends: dict[str, list[int]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict)
    known: dict[str, bytes] = field(default_factory=dict)
    held: int = 0

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, scores, text, byte_ids = {}, {}, [], [model.unk_id()] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                text.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                text.append(piece.replace(MARK, " ").encode())
        pieces = cls(ids, scores, text, byte_ids, next(x for x in CUTS if all(map(x.fullmatch, ids))))
        pieces.whole = frozenset(x for x in ids if pieces.merge(x) == [x])
        for piece in pieces.whole:
            pieces.tails.setdefault(piece[-3:], set()).add(len(piece))
        return pieces

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text, by merging its best adjacent pair until none is left."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                own = score(parts[i] + parts[i + 1])
                if own is not None and (best is None or own > best):
                    best, at = own, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can come after ``left``: merging both texts gives these two pieces."""
        if len(self.pairs) >= 300_000:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return fits

    def lengths(self, tail: str) -> list[int]:
        """Lengths of the pieces that may end with these characters, longest first."""
        if len(self.ends) >= 300_000:
            self.ends.clear()
        found = self.ends[tail] = sorted({1}.union(*(self.tails.get(tail[i:], ()) for i in range(len(tail)))), reverse=True)
        return found

    def remember(self, words: dict[str, bytes]) -> None:
        """Keep the ids of short words, and forget all earlier ones when the space for them is used up."""
        short = {w: ids for w, ids in words.items() if len(w) <= REMEMBERED_LENGTH}
        size = sum(2 * len(w) + len(ids) + WORD_OVERHEAD for w, ids in short.items())
        if self.held + size > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        self.known.update(short)
        self.held += size

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Piece ids of each distinct word as 4-byte numbers, in sorted order."""
        last: list[str] = [""]
        before, whole, ends, pairs = "", self.whole, self.ends, self.pairs
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                tail = word[end - 3 if end > 3 else 0 : end]
                for length in ends.get(tail) or self.lengths(tail):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if length == 1 or piece in whole:
                        left = last[start]
                        fits = pairs.get((left, piece)) if start else True
                        if fits or fits is None and self.follows(left, piece):
                            last.append(piece)
                            break
            before, ids, end = word, [], len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                own = self.ids.get(piece)
                ids += [own] if own is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
            yield word, array("i", reversed(ids)).tobytes()


def encode_pieces(docs: DataFrame, pieces: Pieces, text: str = "text", key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """Encode each text.

    Returns ``key``, the columns named in ``carry`` and ``token_ids``. The ids
    are those of the vocabulary's own library: a space is put before the text,
    and characters without a piece become their bytes. Empty text has no ids and
    null text null ones. Repeated rows repeat their ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value.known
        for batch in slices(batches, limit=1 << 20):
            texts = batch.column(1).to_pylist()
            words = [sent.value.words.findall(MARK + x.replace(" ", MARK)) if x else [] for x in texts]
            distinct = set().union(*words)
            fresh = dict(sent.value.encode_words([w for w in distinct if w not in known]))
            number = {w: i for i, w in enumerate(distinct)}
            parts = [fresh[w] if w in fresh else known[w] for w in distinct]
            sent.value.remember(fresh)
            sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), np.int32)
            at = np.fromiter((number[w] for x in words for w in x), np.int64, sum(map(len, words)))
            own = sizes[at]
            ends = np.cumsum(own)
            ids = flat[np.repeat(starts[at] - ends + own, own) + np.arange(own.sum())]
            bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, words)])]
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32(), mask=np.array([*(x is None for x in texts), False])), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["row", "token_ids"])

    rows = docs.select(F.struct(F.col(key), *(carry or [])).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, token_ids array<int>").select("row.*", "token_ids")


def spell(tokens: pa.Array, text: pa.Array) -> pa.Array:
    """Texts of lists of ids, without the space that encoding put first; ``text`` holds what each id stands for."""
    flat = text.take(tokens.flatten())
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])
    bounds = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1)[ends] if len(flat) else ends
    letters = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    spaces = starts[letters[starts] == ord(" ")]
    bounds = (bounds - np.searchsorted(spaces, bounds)).astype(np.int32)
    raw = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(bounds), pa.py_buffer(np.delete(letters, spaces))])
    try:
        texts = raw.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
    return pc.if_else(tokens.is_valid(), texts, None)


def decode_pieces(tokens: DataFrame, pieces: Pieces, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the text that each row's ids stand for, without the
    space that encoding put first. Null ids give null text, and bytes that are
    no UTF-8 give replacement characters. An existing ``into`` is replaced."""
    sent = tokens.sparkSession.sparkContext.broadcast(pa.array(pieces.text, pa.large_binary()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, spell(part.column(ids), sent.value)], [*part.schema.names, into])

    tokens = tokens.drop(into)
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, `{into}` string")


def vocabulary(folder: str | None = None) -> Pieces:
    """The 32,000-piece vocabulary in ``folder``, by default the one that
    ``TOKENIZER_DIR`` names."""
    return Pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    pieces = vocabulary()
    docs = table(spark, tables_dir, "documents")
    decoded = decode_pieces(encode_pieces(docs, pieces, carry=["text"]), pieces)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"))
