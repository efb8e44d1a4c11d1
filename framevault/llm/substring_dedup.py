"""Removal of long substrings that an earlier document holds.

Sorting every suffix of a corpus would shuffle it many times over, so suffixes
are first narrowed down. In each 50-byte string the 20-byte part with the
smallest hash is its anchor; equal strings have equal anchors. Strings whose
anchor occurs once in the corpus can't repeat. The others are sent, with their
neighbours as one snippet, to the task that owns the anchor, and sorted there as
truncated suffixes by deep-shallow sorting: by their first bytes as wide keys,
then, where these are equal, by blind tries that branch at the next difference.

Documents travel in packed blocks, and a block sends equal snippets once. So a
passage in a third of all documents is one snippet per block. A short phrase
between ever different neighbours gives many snippets with one anchor; those are
sent string by string, each to the task that owns the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import slices, written
from framevault.sources.tables import table

LENGTH, ANCHOR = 50, 20
#: Anchor places in one string.
SPAN = LENGTH - ANCHOR + 1
PLACE = np.uint64((1 << 28) - 1)
#: Bytes that are compared as wide keys before blind tries take over.
SHALLOW = 16
#: Snippets whose strings are sorted together; an anchor with more is divided by whole strings.
SORTED_AT_ONCE = 20_000


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    words = np.empty(max(len(data) - 7, 0), np.uint64)
    for at in range(min(8, len(words))):
        words[at::8] = data[at : at + len(words[at::8]) * 8].view("<u8")
    return words


def find_runs(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first string, number of
    strings, and the anchor's hash. No string crosses the end of a document."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words = _words(data)
    hashes = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for at in (*range(0, ANCHOR - 8, 8), ANCHOR - 8):
        hashes = (hashes ^ words[at : at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= SPAN:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[SPAN - reach :][:n])
    anchors = (least & PLACE).astype(np.int64)
    ends = np.cumsum(sizes)
    whole = np.ones(n, bool)
    for end in ends[:-1]:
        whole[max(end - LENGTH + 1, 0) : end] = False
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), n)
    return starts, stops[np.searchsorted(stops, starts, "right")] - starts, hashes[anchors[starts]]


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the string of LENGTH bytes at each of ``starts``."""
    words = _words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        hashes = (hashes ^ words[starts + at]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def deep_shallow_groups(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank of each string of LENGTH bytes at ``starts`` among the distinct ones, in byte order."""
    # Only the strings in question are read as words: there may be far more data around them.
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
    columns = np.concatenate([strings[:, : LENGTH - LENGTH % 8], strings[:, LENGTH - 8 :]], 1).view(">u8").astype(np.uint64)
    order = np.lexsort([columns[:, i] for i in reversed(range(SHALLOW // 8))])
    columns = columns[order]
    new = np.ones(len(order), bool)
    new[1:] = (columns[1:, : SHALLOW // 8] != columns[:-1, : SHALLOW // 8]).any(1)
    open_ = np.flatnonzero(~new | np.append(~new[1:], False))
    while len(open_):
        # One level of all blind tries: each branches at the first word in which it differs.
        head = np.flatnonzero(new[open_])
        group = np.cumsum(new[open_]) - 1
        differs = columns[open_] != columns[open_[head]][group]
        level = np.where(differs.any(1), differs.argmax(1), columns.shape[1])
        branch = np.minimum.reduceat(level, head)[group]
        alive = branch < columns.shape[1]
        open_, group, branch = open_[alive], group[alive], branch[alive]
        if not len(open_):
            break
        key = columns[open_, branch]
        by = np.lexsort((key, group))
        columns[open_], order[open_], key = columns[open_[by]], order[open_[by]], key[by]
        new[open_[1:]] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        starts_here = new[open_]
        open_ = open_[~starts_here | np.append(~starts_here[1:], False)]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents packed into stored rows of a few megabytes: keys, sizes and compressed bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches)):
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            row = [[part + number], [batch.column(0).to_pylist()], [list(map(len, texts))], [pa.compress(b"".join(texts), "zstd", asbytes=True)]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], ["block", "keys", "sizes", "data"])

    return written(docs.mapInArrow(pack, "block long, keys array<long>, sizes array<int>, data binary"), "text-blocks")


class Block:
    """An unpacked block with its runs, and each run's anchor as one name of bucket and 32-bit key."""

    def __init__(self, row: dict, buckets: int):
        self.buckets = buckets
        self.sizes = np.array(row["sizes"], np.int64)
        self.data = np.frombuffer(pa.decompress(row["data"], int(self.sizes.sum()), "zstd", asbytes=True) if self.sizes.sum() else b"", np.uint8)
        self.starts, self.counts, hashes = find_runs(self.data, self.sizes)
        self.name = self.names(hashes)
        keys = np.array([np.iinfo(np.int64).max if x is None else x for x in row["keys"]], np.int64)
        self.doc = keys[np.searchsorted(np.cumsum(self.sizes), self.starts, "right")]

    def names(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int64) << 32 | (hashes >> np.uint64(32)).astype(np.int64)

    def snippets(self, shared: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose anchor is shared; for each the first equal one in the
        smallest document; and the distinct ones, those of frequent anchors apart."""
        known = np.concatenate([np.int64(x["bucket"]) << 32 | np.frombuffer(x["names"], np.uint32) for x in shared] or [np.empty(0, np.int64)])
        frequent = np.concatenate([np.frombuffer(x["frequent"], bool) for x in shared] or [np.empty(0, bool)])
        order = np.argsort(known)
        known, frequent = known[order], frequent[order]
        at = np.minimum(np.searchsorted(known, self.name), max(len(known) - 1, 0))
        runs = np.flatnonzero(known[at] == self.name) if len(known) else np.empty(0, np.int64)
        raw = self.data.tobytes()
        texts = [raw[a : a + n + LENGTH - 1] for a, n in zip(self.starts[runs].tolist(), self.counts[runs].tolist(), strict=True)]
        least: dict[bytes, int] = {}
        for i in np.argsort(self.doc[runs], kind="stable").tolist():
            least.setdefault(texts[i], i)
        first = np.fromiter((least[x] for x in texts), np.int64, len(texts))
        distinct = np.unique(first)
        divided = frequent[at[runs[distinct]]] if len(distinct) else np.empty(0, bool)
        return runs, first, distinct[~divided], distinct[divided]


class Parcels:
    """What a block sends to be judged, by bucket and key: whole snippets, and
    the distinct strings of those that have a frequent anchor."""

    def __init__(self, block: Block, shared: list[dict]):
        self.block = block
        self.runs, self.first, self.whole, divided = block.snippets(shared)
        counts = block.counts[self.runs[divided]]
        self.owner = np.repeat(divided, counts)
        self.nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, self.docs = block.starts[self.runs[self.owner]] + self.nth, block.doc[self.runs[self.owner]]
        self.ranks = deep_shallow_groups(block.data, starts) if len(starts) else np.empty(0, np.int64)
        by = np.lexsort((self.docs, self.ranks))
        self.least = by[np.diff(self.ranks[by], prepend=-1) != 0]
        own, single = self.runs[self.whole], starts[self.least]
        names = np.concatenate([block.name[own], block.names(string_hashes(block.data, single)) if len(single) else np.empty(0, np.int64)])
        self.order = np.argsort(names, kind="stable")
        self.name = names[self.order]
        self.starts = np.concatenate([block.starts[own], single])[self.order]
        self.counts = np.concatenate([block.counts[own], np.ones(len(single), np.int64)])[self.order]
        self.doc = np.concatenate([block.doc[own], self.docs[self.least]])[self.order]

    def verdicts(self, judged: np.ndarray) -> np.ndarray:
        """For each run, a bit for each of its strings that an earlier document holds."""
        if not len(self.runs):
            return np.empty(0, np.uint64)
        answers = np.empty(len(self.order), np.uint64)
        answers[self.order] = judged
        out = np.zeros(len(self.runs), np.uint64)
        out[self.whole] = answers[: len(self.whole)]
        gone = (answers[len(self.whole) :][self.ranks] > 0) | (self.docs > self.docs[self.least][self.ranks])
        np.bitwise_or.at(out, self.owner, gone.astype(np.uint64) << self.nth.astype(np.uint64))
        doc = self.block.doc[self.runs]
        return np.where(doc > doc[self.first], ~np.uint64(0), out[self.first])


def _packed(texts: list[bytes]) -> bytes:
    return pa.compress(b"".join(texts), "zstd", asbytes=True)


def _by_bucket(block: int, bucket: np.ndarray, columns: dict[str, list[bytes] | np.ndarray]) -> Iterator[dict]:
    """One row for each bucket, of values that are in bucket order."""
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
    for a, b in zip(bounds, bounds[1:]):
        yield {"block": block, "bucket": int(bucket[a]), **{k: _packed(v[a:b]) if isinstance(v, list) else v[a:b].tobytes() for k, v in columns.items()}}


def _table(rows: list[dict], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "bucket": pa.int32(), **types}))


def drop_repeated_substrings(docs: DataFrame, text: str = "text", key: str = "doc_id", divide_from: int = SORTED_AT_ONCE) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a
    document with a smaller ``key``, an integer.

    Strings are judged on the texts as given, and overlaps count. Returns
    ``key``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``. Null text is empty. Rows with equal keys don't take from each
    other; a null key comes after all others. Anchors with more than
    ``divide_from`` snippets are shared out among tasks; results don't depend on it.
    """
    blocks = _blocks(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")))
    buckets = max(16, blocks.count() // 4)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                order = np.lexsort((block.doc, block.name))
                names, docs_ = block.name[order], block.doc[order]
                new = np.diff(names, prepend=-1) != 0
                heads = np.flatnonzero(new)
                if len(heads):
                    several = np.maximum.reduceat(docs_, heads) != docs_[heads]
                    columns = {"names": names[heads].astype(np.uint32), "several": several, "runs": np.diff(heads, append=len(names)).astype(np.uint32)}
                    yield from _table(list(_by_bucket(row["block"], names[heads] >> 32, columns)), names=pa.binary(), several=pa.binary(), runs=pa.binary()).to_batches()

    def repeated(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        parts = [np.frombuffer(x["names"], np.uint32) for x in rows]
        # One sort for all blocks of the bucket, however many there are.
        names = np.concatenate(parts)
        order = np.argsort(names, kind="stable")
        heads = np.flatnonzero(np.diff(names[order].astype(np.int64), prepend=-1))
        totals = lambda column, kind: np.add.reduceat(np.concatenate([np.frombuffer(x[column], kind) for x in rows]).astype(np.int64)[order], heads)
        holders = np.diff(heads, append=len(names))
        shared, frequent = np.empty(len(names), bool), np.empty(len(names), bool)
        shared[order] = np.repeat(holders + totals("several", bool) > 1, holders)
        frequent[order] = np.repeat(totals("runs", np.uint32) > divide_from, holders)
        ends = np.cumsum(list(map(len, parts)))[:-1]
        found = [(p[own], often[own]) for p, own, often in zip(parts, np.split(shared, ends), np.split(frequent, ends), strict=True)]
        return _table(
            [{"block": x["block"], "bucket": x["bucket"], "names": p.tobytes(), "frequent": often.tobytes()} for x, (p, often) in zip(rows, found, strict=True) if len(p)],
            names=pa.binary(), frequent=pa.binary(),
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                sent = Parcels(block, row["shared"] or [])
                raw = block.data.tobytes()
                texts = [raw[a : a + n + LENGTH - 1] for a, n in zip(sent.starts.tolist(), sent.counts.tolist(), strict=True)]
                rows = list(_by_bucket(row["block"], sent.name >> 32, {"names": sent.name.astype(np.uint32), "docs": sent.doc, "counts": sent.counts.astype(np.uint8), "texts": texts}))
                yield from _table(rows, names=pa.binary(), docs=pa.binary(), counts=pa.binary(), texts=pa.binary()).to_batches()

    def judge(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        names, docs_, counts = (np.concatenate([np.frombuffer(x[c], t) for x in rows]) for c, t in (("names", np.uint32), ("docs", np.int64), ("counts", np.uint8)))
        counts = counts.astype(np.int64)
        sizes = [int(np.frombuffer(x["counts"], np.uint8).sum(dtype=np.int64)) + (LENGTH - 1) * len(x["counts"]) for x in rows]
        data = np.frombuffer(b"".join(pa.decompress(x["texts"], n, "zstd", asbytes=True) for x, n in zip(rows, sizes, strict=True)), np.uint8)
        lengths = counts + LENGTH - 1
        offsets = np.cumsum(lengths) - lengths
        order = np.argsort(names, kind="stable")
        heads = np.flatnonzero(np.diff(names[order].astype(np.int64), prepend=-1))
        verdicts = np.zeros(len(names), np.uint64)
        a = 0
        while a < len(order):
            b = np.searchsorted(heads, a + SORTED_AT_ONCE)
            b = heads[max(b, np.searchsorted(heads, a, "right"))] if max(b, np.searchsorted(heads, a, "right")) < len(heads) else len(order)
            chunk = order[a:b]
            own = counts[chunk]
            of = np.repeat(np.arange(len(chunk)), own)
            nth = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            ranks = deep_shallow_groups(data, offsets[chunk][of] + nth)
            least = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, ranks, docs_[chunk][of])
            earlier = least[ranks] < docs_[chunk][of]
            np.bitwise_or.at(verdicts, chunk[of], earlier.astype(np.uint64) << nth.astype(np.uint64))
            a = b
        ends = np.cumsum([len(x["counts"]) for x in rows])
        return _table([{"block": x["block"], "bucket": x["bucket"], "verdicts": v.tobytes()} for x, v in zip(rows, np.split(verdicts, ends[:-1]), strict=True)], verdicts=pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, buckets)
                sent = Parcels(block, row["shared"] or [])
                runs = sent.runs
                verdicts = sent.verdicts(np.concatenate([np.frombuffer(x["verdicts"], np.uint64) for x in sorted(row["judged"] or [], key=lambda x: x["bucket"])] or [np.empty(0, np.uint64)]))
                counts = block.counts[runs]
                of = np.repeat(np.arange(len(runs)), counts)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                gone = block.starts[runs][of[hit]] + nth[hit] if len(hit := np.flatnonzero(verdicts[of] >> nth.astype(np.uint64) & np.uint64(1))) else np.empty(0, np.int64)
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, gone, 1)
                np.add.at(change, gone + LENGTH, -1)
                removed = np.cumsum(change[:-1]) > 0
                kept, n_removed, n_spans, a = [], [], [], 0
                for size in block.sizes.tolist():
                    own = removed[a : a + size]
                    kept.append(block.data[a : a + size][~own].tobytes())
                    n_removed.append(int(own.sum()))
                    n_spans.append(int((own & ~np.concatenate([[False], own[:-1]])).sum()) if size else 0)
                    a += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(kept, pa.binary()), pa.array(block.sizes), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())],
                    ["key", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    seen = blocks.mapInArrow(anchors, "block long, bucket int, names binary, several binary, runs binary")
    shared = seen.groupBy("bucket").applyInArrow(repeated, "block long, bucket int, names binary, frequent binary")
    by_block = written(shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "names", "frequent")).alias("shared")), "shared-anchors")
    marked = blocks.join(by_block, "block", "left")
    sent = marked.mapInArrow(send, "block long, bucket int, names binary, docs binary, counts binary, texts binary")
    judged = sent.groupBy("bucket").applyInArrow(judge, "block long, bucket int, verdicts binary")
    answered = marked.join(judged.groupBy("block").agg(F.collect_list(F.struct("bucket", "verdicts")).alias("judged")), "block", "left")
    return answered.mapInArrow(cut, "key long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that repeat an earlier document, and the digest of the rest, for every document."""
    kept = drop_repeated_substrings(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
