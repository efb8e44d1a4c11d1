"""URL filtering against a sorted array of 64-bit digests.

The entries of a filter list (``host/path-prefix`` strings) are hashed with
xxhash64 and stored in digest order in one file, followed by the full strings.
Tasks memory-map the file, so its pages are shared by the workers of a machine
and only the probed ones are loaded. Lookups are vectorised binary searches; a
hit counts once the stored string equals the probed one, so digests that
collide never block a page.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevault.llm.common import lower_ascii
from framevault.sources.tables import table

#: Site rules: the longest one that fits a page decides.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Setting that names the block list: text files with one ``host`` or ``host/path-prefix`` a line.
BLOCK_LIST = "spark.framevault.blockList"
#: Example of a block list, used if the setting is missing: made-up sites for
#: spam, gambling, advertising or adult pages, under three top-level domains.
BLOCKED_SITES = [
    f"{site}.example.{top}/"
    for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
]


def write_digest_array(entries: Iterable[str], path: str) -> None:
    """Write distinct ``entries`` as count, sorted digests, string offsets and strings."""
    keys = [x.encode() for x in dict.fromkeys(entries)]
    digests = np.array([xxhash.xxh64_intdigest(x) for x in keys], np.uint64)
    order = np.argsort(digests, kind="stable")
    keys = [keys[i] for i in order]
    ends = np.cumsum([0, *map(len, keys)], dtype=np.uint64)
    with open(path, "wb") as out:
        out.write(np.uint64(len(keys)).tobytes() + digests[order].tobytes() + ends.tobytes())
        out.writelines(keys)


class DigestArray:
    """A memory-mapped filter list."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, np.uint64, 1)[0])
        words = np.memmap(path, np.uint64, "r", 8, (2 * n + 1,))
        self.digests, self.ends = words[:n], words[n:]
        self.strings = np.memmap(path, np.uint8, "r", 8 * (2 * n + 2)) if n and self.ends[-1] else np.empty(0, np.uint8)

    def contains(self, keys: list[str]) -> np.ndarray:
        """Whether each key is an entry."""
        raw = [x.encode() for x in keys]
        digests = np.array([xxhash.xxh64_intdigest(x) for x in raw], np.uint64)
        first = np.searchsorted(self.digests, digests)
        last = np.searchsorted(self.digests, digests, "right")
        found = np.zeros(len(keys), bool)
        for i in np.flatnonzero(first < last):
            found[i] = any(self.strings[int(self.ends[k]) : int(self.ends[k + 1])].tobytes() == raw[i] for k in range(first[i], last[i]))
        return found


def _suffixes(host: str) -> list[str]:
    """The host and its parent domains, longest first."""
    parts = host.split(".")
    return [".".join(parts[i:]) for i in range(len(parts))]


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge each row of ``pages`` by its URL.

    A rule or blocked entry ``host/path`` fits its host and all subdomains when
    the URL's path starts with its path. The longest fitting rule decides; else
    a fitting blocked entry blocks; else the page is allowed. Returns ``key``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A null URL
    or one without ``://`` has an empty host and path and is allowed. Rows that
    repeat are judged each; other columns of ``pages`` are ignored.

    The lists are read on the driver: they are curated, so their size does not
    depend on the pages.
    """
    spark = pages.sparkSession
    blocked = list(blocked)
    name = f"digests-{uuid.uuid4().hex}.bin"
    local = os.path.join(tempfile.mkdtemp(prefix="framevault-digests-"), name)
    write_digest_array([*rules, *blocked], local)
    spark.sparkContext.addFile(local)
    lengths = sorted({len(x) - x.index("/") for x in [*rules, *blocked]}, reverse=True)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = DigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            probes, of = [], []
            for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                own = [suffix + path[:n] for suffix in _suffixes(host) for n in lengths if n <= len(path)] if host else []
                probes += own
                of += [i] * len(own)
            rule, verdict = [None] * len(hosts), ["allow"] * len(hosts)
            for k in np.flatnonzero(listed.contains(probes)) if probes else ():
                i, entry = of[k], probes[k]
                if entry in rules:
                    if rule[i] is None or len(entry) > len(rule[i]):
                        rule[i], verdict[i] = entry, rules[entry]
                elif rule[i] is None:
                    verdict[i] = "block"
            columns = [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "host", "path", "rule", "verdict"])

    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    parts = pages.select(F.col(key).alias("key"), rest.alias("rest")).select(
        "key",
        lower_ascii(F.regexp_extract("rest", r"\A[^/?#]*", 0)).alias("host"),
        F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path"),
    )
    kind = parts.schema["key"].dataType.simpleString()
    judged = parts.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)


def blocked_sites(spark: SparkSession) -> Iterable[str]:
    """Entries of the block list that ``BLOCK_LIST`` names, or the example.

    Blank lines and those that start with ``#`` are left out."""
    path = spark.conf.get(BLOCK_LIST, None)
    if not path:
        return BLOCKED_SITES
    lines = spark.read.text(path).select(F.trim("value").alias("value")).where("value != '' and not startswith(value, '#')")
    host = lower_ascii(F.substring_index("value", "/", 1))
    rest = F.expr("substring(value, length(substring_index(value, '/', 1)) + 1)")
    return (x[0] for x in lines.select(F.concat(host, F.when(rest == "", "/").otherwise(rest))).toLocalIterator())


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the site rules and the block list on every crawled page."""
    return filter_urls(table(spark, tables_dir, "pages"), SITE_RULES, blocked_sites(spark))
