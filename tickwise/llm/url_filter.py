"""Allow and block rules for web addresses, looked up in a sorted array of digests.

A rule is a host and a path prefix. It fits its host and all subdomains; of all
that fit an address the longest wins, and of equally long ones that with the longer host.
The rules' 64-bit digests are one sorted array, which every task maps into memory
from a file that Spark hands to each machine. All host suffixes and path prefixes
of a batch of addresses are probed together by binary search, and a hit counts
only if the stored rule is the very text that was looked for.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.tables import table_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def write_rules(rules: dict[str, str], folder: Path) -> Path:
    """Write rules (host and path, such as ``example.com/de/``, to verdict) as one file of sorted digests.

    The file holds the number of rules, their digests, the ends of their spellings, and the spellings.
    """
    known = sorted((digest(rule), f"{verdict}\t{rule}".encode()) for rule, verdict in rules.items())
    ends = np.cumsum([0, *(len(text) for _, text in known)], dtype=np.uint64)
    path = folder / f"url-rules-{uuid4().hex}.bin"
    head = np.array([len(known), *(d for d, _ in known)], np.uint64)
    path.write_bytes(head.tobytes() + ends.tobytes() + b"".join(text for _, text in known))
    return path


class RuleFile:
    """A memory-mapped file of rules."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        self.size = int(data[:8].view(np.uint64)[0])
        self.digests = data[8:8 * (self.size + 1)].view(np.uint64)
        start = 8 * (2 * self.size + 2)
        self.ends = data[8 * (self.size + 1):start].view(np.uint64)
        self.texts = data[start:]
        rules = [self.rule(i)[1] for i in range(self.size)]
        self.path_sizes = sorted({len(rule) - rule.index("/") for rule in rules}, reverse=True)

    def rule(self, i: int) -> tuple[str, str]:
        verdict, rule = bytes(self.texts[int(self.ends[i]):int(self.ends[i + 1])]).decode().split("\t", 1)
        return verdict, rule

    def probe(self, texts: list[str]) -> list[tuple[str, str] | None]:
        """Verdict and rule for each text that is a rule."""
        found: list[tuple[str, str] | None] = [None] * len(texts)
        keys = np.array([digest(t) for t in texts], np.uint64)
        left, right = (np.searchsorted(self.digests, keys, side) for side in ("left", "right"))
        for i in np.flatnonzero(right > left).tolist():
            for j in range(left[i], right[i]):
                verdict, rule = self.rule(j)
                if rule == texts[i]:
                    found[i] = verdict, rule
        return found

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The winning rule of each address."""
        looked, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            labels = host.split(".")
            for start in range(len(labels)) if host else ():
                suffix = ".".join(labels[start:])
                own = [suffix + path[:n] for n in self.path_sizes if n <= len(path)]
                looked += own
                owner += [i] * len(own)
        best: list[tuple[str, str] | None] = [None] * len(hosts)
        for i, hit in zip(owner, self.probe(looked), strict=True):
            if hit and (best[i] is None or len(hit[1]) > len(best[i][1])):
                best[i] = hit
        return best


@lru_cache(maxsize=8)
def open_rules(path: str) -> RuleFile:
    """One mapping of a file for each Python process."""
    return RuleFile(path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every address. Returns ``row`` (the input row), ``host``, ``path``, ``rule`` and ``verdict``.

    Without a fitting rule ``rule`` is null and the verdict is ``default``. A null
    address, or one without ``://``, has an empty host and path and fits no rule.
    """
    file = write_rules(rules, Path(tempfile.mkdtemp(prefix="url-rules-")))
    pages.sparkSession.sparkContext.addFile(str(file))
    name = file.name

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_file = open_rules(SparkFiles.get(name))
        for batch in batches:
            found = rule_file.judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("row", "host", "path")},
                "rule": pa.array([x and x[1] for x in found], pa.string()),
                "verdict": pa.array([x[0] if x else default for x in found], pa.string())})

    packed = pages.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    return packed.mapInArrow(judge, f"row {packed.schema['row'].dataType.simpleString()}, "
                             "host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the address of each of the ``pages``."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return filter_urls(pages, RULES).select("row.page_id", "host", "path", "rule", "verdict")
