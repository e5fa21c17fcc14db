"""Blocking and allowing URLs by a sorted array of 64-bit digests.

A rule names a host and the beginning of a path, such as ``example.net/en/``. It
fits URLs on that host and its subdomains whose path begins so; the longest
fitting rule decides. Rule lists can hold millions of entries, so they are kept in
one file: the xxHash digests of the rules in ascending order, then the full texts
they stand for. Spark ships the file to every executor, whose Python workers
share one memory-mapped copy. A batch of URLs is probed by vectorised binary
search, and a hit counts only if the stored text is equal, so digest collisions
never decide.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.session import checkpoint_dir

Rule = tuple[str, str, str]  # verdict, host, beginning of the path
# Largest rule file that is shipped to the executors.
MAX_FILE_BYTES = 2 << 30
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(host: str, path: str) -> bytes:
    return f"{host}\n{path}".encode()


def pack_rules(rules: Iterable[Rule]) -> bytes:
    """The rule file: counts, (host length, path length) pairs in use, digests, text ends, texts.

    Of rules for the same host and path, the last one holds.
    """
    verdicts = {_key(host.lower(), path): verdict for verdict, host, path in rules}
    digests = np.array([xxhash.xxh64_intdigest(k) for k in verdicts], "<u8")
    order = np.argsort(digests, kind="stable")
    keys = list(verdicts)
    entries = [f"{verdicts[keys[i]]}\n".encode() + keys[i] for i in order]
    shapes = sorted({tuple(map(len, k.decode().split("\n", 1))) for k in verdicts}, key=lambda s: (-sum(s), -s[0]))
    parts = [np.array([len(keys), len(shapes)], "<i8"), np.array(shapes, "<i8").reshape(-1), digests[order],
             np.cumsum([0, *map(len, entries)]).astype("<i8")]
    return b"".join(p.tobytes() for p in parts) + b"".join(entries)


class RuleFile:
    """Probes a rule file that is mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        rules, shapes = (int(x) for x in data[:16].view("<i8"))
        ends = np.cumsum([16, 16 * shapes, 8 * rules, 8 * (rules + 1)])
        self.shapes = data[ends[0]:ends[1]].view("<i8").reshape(-1, 2)
        self.digests = data[ends[1]:ends[2]].view("<u8")
        self.ends = data[ends[2]:ends[3]].view("<i8")
        self.texts = data[ends[3]:]

    def _confirm(self, at: int, digest: int, key: bytes) -> str | None:
        while at < len(self.digests) and self.digests[at] == digest:
            verdict, text = self.texts[self.ends[at]:self.ends[at + 1]].tobytes().split(b"\n", 1)
            if text == key:
                return verdict.decode()
            at += 1
        return None

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list, list]:
        """(rule, verdict) of each URL; None where no rule fits."""
        rules, verdicts = [None] * len(hosts), [None] * len(hosts)
        for host_size, path_size in self.shapes.tolist():  # longest rules first
            rows, keys = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                if (rules[i] is None and len(path) >= path_size and len(host) >= host_size
                        and (len(host) == host_size or host[-host_size - 1] == ".")):
                    rows.append(i)
                    keys.append(_key(host[len(host) - host_size:], path[:path_size]))
            digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], "<u8")
            at = np.searchsorted(self.digests, digests)
            for j in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == digests):
                if verdict := self._confirm(int(at[j]), digests[j], keys[j]):
                    rules[rows[j]], verdicts[rows[j]] = keys[j].decode().replace("\n", ""), verdict
        return rules, verdicts


@functools.lru_cache(maxsize=4)
def _mapped(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def ship_rules(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Write the rule file to the shared checkpoint folder and have Spark bring it to every executor, later ones too."""
    data = pack_rules(rules)
    if len(data) > MAX_FILE_BYTES:
        raise ValueError(f"the rules take {len(data)} bytes; {MAX_FILE_BYTES} can be shipped to the executors")
    name = f"url-rules-{hashlib.sha256(data).hexdigest()[:24]}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(checkpoint_dir(spark), name)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def url_parts(url) -> tuple:
    """Columns (host, path): after the first ``://``, up to ``/``, ``?`` or ``#``, then up to ``?`` or ``#``.

    A-Z in the host become lower case. Both are empty without ``://`` and for null.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names.

    ``rule`` is the longest fitting rule as host and path together; of equally
    long ones, that with the longer host. It is null where none fits, and the
    verdict is then ``default``. Null and malformed URLs have an empty host, which no
    rule fits.
    """
    rules = list(rules)
    host, path = url_parts(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    if not rules:
        return parted.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    name = ship_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = _mapped(name).judge(hosts.tolist(), paths.tolist())
        return pd.DataFrame(dict(zip(("rule", "verdict"), found)), dtype=object)

    judged = parted.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.coalesce("_judged.verdict", F.lit(default))}).drop("_judged")
