"""Allow and block verdicts for page addresses, from a list of host and path rules.

The list becomes one file: 64-bit hashes of the rules in order, and the rules themselves. Every
executor gets a copy and maps it into memory, so a list of many millions of rules costs disk
rather than memory. A batch of addresses is looked up by one binary search over the hashes, and
a hit counts only if the stored rule is the same string.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm import files
from lakemarts.session import join_path, work_dir

ALLOW, BLOCK = "allow", "block"

# (verdict, host and path)
PAGE_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rule file: four numbers, then hashes, string ends, verdicts, path lengths and strings.

    The numbers are those of rules and of path lengths, the length of the longest host, and zero.

    A rule is a host, a slash and the rest of a path. Of equal rules with different verdicts,
    the blocking one counts.
    """
    verdicts: dict[str, bool] = {}
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK) or "/" not in rule[1:]:
            raise ValueError(f"not a rule: {verdict} {rule}")
        verdicts[rule] = verdicts.get(rule, False) or verdict == BLOCK
    texts = [rule.encode() for rule in verdicts]
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype="<u8")
    order = np.argsort(keys, kind="stable")
    texts = [texts[i] for i in order]
    ends = np.cumsum([len(t) for t in texts], dtype="<u8")
    blocks = np.array([verdicts[t.decode()] for t in texts], dtype="<u8")
    lengths = np.array(sorted({len(t.decode()) - t.decode().index("/") for t in texts}), dtype="<u8")
    longest_host = max((rule.index("/") for rule in verdicts), default=0)
    head = np.array([len(texts), len(lengths), longest_host, 0], dtype="<u8")
    return b"".join([head.tobytes(), keys[order].tobytes(), ends.tobytes(), blocks.tobytes(), lengths.tobytes(), *texts])


class RuleList:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, dtype=np.uint8, mode="r")
        rules, lengths, self._longest_host = data[:24].view("<u8").tolist()
        numbers = data[32 : 32 + 8 * (3 * rules + lengths)].view("<u8")
        self._keys, self._ends, self._blocks = numbers[:rules], numbers[rules : 2 * rules], numbers[2 * rules : 3 * rules]
        self._path_lengths = numbers[3 * rules :].tolist()
        self._texts = data[32 + 8 * len(numbers) :]

    def _rule(self, at: int) -> str:
        start = int(self._ends[at - 1]) if at else 0
        return self._texts[start : int(self._ends[at])].tobytes().decode()

    def _candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit, longest first; of equally long ones, the longer host."""
        hosts, rest = [], host
        if len(host) > self._longest_host:  # no rule fits a longer part, and an address may have any length
            rest = host[-self._longest_host - 1 :].partition(".")[2]
        while rest:
            hosts.append(rest)
            rest = rest.partition(".")[2]
        starts = [path[:n] for n in self._path_lengths if n <= len(path)]
        return sorted((h + p for h in hosts for p in starts), key=lambda c: (-len(c), -c.index("/")))

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """``(rule, verdict)`` for each address, or None where no rule fits."""
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        if not len(self._keys):
            return found
        rows, texts = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            some = self._candidates(host, path)
            rows += [row] * len(some)
            texts += some
        keys = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), dtype=np.uint64, count=len(texts))
        places = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys[np.minimum(places, len(self._keys) - 1)] == keys)
        for hit in hits.tolist():
            if found[rows[hit]]:
                continue
            at = int(places[hit])
            while at < len(self._keys) and self._keys[at] == keys[hit]:  # different rules can share a hash
                if self._rule(at) == texts[hit]:
                    found[rows[hit]] = texts[hit], BLOCK if self._blocks[at] else ALLOW
                    break
                at += 1
        return found


@lru_cache(maxsize=4)
def _mapped(name: str) -> RuleList:
    return RuleList(SparkFiles.get(name))


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the rule file and hand it to every executor; returns its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = join_path(work_dir(spark, "url-rules"), name)
    with files.create(path) as file:
        file.write(pack_rules(rules))
    spark.sparkContext.addFile(path)
    return name


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``, which needs ``url``.

    A rule fits its host and all subdomains, if the path starts with the rule's. The longest
    rule decides, and ``otherwise`` where none fits. A null url has an empty host, which no
    rule fits. Repeated rows and null ids are judged like any row, other columns have no
    influence, and an empty table gives an empty result.
    """
    name = share_rules(pages.sparkSession, rules)

    @F.arrow_udf("rule string, verdict string")
    def _judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = _mapped(name).judge(hosts.to_pylist(), paths.to_pylist())
        rules = [f[0] if f else None for f in found]
        verdicts = [f[1] if f else otherwise for f in found]
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    return split.withColumn("found", _judge("host", "path")).select("page_id", "host", "path", "found.*")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of PAGE_RULES on the address of every page."""
    return judge_pages(spark.read.parquet(join_path(root, "pages.parquet")), PAGE_RULES)
