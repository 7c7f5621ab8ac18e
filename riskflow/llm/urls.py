"""URL filter rules run as one bit-parallel wildcard automaton.

A rule is ``host/path`` with a verdict.  It fits its host and every subdomain when the
url's path starts with the rule's; ``*`` stands for any characters of the part it is in,
and a rule without a slash fits every path.  The longest fitting rule decides, the first
listed among equals; a url that no rule fits gets the default verdict.

All rules are packed side by side into multiword Shift-And masks: each url carries one
bit per rule character, and reading one character advances every rule of every url in the
batch with a shift and a mask.  Urls drop out once no rule can fit any more, so long paths
cost nothing extra.  Rules reach the workers inside the masks, whose size is that of the
rule list; the urls are streamed and never shuffled.

Defined results: a null url, or one without ``://``, has an empty host and path and gets
the default verdict; repeated urls are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.llm.words import text_bytes
from riskflow.session import ship_package

HOST_END = 0  # byte between host and path in the text the automaton reads


@dataclass(frozen=True)
class Rule:
    pattern: str
    verdict: str


DEFAULT_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


class Automaton:
    """Shift-And masks of a rule list; bit positions run through all rules in order."""

    def __init__(self, rules: tuple[Rule, ...] | list[Rule]):
        texts = []
        for rule in rules:
            host, slash, path = rule.pattern.partition("/")
            texts.append(b"." + host.lower().encode() + bytes([HOST_END]) + (slash + path).encode())
        n = sum(len(t) - t.count(b"*") for t in texts)
        self.words = max(1, -(-n // 64))
        self.step = np.zeros((256, self.words), np.uint64)   # characters that advance to a bit
        self.stay = np.zeros((256, self.words), np.uint64)   # characters that a "*" skips
        self.begin = np.zeros(self.words, np.uint64)
        self.final = np.zeros((len(texts), self.words), np.uint64)
        at = 0
        for r, text in enumerate(texts):
            word, bit = divmod(at, 64)
            self.begin[word] |= np.uint64(1 << bit)
            in_host = True
            for char in text:
                if char == ord("*"):
                    word, bit = divmod(at - 1, 64)
                    skipped = np.arange(256) != HOST_END if in_host else np.ones(256, bool)
                    self.stay[skipped, word] |= np.uint64(1 << bit)
                    continue
                in_host &= char != HOST_END
                word, bit = divmod(at, 64)
                self.step[char, word] |= np.uint64(1 << bit)
                at += 1
            word, bit = divmod(at - 1, 64)
            self.final[r, word] |= np.uint64(1 << bit)
        # the best rule comes first: longest pattern, then list order
        self.order = sorted(range(len(rules)), key=lambda r: (-len(rules[r].pattern), r))

    def match(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Index of the deciding rule for each url, -1 where none fits."""
        host, host_at = text_bytes(hosts)
        path, path_at = text_bytes(paths)
        n = len(hosts)
        host_length, path_length = np.diff(host_at), np.diff(path_at)
        state = np.zeros((n, self.words), np.uint64)
        reached = np.zeros_like(state)
        live = np.arange(n)
        i = 0
        while len(live):
            # the text read is "." + host + HOST_END + path
            char = np.zeros(len(live), np.uint8)
            in_host = i <= host_length[live]
            if i == 0:
                char[:] = ord(".")
            else:
                char[in_host] = host[host_at[live[in_host]] + i - 1]
                in_path = i > host_length[live] + 1
                char[in_path] = path[path_at[live[in_path]] + i - host_length[live[in_path]] - 2]
            old = state[live]
            new = old << np.uint64(1)
            new[:, 1:] |= old[:, :-1] >> np.uint64(63)
            new &= ~self.begin
            new[in_host] |= self.begin
            new = new & self.step[char] | old & self.stay[char]
            state[live] = new
            reached[live] |= new
            i += 1
            more = (i < host_length[live] + path_length[live] + 2) & ((i <= host_length[live]) | new.any(1))
            live = live[more]
        found = np.full(n, -1)
        for r in reversed(self.order):
            found[(reached & self.final[r]).any(1)] = r
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def judge(pages: DataFrame, rules: tuple[Rule, ...] | list[Rule] = DEFAULT_RULES, default: str = "allow",
          key: str = "page_id", url: str = "url") -> DataFrame:
    """Rows ``(key, host, path, rule, verdict)`` for every row of ``pages``."""
    spark = pages.sparkSession
    ship_package(spark)
    rules = tuple(rules)
    automaton = spark.sparkContext.broadcast(Automaton(rules))
    host, path = host_and_path(F.col(url))
    parts = pages.select(key, host.alias("host"), path.alias("path"))

    def run(batches):
        for batch in batches:
            best = automaton.value.match(batch.column("host"), batch.column("path"))
            batch = batch.append_column("rule", pa.array([rules[r].pattern if r >= 0 else None for r in best],
                                                         pa.string()))
            yield batch.append_column("verdict", pa.array([rules[r].verdict if r >= 0 else default for r in best],
                                                          pa.string()))

    schema = T.StructType([*parts.schema.fields, T.StructField("rule", T.StringType()),
                           T.StructField("verdict", T.StringType())])
    return parts.mapInArrow(run, schema)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page under the default rules."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
