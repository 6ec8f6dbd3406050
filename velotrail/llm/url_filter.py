"""URL rules behind an index of their rarest literal token.

A rule is a host and the start of a path. It becomes a regular expression, filed under that
one of its literal tokens which the fewest URLs contain. A URL fetches rules by its own
tokens, and only those fetched run their expressions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[0-9A-Za-z]+")


@dataclass(frozen=True)
class Rule:
    """``name`` is the host and the start of the path, like ``example.net/en/``; ``verdict`` what it says of a URL."""

    name: str
    verdict: str

    @property
    def pattern(self) -> str:
        """For the host, followed by the path: the host itself or a subdomain, then the path's start."""
        host, slash, path = self.name.partition("/")
        return rf"\A(?:[^/]*\.)?{re.escape(host)}" + (re.escape(slash + path) or r"(?=/|\Z)")

    @property
    def tokens(self) -> list[str]:
        """Tokens that every matching URL contains whole. The last one may go on in the URL unless something closes it."""
        return [m[0] for m in TOKEN.finditer(self.name) if m.end() < len(self.name)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first ``://``, A-Z in lower case) and the path (up to ``?``, ``#`` or the end).

    Both are empty where the URL is null or has no ``://``.
    """
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def token_counts(urls: DataFrame, rules: list[Rule]) -> Counter:
    """In how many URLs each token of the rules occurs; as many rows as the rules have tokens."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN.pattern), F.lit(0)))
    known = urls.sparkSession.createDataFrame([(t,) for t in wanted], "token string")
    found = urls.select(F.explode(tokens).alias("token")).join(F.broadcast(known), "token").groupBy("token").count()
    return Counter({r["token"]: r["count"] for r in found.collect()})


def _judge(rules: list[Rule], counts: Counter, default: str):
    filed, always = defaultdict(list), []
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        entry = (-len(rule.name), rule.name, re.compile(rule.pattern), rule.verdict)
        (filed[min(rule.tokens, key=lambda t: (counts[t], t))] if rule.tokens else always).append(entry)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                url = host + path
                fetched = [x for t in set(TOKEN.findall(url)) if t in filed for x in filed[t]] + always
                hit = next((x for x in sorted(fetched, key=lambda x: x[:2]) if x[2].search(url)), (0, None, None, default))
                names.append(hit[1])
                verdicts.append(hit[3])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    return rows


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, the longest rule that fits and its verdict.

    A rule fits its host and all subdomains where the path starts with the rule's. Where
    none fits, ``rule`` is null and ``verdict`` is ``default``. Of equally long rules the
    first by name counts. Repeated pages are judged each; an empty table gives an empty result, and
    other columns are not read.
    """
    urls = pages.select(F.col(id_col), F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    urls = urls.select(id_col, host.alias("host"), path.alias("path"))
    kind = urls.schema[id_col].dataType.simpleString()
    return urls.mapInArrow(_judge(rules, token_counts(urls, rules), default),
                           f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
