"""URL filters: many glob rules matched at once by a bit-parallel automaton.

All patterns share one row of bits, packed into 64-bit words. Reading a character shifts the row
and masks it with the bits that may follow (Shift-And); a wildcard is a bit that may also stay.
The row is kept for a whole Arrow batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, from a path prefix on.

    Host and path may hold ``*`` (any run of characters but ``/``), ``**`` (any run) and ``?`` (any one
    character but ``/``). The longest fitting rule decides; of equally long ones the first.
    """

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Finds for each text the first of ``patterns`` that fits it as a whole, or -1."""

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[str | None, bool, bool]] = []  # character entering the bit, stays but on "/", stays on "/"
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(steps))
            steps.append((None, False, False))
            i = 0
            while i < len(pattern):
                if pattern[i] == "*":
                    double = pattern[i:i + 2] == "**"
                    char, _, slash = steps[-1]
                    steps[-1] = (char, True, slash or double)
                    i += 1 + double
                else:
                    steps.append((pattern[i], False, False))
                    i += 1
            self.ends.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        known = sorted({ord(c) for c, _, _ in steps if c not in (None, "?")} | {ord("/")})
        self.known = np.array(known, np.uint32)
        self.enter = np.zeros((len(known) + 1, self.words), np.uint64)  # the last row: all other characters
        self.stay = np.zeros_like(self.enter)
        slash_row = known.index(ord("/"))
        for bit, (char, loops, slash) in enumerate(steps):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if char == "?":
                self.enter[np.arange(len(known) + 1) != slash_row, word] |= mask
            elif char is not None:
                self.enter[known.index(ord(char)), word] |= mask
            if loops:
                self.stay[np.arange(len(known) + 1) != slash_row, word] |= mask
            if slash:
                self.stay[slash_row, word] |= mask

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.searchsorted(self.known, chars)
        kinds = np.where(self.known[np.minimum(at, len(self.known) - 1)] == chars, at, len(self.known))
        offsets = (np.cumsum(lengths) - lengths)[order]
        state = np.zeros((len(texts), self.words), np.uint64)
        for bit in self.starts:
            state[:, bit // 64] |= np.uint64(1 << bit % 64)
        live = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for i, n in enumerate(live):  # the n texts that have a character i
            kind, now = kinds[offsets[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.enter[kind]) | (now & self.stay[kind])
        found = np.full(len(texts), -1, np.int32)
        for i in reversed(range(len(self.ends))):
            bit = self.ends[i]
            found[order[(state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1]] = i
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", default: str = "allow") -> DataFrame:
    """Judge every row's ``url``: key, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Other columns are ignored. A null URL, or one without ``://``, has an empty host and path, fits no
    rule and gets the default verdict. There is one output row for each input row.
    """
    ranked = sorted(rules, key=lambda r: -len(str(r)))
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def first_rule(urls: pd.Series) -> pd.Series:
        return pd.Series(automaton.first_match(urls.tolist()))

    names = F.array(*[F.lit(str(r)) for r in ranked])
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked])
    split = pages.select(key, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    at = F.col("_rule")
    return (split.withColumn("_rule", first_rule(F.concat(F.lit("."), "host", "path")))
            .select(key, "host", "path", F.when(at >= 0, F.get(names, at)).alias("rule"),
                    F.when(at >= 0, F.get(verdicts, at)).otherwise(default).alias("verdict")))


SITE_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
              UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the site rules on every page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), SITE_RULES)
