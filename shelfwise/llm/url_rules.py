"""URL rules as regular expressions that run only where one of a URL's words calls for them.

Each rule is indexed by the literal word of it that is rarest among the URLs at hand. A URL's words
fetch the rules indexed by them, and only those regular expressions run. Built from DataFrame
functions alone. The rule set is a parameter; its size doesn't depend on the URLs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SPLIT = r"[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``; any host if empty."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        quoted = [rf"\Q{part}\E" if part else "" for part in (self.host, self.path)]
        return rf"^(?:[^/]*\.)?{quoted[0]}(?=/|$){quoted[1]}" if self.host else rf"^[^/]*{quoted[1]}"

    @property
    def words(self) -> list[str]:
        """Literal words that every fitting URL has whole: the path's last one may go on in the URL."""
        return [w for w in [*re.split(SPLIT, self.host), *re.split(SPLIT, self.path)[:-1]] if w]


#: Pages that hold no prose on any site.
NO_PROSE = tuple(UrlRule("block", "", path) for path in ("/login/", "/cart/", "/checkout/", "/ads/", "/search/"))


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow",
               fallback: Sequence[UrlRule] = NO_PROSE) -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns of these names are replaced).

    The longest fitting rule of ``rules`` decides; then any of ``fallback``, without being named; then ``default``.
    Null URLs and those without ``://`` have an empty host and path."""
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    every = [(True, r) for r in rules] + [(False, r) for r in fallback]
    address = F.concat("host", "path")
    urls = pages.groupBy("host", "path").agg(F.lit(1).alias("_")).select("host", "path", address.alias("address"))
    worded = urls.withColumn("word", F.explode(F.array_union(F.split("address", SPLIT), F.array(F.lit("")))))
    known = sorted({w for _, r in every for w in r.words})
    seen = {r.word: r["count"] for r in worded.where(F.col("word").isin(known)).groupBy("word").count().collect()}
    index = F.array(*[F.struct(F.lit(min(r.words, key=lambda w: (seen.get(w, 0), w), default="")).alias("word"), F.lit(r.pattern).alias("pattern"),
                               F.lit(named).alias("named"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")) for named, r in every])
    indexed = spark.range(1).select(F.inline(index)) if every else None
    if indexed is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    fitting = worded.join(F.broadcast(indexed), "word").where(F.regexp_like("address", F.col("pattern")))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct("named", F.length("rule").alias("size"), "rule", "verdict")).alias("best"))
    return (pages.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.when(F.col("best.named"), F.col("best.rule")), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("best"))
