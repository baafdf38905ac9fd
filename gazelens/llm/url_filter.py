"""Allow or block pages by their URL.

Host and path rules decide first; where none fits, a vocabulary of telling
terms does.  All terms are counted in one Aho-Corasick pass over the URL, and a
term counts only where no letter or digit touches it.  One strict term blocks a
page, and so do soft terms whose weights add up to the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a page alone.
STRICT_TERMS = ["casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "spam", "torrent", "viagra", "warez", "xxx"]
#: Terms that block a page together with others, and their weights: 2 for words of
#: unwanted trades, 1 for words that ordinary pages use too.
SOFT_TERMS = {
    "ads": 2, "adult": 2, "bet": 2, "bets": 2, "bonus": 1, "cheap": 1, "click": 1, "deals": 1, "farm": 1, "free": 1, "jackpot": 2,
    "loan": 1, "loans": 2, "pill": 2, "pills": 2, "poker": 2, "popup": 2, "promo": 1, "sex": 2, "slots": 2, "track": 1, "tracker": 2, "win": 1,
}
#: Weight of distinct soft terms that blocks a page; no term reaches it alone.
SOFT_LIMIT = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for a null or a text without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def rule_column(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, such as `example.com/en/`, that fits: its host or a subdomain, and a path it begins; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


class TermCounter:
    """Counts the distinct terms that stand alone in a URL."""

    def __init__(self, strict: list[str], soft: dict[str, int]):
        self.strict, self.soft = strict, soft
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    @property
    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term in [*self.strict, *self.soft]:
                self._automaton.add_word(term, term)
            self._automaton.make_automaton()
        return self._automaton

    def count(self, url: str) -> tuple[int, int]:
        """Number of distinct strict terms, and the weight of the distinct soft terms."""
        url, found = url.lower(), set()
        for last, term in self.automaton.iter(url):
            first = last + 1 - len(term)
            if not url[max(first - 1, 0) : first].isalnum() and not url[last + 1 : last + 2].isalnum():
                found.add(term)
        strict = found.intersection(self.strict)
        return len(strict), sum(self.soft[t] for t in found - strict)


def judge_urls(
    pages: DataFrame,
    allow: list[str],
    block: list[str],
    id_column: str = "page_id",
    url_column: str = "url",
    strict: list[str] = STRICT_TERMS,
    soft: dict[str, int] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_terms, soft_weight) for every page.

    A null URL has no terms and is allowed.  A text without `://` has an empty host and
    path and no rule, so its terms alone decide.  Repeated rows are judged as often as they come.
    """
    source = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    schema = source.selectExpr("*", "0 as strict_terms", "0 as soft_weight").schema
    counter = TermCounter(list(strict), dict(soft))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [counter.count(url or "") for url in batch.column("url").to_pylist()]
            columns = [pa.array([c[k] for c in counts], pa.int32()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    host, path = url_parts(F.col("url"))
    parts = source.mapInArrow(run, schema).select("page_id", host.alias("host"), path.alias("path"), "strict_terms", "soft_weight")
    ruled = parts.withColumn("rule", rule_column(F.col("host"), F.col("path"), [*allow, *block]))
    terms = F.when((F.col("strict_terms") > 0) | (F.col("soft_weight") >= soft_limit), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), terms).when(F.col("rule").isin(list(allow)), "allow").otherwise("block")
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "strict_terms", "soft_weight")
