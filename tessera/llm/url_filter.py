"""URL filtering by domain rules and by a Bloom filter cascade over listed hosts.

The cascade answers membership exactly for every host of the corpus without a
join.  Its first filter holds the listed hosts; the next holds the hosts that pass
the first by mistake, the one after that the listed hosts which the second would
lose, and so on until a filter makes no mistake on the corpus.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bloom import BloomFilter
from tessera.llm.common import read_documents, stored

BITS_PER_KEY = 10
#: Listed hosts of one cascade: its filters travel to every task (at most 125 MB each).
MAX_KEYS = 100_000_000

#: (verdict, host and path): a rule covers its host, all subdomains and every path that begins with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Parts of a host name that put the host on the list.
LISTED_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL column; both empty without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, lower), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


class BloomCascade:
    """Exact membership of keys in a list, for every key of a known universe."""

    def __init__(self, universe: DataFrame):
        """``universe`` has each ``key`` once, and ``listed``."""
        self.levels: list[BloomFilter] = []
        waiting = stored(universe.where("key is not null").select("key", "listed"), "keys")
        inside = True
        while (n := waiting.where(F.col("listed") == inside).count()) > 0:
            level = BloomFilter(waiting.where(F.col("listed") == inside), n * BITS_PER_KEY, len(self.levels))
            self.levels.append(level)
            # What this filter holds, and what it lets pass by mistake, go on to the next.
            waiting = stored(waiting.where((F.col("listed") == inside) | level.passes(F.col("key"))), "keys")
            inside = not inside

    def contains(self, key: Column) -> Column:
        """True for listed keys of the universe: the first filter that a key fails tells its side."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.passes(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def filter_urls(pages: DataFrame, listed: Column, rules=RULES, max_keys: int = MAX_KEYS) -> DataFrame:
    """Judge the ``url`` of every page: page_id, host, path, rule and verdict (allow or block).

    ``listed`` tells from the column ``key``, a host, whether it is on the list.  The
    longest fitting rule decides; without one, listed hosts are blocked.  A url that
    is null or has no ``://`` has an empty host and path and is allowed; repeated
    rows get equal answers; further columns are ignored.  With over ``max_keys`` listed
    hosts, hosts are split by a hash, and each part has a cascade and a pass of its own.
    """
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = stored(parsed.select(F.col("host").alias("key")).distinct().withColumn("listed", listed), "hosts")
    parts = max(1, -(-hosts.where("listed").count() // max_keys))
    judged = []
    for part in range(parts):
        inside = lambda key: (F.pmod(F.xxhash64(key), F.lit(parts)) == part) if parts > 1 else F.lit(True)
        cascade = BloomCascade(hosts.where(inside(F.col("key"))))
        ruled = parsed.where(inside(F.col("host"))).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        verdict = F.coalesce("found.verdict", F.when(cascade.contains(F.col("host")), "block").otherwise("allow"))
        judged.append(ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict")))
    return functools.reduce(DataFrame.union, judged)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page, with hosts listed by the words in their names."""
    return filter_urls(read_documents(spark, folder, "pages"), F.col("key").rlike(rf"(^|[.-])({'|'.join(LISTED_TERMS)})([.-]|$)"))
