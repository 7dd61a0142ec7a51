"""Verdicts on web addresses: site rules first, then a naive Bayes score of their words.

Names often run words together. A unigram model finds the likeliest split (Viterbi),
and multinomial naive Bayes scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import store

#: Words that mark an address as unwanted when the model learns; other words are learned from their company.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "escort", "gambling", "loan", "lottery", "malware", "phishing", "pills",
                  "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx")
#: Sites on which a word has to occur before names are split into it; a name of its own occurs on fewer.
LEAST_SITES = 3
#: A name is made up of words if each is on so many times as many sites as the name.
MORE_COMMON = 5
#: Words with this share of all occurrences are looked up in memory, at most 10,000 and the marks; the others are joined.
COMMON_SHARE = 1 / 10_000
SHORTEST_WORD, LONGEST_WORD = 3, 24
#: Least sum of word frequencies, so that a word of a small table doesn't pass for a very common one.
LEAST_TOTAL = 10_000
#: Least share of the words that mark an address: enough to part four letters from an unknown word, not three.
MARK_SHARE = 1 / 5000
#: Share of unwanted addresses to expect at least; many have none of the words that mark them.
LEAST_PRIOR = 0.1
#: Occurrences added to each word, dealt to the classes by size, so that a word seen once tells little in a table of any size.
SMOOTHING = 2


def host_of(url: Column) -> Column:
    """Lower-case host: what lies between the first ``://`` and ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_of(host: Column) -> Column:
    """Name of a site without subdomains and ending, so that its mirrors count as one."""
    return F.regexp_extract(host, r"([^.]+)(?:\.(?:ac|co|com|edu|gov|net|org))?\.[^.]+$", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z]+"), lambda w: w != "")


@dataclass
class UrlModel:
    """Word frequencies for splitting names, and the log odds that each word gives an address of being unwanted."""

    frequency: dict[str, float]
    prior: float = 0.5
    common: dict[str, float] = field(default_factory=dict)
    rare: DataFrame | None = None  # (word, odds) of all words that aren't in ``common``

    def __post_init__(self) -> None:
        self.total = max(sum(self.frequency.values()), LEAST_TOTAL)
        self._split: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        """The likeliest words of a name without separators."""
        if name not in self._split:
            if len(self._split) > 100_000:
                self._split.clear()
            best: list[tuple[float, int]] = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(max((best[start][0] + self._chance(name[start:end]), start)
                                for start in ([0] if end == len(name) else []) + list(range(max(0, end - LONGEST_WORD), end))))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1]:end])
                end = best[end][1]
            self._split[name] = words[::-1]
        return self._split[name]

    def _chance(self, word: str) -> float:
        """Log probability; an unknown word loses a factor of ten with each letter, and a very short one no less than three."""
        known = self.frequency.get(word)
        return math.log(known / self.total) if known else -(1 + max(len(word), SHORTEST_WORD)) * math.log(10)

    def words(self, host: str, path: str) -> list[str]:
        """The words of an address, with its names split."""
        return [word for name in re.split("[^a-z]+", f"{host}/{path.lower()}") if name for word in self.split(name)]

    def read(self, host: str, path: str) -> tuple[float, list[str]]:
        """Log odds of an address by its common words, and its other words."""
        words = self.words(host, path)
        return (math.log(self.prior / (1 - self.prior)) + sum(self.common.get(w, 0.0) for w in words),
                [w for w in words if w not in self.common])


def splitting_words(rows: DataFrame, unwanted: tuple[str, ...]) -> dict[str, float]:
    """Words into which names are split, with the number of sites that have them.

    A word of the language is on many sites, a name on its own. Names that became
    known on other sites too are left out where far more common words make them up.
    """
    names = F.array_union(_words(F.col("host")), _words(F.col("path")))
    counted = (rows.select(site_of(F.col("host")).alias("site"), F.explode(names).alias("word"))
               .where(F.length("word").between(SHORTEST_WORD, LONGEST_WORD))
               .groupBy("word").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= LEAST_SITES))
    sites = {r["word"]: r["sites"] for r in counted.collect()}
    least = max(sum(sites.values()), LEAST_TOTAL) * MARK_SHARE
    sites |= {word: max(sites.get(word, 0), least) for word in unwanted}
    return {word: n for word, n in sites.items() if word in unwanted or not _made_up(word, sites)}


def _made_up(name: str, sites: dict[str, float]) -> bool:
    """Whether words that are far more common than ``name`` make it up."""
    least, reached = MORE_COMMON * sites[name], [True]
    for end in range(1, len(name) + 1):
        reached.append(any(reached[start] and sites.get(name[start:end], 0) >= least for start in range(end - SHORTEST_WORD + 1)))
    return reached[-1]


def train_url_model(pages: DataFrame, url: str = "url", unwanted: tuple[str, ...] = UNWANTED_WORDS) -> UrlModel:
    """Learn from all addresses of ``pages``.

    Names are split first. Addresses with a word of ``unwanted`` then teach which
    words keep such company, all others which don't.
    """
    rows = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    splitter = UrlModel(splitting_words(rows, unwanted))

    @F.pandas_udf("array<string>")
    def words(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(splitter.words(h, p))) for h, p in zip(hosts, paths)], dtype="object")

    marked = rows.select(words("host", "path").alias("words")).withColumn("bad", F.arrays_overlap("words", F.array(*map(F.lit, unwanted))))
    n_bad, n = marked.agg(F.count_if("bad"), F.count("*")).first()
    prior = max((n_bad + 1) / (n + 2), LEAST_PRIOR)
    # Words of ``unwanted`` get a row each, whether they occur or not.
    marks = pages.sparkSession.range(1).select(F.lit(None).cast("boolean").alias("bad"), F.explode(F.array(*map(F.lit, unwanted))).alias("word"))
    counts = store(marked.select("bad", F.explode("words").alias("word")).union(marks).groupBy("word")
                   .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")), "url_words")
    n_unwanted, n_other = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    total = n_unwanted + n_other
    share, least = (n_unwanted + 1) / (total + 2), max(1, total // 10_000)
    bad = F.col("bad") + F.when(F.col("word").isin(*unwanted), least).otherwise(0)
    odds = F.log((bad / share + SMOOTHING) / (F.col("good") / (1 - share) + SMOOTHING))
    is_common = F.col("word").isin(*unwanted) | (F.col("bad") + F.col("good") >= max(total, 1) * COMMON_SHARE)
    common = {r["word"]: r["odds"] for r in counts.where(is_common).select("word", odds.alias("odds")).collect()}
    return UrlModel(splitter.frequency, prior, common, counts.where(~is_common).select("word", odds.alias("odds")))


def judge_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str], url: str = "url", block_from: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Where none fits, an address
    is blocked if its score is ``block_from`` or more. Null addresses and those without
    ``://`` have no host and no path, and are allowed. Columns named like an added one
    are replaced.
    """
    reader = replace(model, rare=None)

    @F.pandas_udf("odds double, rare array<string>")
    def read(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([reader.read(h, p) for h, p in zip(hosts, paths)], columns=["odds", "rare"])

    named = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).withColumn("_read", read("host", "path"))
    odds = F.col("_read.odds")
    if model.rare is not None:
        # Addresses without rare words match nothing: a number of their own spreads them over the tasks.
        named = named.withColumn("_address", F.when(F.size("_read.rare") > 0, F.concat("host", "path"))
                                 .otherwise(F.monotonically_increasing_id().cast("string")))
        # Decimals add up to the same sum in any order.
        rare = (named.where(F.size("_read.rare") > 0).select("_address", "_read.rare").dropDuplicates(["_address"])
                .select("_address", F.explode("rare").alias("word")).join(model.rare, "word")
                .groupBy("_address").agg(F.sum(F.col("odds").cast("decimal(20,12)")).cast("double").alias("_rare_odds")))
        named = named.join(rare, "_address", "left")
        odds += F.coalesce("_rare_odds", F.lit(0.0))
    judged = (named.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules),
                                 "score": 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), odds))))})
              .drop("_read", "_address", "_rare_odds"))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    return judged.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") >= block_from, "block").otherwise("allow")))
