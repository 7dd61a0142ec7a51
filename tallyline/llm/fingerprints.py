"""SimHash fingerprints of documents, and a search for fingerprints that differ in few bits.

The terms of a text are its words and its pairs of neighbouring words. Each is
hashed to 128 bits and votes for or against every bit with its length as weight, so
that long, telling words count more than articles. Alike texts get fingerprints that
differ in few bits. The search cuts fingerprints into blocks: two that differ in
``radius`` bits agree in all other blocks, whichever these are, so there is one table
for every choice of blocks, keyed by them. All of it uses Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a fingerprint, and its hex digits.
BITS, DIGITS = 128, 32
#: Two counters share a 64-bit sum, so a text's weights may add up to 2 ** 31.
_COUNTERS = (1 << 32) + 1


def simhash(docs: DataFrame, text: str = "text", keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(``keys``, ``fingerprint``) for each text, a fingerprint being 32 hex digits.

    Case and white space don't matter. Null, empty and blank texts have the
    fingerprint 0. Equal texts have equal fingerprints; rows that are equal in
    ``keys`` and text give one row. An empty table gives an empty table.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), "")
    terms = (docs.select(*[F.col(k).alias(f"_key{n}") for n, k in enumerate(keys)], F.xxhash64(text).alias("_text"),
                         words.alias("_words"))
             .select("*", F.inline_outer(F.arrays_zip(F.col("_words").alias("word"), F.slice(
                 "_words", F.lit(2), F.greatest(F.size("_words"), F.lit(0))).alias("follower"))))
             .drop("_words")
             .withColumn("_weight", F.length("word").cast("long"))
             .withColumn("_pair_weight", F.coalesce(F.length("follower") + F.length("word"), F.lit(0)).cast("long")))
    for half in range(2):
        terms = (terms.withColumn(f"_word{half}", F.xxhash64("word", F.lit(half)))
                 .withColumn(f"_pair{half}", F.xxhash64("word", "follower", F.lit(half))))

    def votes(half: int, bit: int) -> Column:
        def chosen(h: str, weight: str) -> Column:
            return F.shiftright(h, bit).bitwiseAND(F.lit(_COUNTERS)) * F.col(weight)
        return F.sum(chosen(f"_word{half}", "_weight") + chosen(f"_pair{half}", "_pair_weight")).alias(f"_votes{half}_{bit}")

    grouped = [f"_key{n}" for n in range(len(keys))]
    counted = terms.groupBy(*grouped, "_text").agg(
        F.sum(F.col("_weight") + F.col("_pair_weight")).alias("_all"),
        *[votes(half, bit) for half in range(2) for bit in range(32)])

    def digits(half: int, high: bool) -> Column:
        """Eight hex digits: the bits that more than half of the weight votes for."""
        value = F.lit(0).cast("long")
        for bit in range(32):
            sums = F.col(f"_votes{half}_{bit}")
            voted = F.shiftrightunsigned(sums, 32) if high else sums.bitwiseAND(F.lit((1 << 32) - 1))
            value = value + F.when(voted * 2 > F.col("_all"), F.lit(1 << bit)).otherwise(F.lit(0))
        return F.lpad(F.lower(F.hex(value)), 8, "0")

    return counted.select(*[F.col(g).alias(k) for g, k in zip(grouped, keys)],
                          F.concat(*[digits(half, high) for half in range(2) for high in (True, False)]).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    def half(x: Column, start: int) -> Column:
        return F.conv(F.substring(x, start, 16), 16, -10).cast("long")
    return F.bit_count(half(a, 1).bitwiseXOR(half(b, 1))) + F.bit_count(half(a, 17).bitwiseXOR(half(b, 17)))


def likeness(a: Column, b: Column) -> Column:
    """Cosine similarity of the terms of two texts, estimated from their fingerprints: about 0 if unrelated, 1 if equal."""
    return F.greatest(F.cos(distance(a, b) * (pi / BITS)), F.lit(0.0))


def near_fingerprints(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, spare: int = 2,
                      column: str = "fingerprint") -> DataFrame:
    """(query, fingerprint, distance) for every pair that differs in at most ``radius`` bits.

    Each distinct fingerprint of either table takes part once, so copies cost
    nothing; join the result to the tables by fingerprint to reach documents.
    Fingerprints are cut into ``radius + spare`` blocks, and a pair agrees in at
    least ``spare`` of them. More spare blocks make longer keys and fewer
    candidates, but more tables. Null fingerprints are near nothing.
    """
    count = radius + spare
    cuts = [DIGITS * k // count for k in range(count + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        blocks = [F.substring(name, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
        keys = [F.concat(F.lit(f"{n} "), *chosen) for n, chosen in enumerate(combinations(blocks, spare))]
        return (df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
                .select(name, F.explode(F.array(*keys)).alias("_key")))

    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), "_key").drop("_key")
            .withColumn("distance", distance(F.col("query"), F.col("fingerprint")))
            .where(F.col("distance") <= radius).distinct())
