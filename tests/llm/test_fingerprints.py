"""Fingerprints against votes counted by hand, and the search against all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.llm.fingerprints import distance, likeness, near_fingerprints, simhash


def test_bits_follow_the_weighted_votes(spark):
    texts = {1: "One two  one\nthree", 2: "", 3: None, 4: " \t", 5: "word", 6: "ONE TWO one three", 7: "x " * 30_000}
    found = {r.doc_id: r.fingerprint for r in simhash(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    terms = [("one", None, 3), ("two", None, 3), ("one", None, 3), ("three", None, 5),
             ("one", "two", 6), ("two", "one", 6), ("one", "three", 8)]
    hashed = spark.createDataFrame(terms, "a string, b string, w long").select(
        F.xxhash64("a", F.lit(0)).alias("a0"), F.xxhash64("a", F.lit(1)).alias("a1"),
        F.xxhash64("a", "b", F.lit(0)).alias("p0"), F.xxhash64("a", "b", F.lit(1)).alias("p1"), "b", "w").collect()
    expected = ""
    for half in "01":
        votes = [sum(r.w if (r["a" + half if r.b is None else "p" + half] >> bit) & 1 else -r.w for r in hashed) for bit in range(64)]
        expected += f"{sum(1 << bit for bit in range(64) if votes[bit] > 0):016x}"
    assert found[1] == found[6] == expected
    assert found[2] == found[3] == found[4] == "0" * 32 != found[5]
    assert len(found) == len(texts)


def test_likeness_grows_with_shared_text(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    base = [word() for _ in range(400)]
    texts = [base, base[:380] + [word() for _ in range(20)], base[:300] + [word() for _ in range(100)], [word() for _ in range(400)]]
    prints = simhash(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"))
    first = prints.where("doc_id = 0").select(F.col("fingerprint").alias("other"))
    found = {r.doc_id: r.value for r in prints.crossJoin(first).select("doc_id", likeness(F.col("fingerprint"), F.col("other")).alias("value")).collect()}
    assert found[0] == 1 and found[1] > 0.85 and 0.5 < found[2] < 0.9 and found[3] < 0.35


def test_search_matches_all_pairs(spark):
    rng = random.Random(9)
    values = []
    for _ in range(40):
        base = rng.getrandbits(128)
        for flips in (0, 0, 1, 2, 3, 4, 6):
            value = base
            for bit in rng.sample(range(128), flips):
                value ^= 1 << bit
            values.append(f"{value:032x}")
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "fingerprint string")
    queries = values[::5]
    expected = {(q, v): (int(q, 16) ^ int(v, 16)).bit_count() for q in queries for v in values}
    for radius, spare in ((3, 2), (3, 1), (0, 2), (6, 2)):
        found = near_fingerprints(df, spark.createDataFrame([(q,) for q in queries], "fingerprint string"), radius, spare).collect()
        assert {(r.query, r.fingerprint): r.distance for r in found} == {k: d for k, d in expected.items() if d <= radius}
        assert len(found) == len({(r.query, r.fingerprint) for r in found})
    assert near_fingerprints(df.limit(0), df).count() == 0
    assert df.select(distance(F.lit("f" * 32), F.lit("0" * 32)).alias("d")).first().d == 128
