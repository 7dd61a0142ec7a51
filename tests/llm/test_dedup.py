"""De-duplication and decontamination against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyline.llm import near_dedup
from tallyline.llm.components import connected_components
from tallyline.llm.decontamination import contained_items, drop_contaminated
from tallyline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tallyline.llm.near_dedup import drop_near_duplicates, near_duplicate_components

SCHEMA = "doc_id long, text string, kept string, component string"


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: random words, copies with more and more changed words, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    found = [None, "", " \n\t", "one", "ONE", "one two", "One  two", "é ß", "é ß", "\x00 a", " ", "x" * 50_000]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([12, 60, 150]))]
        for changes in (0, 0, 1, 1, 2, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            found.append(rng.choice([" ", "\n"]).join(copy))
    return dict(enumerate(found))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "mine", None) for i, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_match_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicate_components(docs(spark, texts), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert len(found) == len(texts)


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    df = docs(spark, texts)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    found = {r.doc_id: r.component_id for r in near_duplicate_components(df).collect()}
    assert {r.doc_id for r in kept.collect()} == set(found.values())
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_null_and_repeated_ids_in_near_duplicates(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (None, "x"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_components(df).collect())
    assert found == [(0, 0), (0, 2), (2, 2), (2, 2)]


def test_a_chain_is_one_component(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {(r.id, r.component) for r in found} == {(k, 0) for k in range(41)} | {(100, 100), (101, 100)}


def test_exact_duplicates_match_grouping_by_text(spark, texts):
    rows = texts | {1000: "o n\te", 1001: "two one", 1002: "oneone", 1003: "one one"}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows.items()}
    found = {r.doc_id: r for r in mark_exact_duplicates(docs(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in bare.items():
        group = [j for j in rows if bare[j] == text]
        best = min(group, key=lambda j: (-len(rows[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (best, len(group), best == i)
    kept = drop_exact_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "component"]
    assert kept.count() == len({hashlib.sha256(t.encode()).digest() for t in bare.values()})
    assert {r.kept for r in kept.collect()} == {"mine"}  # a column of the input that shares a name with an added one


def test_items_inside_documents_match_lookup_of_every_shingle(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    items = {k: [word() for _ in range(n)] for k, n in enumerate([3, 5, 8, 17, 40, 90, 200])}
    texts = {0: None, 1: "", 2: "a b"}
    for k, item in items.items():
        for share in (1.0, 0.9, 0.6):
            part = item[:max(1, int(len(item) * share))]
            texts[len(texts)] = " ".join([word() for _ in range(rng.randrange(3000))] + part + [word() for _ in range(rng.randrange(900))])
    texts[len(texts)] = " ".join(items[4]).upper()
    sets = {k: shingles(" ".join(w), 5) if len(w) >= 5 else set() for k, w in items.items()}
    expected = {(d, k) for d, t in texts.items() for k, s in sets.items() if s and len(s & shingles(t, 5)) >= 0.8 * len(s)}
    questions = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(99, None)], "item_id int, text string")
    df = docs(spark, texts)
    found = contained_items(df, questions).collect()
    assert len(expected) > 6 and sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    assert {r.doc_id for r in drop_contaminated(df, questions).collect()} == set(texts) - {d for d, _ in expected}
    assert contained_items(df, questions.limit(0)).count() == 0


def test_any_column_names_and_repeated_rows(spark):
    """Made up for the test: every name that the operators use themselves, repeated rows, and one id with two texts."""
    names = ["_prefix", "_length", "_word", "_best", "_group_size", "_key", "_maybe", "_full", "c0", "c1", "component_id"]
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (None, ""), (4, "x"), (4, "y"), (5, "one two three four five six"),
            (5, "one two three four five six"), (None, "unique")]
    df = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(n).alias(n) for n in names])
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, "unique"), (1, "a b"), (4, "x"), (4, "y"), (5, "one two three four five six")]
    assert {r._key for r in kept.collect()} == {"_key"}
    assert mark_exact_duplicates(df).count() == len(rows)
    assert drop_exact_duplicates(df.limit(0)).count() == 0
    assert drop_near_duplicates(df).count() == len(rows)
    items = spark.createDataFrame([(7, "two three four five six")], "item_id int, text string")
    assert sorted(r.doc_id or 0 for r in drop_contaminated(df, items).collect()) == [0, 0, 1, 1, 2, 3, 4, 4]
