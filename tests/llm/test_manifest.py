"""The manifest against a tree that is folded by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyline.llm.manifest import build_manifest, folded_root, leaf_digest, proof_digest

SCHEMA = "doc_id long, lang string, text string, path string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes):
    """The top digest, and the siblings of every node from the bottom up."""
    owners, found = [[k] for k in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        parents, above = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k, own in enumerate(owners[start:start + 8]):
                for member in own:
                    found[member] += "".join(run[:k] + run[k + 1:])
            parents.append(digest("".join(run)))
            above.append(sum(owners[start:start + 8], []))
        nodes, owners = parents, above
    return nodes[0], found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "de": 1, "en": 9}, {"en": 4700, "é": 513, None: 64, "de": 512, "": 65}])
def test_manifest_matches_a_tree_folded_by_hand(spark, sizes):
    rows = [(k * 10 + n, lang, f"Text {k}" if k % 7 else None, "mine") for n, (lang, size) in enumerate(sizes.items()) for k in range(size)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", leaf_digest("doc_id", "lang", "text"))
    changed = leaf_digest("doc_id", "lang", "lowered")
    df = df.withColumn("lowered", F.lower("text")).withColumn("seen", changed)
    found = {r.doc_id: r for r in build_manifest(df).select(
        "*", proof_digest(F.col("path")).alias("proof"), folded_root(F.col("leaf"), F.col("path")).alias("same"),
        folded_root(F.col("seen"), F.col("path")).alias("other")).collect()}
    assert len(found) == len(rows)
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots, proofs = {}, {}
    for lang in order:
        mine = sorted(r for r in rows if r[1] == lang)
        subroots[lang], siblings = climb([leaf(r) for r in mine])
        proofs.update({r[0]: s for r, s in zip(mine, siblings)})
    root, last = climb([subroots[lang] for lang in order])
    for row in rows:
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.root, r.same) == (leaf(row), subroots[row[1]], root, root)
        assert r.proof == digest(proofs[row[0]] + last[order.index(row[1])])
        assert (r.other == root) == (row[2] is None)


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "en", "a", "")] * 3 + [(None, None, None, None)], SCHEMA).withColumn(
        "leaf", leaf_digest("doc_id", "lang", "text"))
    found = build_manifest(df)
    assert found.count() == 4 and found.select("root").distinct().count() == 1
    assert found.where(folded_root(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert build_manifest(df.limit(0)).count() == 0
