"""Mined phrases against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyline.llm import collocations as mining


def mined(docs, first):
    """{lang: [(phrase, a, l, r, n, score)]} by counting everything."""
    counts, totals, found = {}, Counter(), {}
    for lang, text in docs:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for width in range(1, 5):
                own.update(tuple(words[k:k + width]) for k in range(len(words) - width + 1))
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= 30 and len(p) > 1}
        around = Counter()
        for p, a in often.items():
            for width in range(2, len(p)):
                for k in range(len(p) - width + 1):
                    around[p[k:k + width]] = max(around[p[k:k + width]], a)
        rows = []
        for p, a in often.items():
            if 100 * around[p] >= 80 * a:
                continue
            score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((" ".join(p), a, l, r, totals[lang], score))
        found[lang] = sorted(rows, key=lambda x: (-x[5], -x[1], x[0].encode()))[:first]
    return {lang: rows for lang, rows in found.items() if rows}


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: random words with set phrases, some behind very common words."""
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randrange(1, 5))) for _ in range(60)]
    fixed = [[rng.choice(words) for _ in range(n)] for n in (2, 2, 3, 3, 4, 4, 5, 7)] + [["Zeb", "a", "quan", "foam"], ["the", "a", "the", "a", "the"]]
    rows = [(None, "odd"), ("en", None), ("en", ""), ("en", " \t. ,"), ("xx", "rare words only")]
    for k in range(260):
        out = []
        for _ in range(rng.randrange(30, 160)):
            out += rng.choice(fixed) if rng.random() < 0.12 else [words[min(int(rng.paretovariate(0.7)) - 1, 59)]]
            if rng.random() < 0.1:
                out[-1] += rng.choice([".", ",", "\n", "!\r\n", " ;"])
        rows.append((rng.choice(["en", "en", "en", "de", None]), rng.choice([" ", "  ", " \t"]).join(out)))
    return rows


@pytest.mark.parametrize("first", [5, 40, 2000])
def test_mined_phrases_match_counting_everything(spark, texts, first):
    docs = spark.createDataFrame([(*row, k, "mine") for k, row in enumerate(texts)], "lang string, text string, doc_id long, phrase string")
    found = {}
    for r in mining.collocations(docs.repartition(3), first).orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append((r.phrase, r.a, r.l, r.r, r.n, r.score))
        assert r["rank"] == len(found[r.lang])
    expected = mined(texts, first)
    assert {lang: len(rows) for lang, rows in found.items()} == {lang: len(rows) for lang, rows in expected.items()}
    assert found == expected


def test_full_bit_maps_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(mining, "MAP_WORDS", 1)
    found = mining.collocations(spark.createDataFrame(texts, "lang string, text string"), 20)
    assert sorted((r.lang, r.phrase, r.score) for r in found.collect()) == sorted(
        (lang, row[0], row[5]) for lang, rows in mined(texts, 20).items() for row in rows)


def test_empty_table(spark):
    assert mining.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
