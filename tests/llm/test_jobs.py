"""All jobs and pipeline stages over small made-up tables with nulls, repeated rows, clashing columns and no rows."""

from __future__ import annotations

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import jobs

WORDS = "the and ing tion er on re in at st en for is with by of to an house water light stone river cloud".split()
CLASHING = ["_key", "_maybe", "_word", "length", "ids", "piece"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: prose, noise, exact and near copies, a leaked question, and odd rows."""
    rng = random.Random(4)
    prose = [" ".join(rng.choices(WORDS, k=rng.randrange(60, 200))) for _ in range(70)]
    question = " ".join(rng.choices(WORDS, k=30))
    noise = ["#$% 0 0 | | " * rng.randrange(20, 90) for _ in range(25)]
    texts = [*prose, *noise, prose[0], prose[1].replace(" ", "  "), prose[2] + " end", f"{prose[3][:90]} {question} {prose[4][:90]}",
             None, "", " ", "é" * 4000]
    docs = [(k, t, rng.choice(["en", "de", None]), "web", len(t or "")) for k, t in enumerate(texts)]
    labels = [(k, int(k < 70), 0) for k in range(95)] + [(3, None, None)]
    pages = [(k, url, html) for k, (url, html) in enumerate([
        (None, None), ("", ""), ("https://News.example.org/en/2?x", "<article><p>Text</p></article>"), ("http://a.com/de/", "<p>b")])]
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, "user", "<|x|>")]
    root = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("pages", pages, "page_id long, url string, html string"),
            ("benchmark", [(1, question), (2, None), (3, "too short")], "item_id int, text string"),
            ("conversations", turns, "conv_id long, turn int, role string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/none/{name}.parquet")
    return root, texts


JOBS = [jobs.page_texts, jobs.document_quality, jobs.near_duplicates, jobs.exact_duplicates, jobs.document_languages,
        jobs.benchmark_leaks, jobs.page_verdicts, jobs.packed_documents, jobs.token_records, jobs.set_phrases]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_take_odd_and_empty_tables(spark, tables, job):
    root, texts = tables
    rows = job(spark, root).collect()
    if job in (jobs.document_quality, jobs.near_duplicates, jobs.exact_duplicates, jobs.document_languages, jobs.token_records):
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    if job in (jobs.page_texts, jobs.page_verdicts):
        assert sorted(r.page_id for r in rows) == [0, 1, 2, 3]
    for r in rows if job in (jobs.document_quality, jobs.document_languages) else []:
        folds, held_out = (5, 0) if job is jobs.document_quality else (4, 2)
        assert r.held_out == (crc32(str(r.doc_id).encode()) % folds == held_out) and 0 <= r.score <= 1
    if job is jobs.benchmark_leaks:
        assert [(r.doc_id, r.item_id) for r in rows] == [(98, 1)]
    if job is jobs.page_verdicts:
        assert {r.page_id: (r.host, r.rule, r.verdict) for r in rows if r.rule} == {
            2: ("news.example.org", "org/", "allow"), 3: ("a.com", "com/de/", "block")}
    assert job(spark, f"{root}/none").count() == 0


def test_stages_hand_on_what_they_keep(spark, tables):
    root, texts = tables
    docs = jobs.table(spark, root, "documents").select("*", *[F.lit(c).alias(c) for c in CLASHING])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, jobs.store(stage(spark, docs, root), name)
        assert docs.columns == before
        kept[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(70)) - {3, 4}
    assert clean <= kept["quality"] and not kept["quality"] & set(range(70, 95))
    assert clean - {1} <= kept["exact_duplicates"] and not {95, 1} & kept["exact_duplicates"] and 96 in kept["exact_duplicates"]
    assert 97 not in kept["near_duplicates"] and 2 in kept["near_duplicates"]
    assert 98 not in kept["decontamination"] and clean - {1} <= kept["decontamination"]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r.doc_id for r in pieces} == kept["decontamination"]
    assert max(r.offset + r.length for r in pieces) <= 2048


def test_pipeline_of_an_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables[0]}/none").count() == 0
