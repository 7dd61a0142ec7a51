"""Main text, quality, language and address filters on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm.html_text import extract_main_text, main_text
from tallyline.llm.language_id import LanguageModel, language, train_language_model
from tallyline.llm.quality import QualityModel, encode_passages, fit, quality_score, train_quality_model
from tallyline.llm.shingles import text_blocks
from tallyline.llm.url_filter import UrlModel, judge_urls, train_url_model

PARAGRAPH = "A sentence that is long enough to count as running text, with several words in it. "


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &lt;text&gt;", "plain <text>"),
    ("<article><h1>T &amp; U</h1><p>a<b>b</b>  c<br>d<p>e</article><footer>no</footer>", "T & U ab c d e"),
    ("<title>no</title><script>var a='</p>'</script><style>p{}</style><!-- no <p>no</p> --><div><p>yes</p></div>", "yes"),
    ("<header><h1>Site</h1></header><nav><a href='/'>Menu</a></nav><main><header><h1>Title</h1></header><p>" + PARAGRAPH
     + "</p><div class='comments'><p>Reader</p></div><form>Mail <input></form></main><aside>Side</aside>", "Title " + PARAGRAPH.strip()),
    (f"<div id=menu><a href=/>x</a></div><div><h1>T</h1><div><p>{PARAGRAPH}</p><p>Short.</p></div></div><div class='cookie-notice'>{PARAGRAPH}</div>",
     "T " + PARAGRAPH + "Short."),
    ("<article><p>a<svg class='x>y' viewBox=\"0 0 1 1\" />b</p><p>c<svg/>d</p><svg><title>no</title><path d='M0'/></svg><p>e</p></article>", "ab cd e"),
])
def test_main_text(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("name", ["layout has-sidebar", "header-fixed", "nav-open", "no-ads"])
def test_names_of_wrappers_do_not_hide_the_text(name):
    around = f"<div class='sidebar'>Side</div><div class='{name}'>%s</div><div class='ad'>Buy</div>"
    assert main_text(around % f"<article><p>{PARAGRAPH}</p></article>") == PARAGRAPH.strip()
    assert main_text(around % f"<div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>") == (PARAGRAPH * 2).strip()


def test_sections_of_an_article_are_judged_by_density():
    page = (f"<nav><a href=/>Home</a></nav><article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><section id='related-work'><p>{PARAGRAPH * 2}</p></section>"
            f"<div class='related-posts'><a href=/a>{PARAGRAPH}</a></div><div class='comment-list'><p>{PARAGRAPH * 2}</p></div></article>")
    assert main_text(page) == (PARAGRAPH * 4).strip()


def test_text_stays_whatever_its_elements_are_named_after():
    teaser = "<article><a href=/x>short</a></article>"
    assert main_text(f"<div class='layout has-sidebar'>{f'<p>{PARAGRAPH}</p>' * 10}</div>{teaser}") == (PARAGRAPH * 10).strip()
    for name in ("id='ad-hoc-analysis'", "id=comment-on-the-ruling", "data-id=\"ad-12\"", "title='class=ad'"):
        page = f"<article><p>{PARAGRAPH}</p><section {name}><p>{PARAGRAPH}</p></section>%s</article>"
        assert main_text(page % "") == (PARAGRAPH * 2).strip()
        for unwanted in ("class='user-comments'", "id=commentList", "class='x ad-slot-3'", "class=\"cookie-banner\""):
            assert main_text(page % f"<div {unwanted}><p>{PARAGRAPH * 3}</p></div>") == (PARAGRAPH * 2).strip()


def test_dense_text_beside_the_main_block_belongs_to_it():
    lead, closing, middle = "Lead. " + PARAGRAPH * 5, "Closing. " + PARAGRAPH * 3, f"<div>{f'<p>{PARAGRAPH * 2}</p>' * 10}</div>"
    whole = " ".join((lead + PARAGRAPH * 20 + closing).split())
    menu = "<div><a href=/>Home</a> | <a href=/b>About</a></div>"
    assert main_text(f"<body>{menu}<div><p>{lead}</p>{middle}<p>{closing}</p></div><p>Imprint</p></body>") == whole
    in_place = lead.replace("Lead", "<b>Lead</b>")
    assert main_text(f"<body>{menu}<div>{in_place}{middle}{closing}</div>Imprint</body>") == whole


def test_main_text_of_a_column(spark):
    df = spark.createDataFrame([("<p>a</p>",), (None,)], "html string")
    assert [r.t for r in df.select(extract_main_text(F.col("html")).alias("t")).collect()] == ["a", ""]


def test_deep_and_broken_markup_ends():
    assert main_text("<div>" * 3000 + "x" + "<a href=\"" * 200).startswith("x")


@pytest.mark.parametrize("text", ["½", "²", "①", "12 %", "_", "\u0301"])
def test_texts_without_a_letter_have_no_language(text):
    assert LanguageModel({"de": b"der die das", "en": b"the and of"}).identify(text) == ("und", 0.0)


def test_quality_tells_prose_from_nonsense_with_the_same_punctuation(spark):
    """Made up for the test: sentences of a few hundred words, and copies with every letter replaced."""
    rng = random.Random(6)
    parts = "the and ing tion er on re in at st en for is with by of to an".split()
    words = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(300)]
    prose = [". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(rng.randrange(3, 30))) for _ in range(240)]
    nonsense = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") if c.islower() else c for c in text) for text in prose]
    rows = [(k, text, k % 2) for k, text in enumerate(x for pair in zip(nonsense, prose) for x in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(docs.drop("quality"), docs.where("doc_id < 320").drop("text"))
    scored = docs.where("doc_id >= 320").select("quality", quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score > 0.5) == r.quality for r in scored)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = fit([], np.zeros(0))
    features, first, labels = rng.random((7, len(model.mean))) / 9, np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(features, first)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = model.gradients(features, first, labels)
    for name, weight in model.weights.items():
        at = tuple(rng.integers(s) for s in weight.shape)
        before = weight[at]
        weight[at] = before + 1e-5
        high = loss()
        weight[at] = before - 1e-5
        low = loss()
        weight[at] = before
        assert found[name][at] == pytest.approx((high - low) / 2e-5, abs=1e-6)


def test_quality_of_unseen_documents(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    rows = []
    for k in range(300):
        good = k % 3 > 0
        bad_part = "" if good else words(150).upper().replace(" ", "!! ")  # only one passage tells
        rows.append((k, f"{words(rng.randrange(30, 500))}. {bad_part} {words(100)}.", int(good)))
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = train_quality_model(df, df.select("doc_id", "quality").where("doc_id < 200"))
    scores = {r.doc_id: (r.quality, r.s) for r in df.select("doc_id", "quality", quality_score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(s >= 0.5) == q for i, (q, s) in scores.items() if 200 <= i < 900]) >= 0.95
    assert scores[900][1] == scores[901][1] and all(0 <= s <= 1 for _, s in scores.values())
    assert isinstance(train_quality_model(df.limit(0), df.limit(0)), QualityModel)


def test_every_passage_of_a_text_is_encoded():
    import pyarrow as pa
    (_, data, offsets), = text_blocks(pa.array(["a" * 2500, None, "b"]))
    features, first = encode_passages(data, offsets)
    assert first.tolist() == [0, 3, 4] and len(features) == 5 and not features[3].any()


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": "ka to mi ru se".split(), "bb": "ing th er ly ed".split(), "cc": "sch ung ei ver kt".split()}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(60))
    rows = [(k, text(lang), lang) for k in range(120) for lang in syllables]
    df = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !?", "bb"), (502, "x", None)], "doc_id long, text string, lang string")
    model = train_language_model(df.where("doc_id < 80"))
    found = df.where("doc_id >= 80").select("doc_id", "lang", language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found if r.doc_id < 500]) == 1
    assert {r.doc_id: (r.f.lang, r.f.reliable) for r in found if r.doc_id in (500, 501)} == {500: ("und", False), 501: ("und", False)}


def test_names_are_split_into_known_words():
    model = UrlModel({"free": 5, "bets": 5, "cheap": 5, "pills": 5})
    assert model.split("freebets") == ["free", "bets"] and model.split("qqq") == ["qqq"] and model.split("cheappills") == ["cheap", "pills"]


def test_rules_come_before_words(spark):
    # Made-up addresses.
    urls = ["http://a.Example.org/es/1", "https://x.com/de/2?a=/fr/", "http://cheappills.net/shop", "http://garden.net/roses", None, "no scheme",
            "http://news.org", "http://free-bets.net/a", "http://garden.net/tulips"]
    usual = [(100 + k, f"http://garden.net/{flower}/care", "old") for k, flower in enumerate(["rose", "tulip", "lily", "iris"] * 50)]
    df = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)] + usual, "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(df, train_url_model(df), {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}).collect()}
    assert [(found[k].rule, found[k].verdict) for k in range(len(urls))] == [
        ("example.org/es/", "block"), ("com/de/", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "block"), (None, "allow")]
    assert (found[1].host, found[1].path, found[4].host, found[6].path) == ("x.com", "/de/2", "", "")


def test_names_are_split_however_many_pages_they_have(spark):
    # Made-up addresses.
    urls = ([f"http://luckycasino.net/en/{k}" for k in range(30)] + [f"http://www.megabets.org/{k}" for k in range(30)]
            + [f"http://{site}.example.com/en/{k}" for site in ("garden", "essex", "sloan", "alphabet") for k in range(100)]
            + [f"http://{site}.net/{path}" for site in ("red", "green", "blue") for path in ("velvet-rope", "alphabet")])
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = train_url_model(df)
    assert [r.url for r in judge_urls(df, model, {}).where("verdict = 'block'").orderBy("page_id").collect()] == urls[:60]
    assert model.split("velvetrope") == ["velvet", "rope"] and model.split("alphabet") == ["alphabet"]


def test_names_known_elsewhere_are_split_into_far_more_common_words(spark):
    # Made-up addresses.
    urls = [f"http://s{chr(97 + k)}.net/{path}" for k in range(20) for path in ("velvet", "rope", *["velvetrope", "ropeladder"] * (k < 4))]
    model = train_url_model(spark.createDataFrame([(u,) for u in urls], "url string"))
    assert model.split("velvetrope") == ["velvet", "rope"] and model.split("ropeladder") == ["ropeladder"]


def test_rare_words_count_in_a_table_of_any_size(spark):
    # Made-up addresses.
    urls = ["http://velvet-casino.net/", "http://velvet-ochre.net/", "http://velvet-ochre.net/", "http://quilt-ochre.net/", None]
    few = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for fillers in (500, 60_000):
        word = F.translate(F.lower(F.hex(F.col("id") % fillers + 65_536)), "0123456789", "ghijklmnop")
        df = few.union(spark.range(4 * fillers).select(F.col("id") + 100, F.concat(F.lit("http://garden.net/"), word)))
        found = judge_urls(df, train_url_model(df), {}).where("page_id < 100").orderBy("page_id").collect()
        assert [r.verdict for r in found] == ["block", "block", "block", "allow", "allow"]
