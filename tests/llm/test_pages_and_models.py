"""Page, vector and model operators on small made-up rows."""

import math
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from shopper_analytics.llm import toxicity, vector_search
from shopper_analytics.llm.language import identify_language, language_dictionaries
from shopper_analytics.llm.main_text import PageText, extract_main_text
from shopper_analytics.llm.toxicity import fit_toxicity, score_toxicity
from shopper_analytics.llm.url_filter import judge_urls, page_links
from shopper_analytics.llm.vector_search import search_top_k

RULES = [("net", "/", "block"), ("good.net", "/en/", "allow"), ("bad.org", "/", "block")]


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame(
        [
            (1, "HTTP://A.Net/x?q#f", None), (2, "http://www.good.net/en/1", ""), (3, "http://good.net/de", ""), (4, None, None), (5, "no host", ""),
            (6, "http://new.com/a", '<link href="//bad.org/z" rel=canonical>'), (7, "http://new.com/b", '<meta http-equiv="refresh" content="0; url=a">'),
            (8, "http://good.net/en/2", '<link rel="canonical" href="http://bad.org/q">'), (9, "http://ok.com", "refresh"), (9, "http://ok.com", "refresh"),
            (10, "http://xnet/", ""),
        ],
        "page_id long, url string, html string",
    )
    rows = judge_urls(pages, RULES, page_links(pages)).collect()
    assert sorted((r["page_id"], r["rule"] or "", r["verdict"]) for r in rows) == [
        (1, "net/", "block"), (2, "good.net/en/", "allow"), (3, "net/", "block"), (4, "", "allow"), (5, "", "allow"), (6, "", "block"),
        (7, "", "block"), (8, "good.net/en/", "allow"), (9, "", "allow"), (9, "", "allow"), (10, "", "allow"),
    ]
    assert {(r["host"], r["path"]) for r in rows if r["page_id"] in (1, 4)} == {("a.net", "/x"), ("", "")}
    assert judge_urls(pages.where("false"), RULES, page_links(pages)).count() == 0


def test_verdicts_match_rules_and_aliases_followed_one_by_one(spark):
    draw = np.random.default_rng(11)
    pick = lambda values: values[draw.integers(0, len(values))]
    address = lambda: pick(["", "www.", "a.b."]) + pick(["good.net", "other.net", "bad.org", "fine.org", "x.com"]) + pick(["", "/", "/en/1", "/en", "/de/2"])
    urls = [f"http://{address()}{pick(['', '', '?id=1', '?id=2'])}" for _ in range(300)] + [None, "no address", "://"] * 2
    links = [(pick(urls[:300]), pick(urls[:300])) for _ in range(60)]

    def parts(url):
        found = re.match(r".*?://([^/?#]*)([^?#]*)([^#]*)", url or "")
        return found.groups() if found else ("", "", "")

    def rule(url):
        host, path, _ = parts(url)
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fits)[1:] if fits else (None, None)

    alike = {parts(url): {parts(url)} for url in urls}
    for a, b in links:
        both = alike[parts(a)] | alike[parts(b)]
        alike.update(dict.fromkeys(both, both))
    stated = {parts(url): rule(url)[1] for url in urls}

    def verdict(url):
        others = {stated[node] for node in alike[parts(url)]}
        return rule(url)[1] or ("allow" if "allow" in others or "block" not in others else "block")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    edges = spark.createDataFrame([parts(a) + parts(b) for a, b in links], "host string, path string, query string, to_host string, to_path string, to_query string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, RULES, edges).collect()}
    assert found == {i: (*parts(url)[:2], rule(url)[0], verdict(url)) for i, url in enumerate(urls)}
    assert sum(rule(url)[1] is None and verdict(url) == "block" for url in urls) > 5


def test_aliases_keep_their_query_and_need_a_host(spark):
    to_blocked = '<link rel="canonical" href="http://bad.org/z">'
    pages = spark.createDataFrame(
        [
            (1, "http://ok.com/index.php?id=7#top", to_blocked), (2, "http://ok.com/index.php?id=8", ""), (3, "http://ok.com/index.php?id=7", ""),
            (4, "http://ok.com/index.php?id=9", '<link rel="canonical" href="?id=7">'), (5, "no host", to_blocked), (6, None, to_blocked), (7, "other", ""),
        ],
        "page_id long, url string, html string",
    )
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, RULES, page_links(pages)).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow"}


def page_texts(spark, *bodies):
    rows = [(i, "http://h.com/", f"<body>{body}</body>") for i, body in enumerate(bodies)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text(spark):
    page = '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now, a very long advert, longer than the text</div>'
    page += '<div class="post-{n}"><h1>A &amp; B</h1><p>One  <b>bo</b>ld\n two<br>three<p>last{n}<div class="comments">first!</div></div><footer>f</footer>'
    rows = [(i, f"http://h.com/{i}", page.replace("{n}", str(i))) for i in range(3)] + [(7, None, None), (8, "http://h.com/8", ""), (9, "http://h.com/9", "<p>a < b &lt;c")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"A & B One bold two three last{i}" for i in range(3)}, 7: "", 8: "", 9: "a < b <c"}


def test_main_text_keeps_headline_and_lead_outside_the_largest_container(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>lead</p><div class=content>" + "<p>long text</p>" * 20 + "</div></article><div><a href=/>Home</a></div>"
    assert page_texts(spark, page, page) == ["Title lead" + " long text" * 20] * 2


def test_main_text_of_a_rarer_template(spark):
    usual = "<div class=post><h1>A</h1><p>usual text</p></div>"
    odd = "<div class=post></div><div class=story><h1>B</h1><p>another story</p></div>"
    short = "<div class=post><p>see below</p></div><section><p>a story that is longer than the note above it</p></section>"
    noted = usual + "<p>a note</p>"
    found = page_texts(spark, usual, usual, usual, odd, short, noted)
    assert found == ["A usual text"] * 3 + ["B another story", "see below a story that is longer than the note above it", "A usual text"]


def test_main_text_in_elements_named_like_something_else(spark):
    assert page_texts(spark, "<div class='page has-sidebar'><h1>A</h1><p>text</p><div class=sidebar>more</div></div>") == ["A text"]
    assert page_texts(spark, "<article class='post category-social'><p>text</p></article>", "<main id=social><p>text</p></main>") == ["text", "text"]
    assert page_texts(spark, "<div class=widget><article><p>text</p></article></div><div class=comments><article>me</article></div>") == ["text"]
    assert page_texts(spark, "<div class=social><p>the whole text of the page</p></div><p>note</p>") == ["the whole text of the page note"]
    assert page_texts(spark, "<div class=ad>an advert that is longer than the article</div><article>text</article>") == ["text"]


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    vectors[7] = vectors[8] = vectors[40]
    odd = [(900, None), (920, [math.nan] * 8), (940, [None] * 8), (960, []), (980, [math.inf] * 8)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = search_top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert search_top_k(frame.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_later_blocks_return_what_reaches_the_kth_score(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    visits, visit = [], vector_search._visit
    monkeypatch.setattr(vector_search, "_visit", lambda *args: (visits.append(visit(*args)), visits[-1])[1])
    whole = np.random.default_rng(9).integers(-3, 4, (1500, 6))  # few values, so that scores tie
    frame = spark.createDataFrame([(i, [float(x) / 64 for x in v]) for i, v in enumerate(whole)], "vec_id long, embedding array<float>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search_top_k(frame, F.col("vec_id") % 50 == 0, k=5).collect()}
    expected = {}
    for q in range(0, 1500, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected
    first, later = (rows.count() for rows in visits)
    assert first == 30 * 5 * 5 and later < 0.5 * 30 * 5 * 20  # 5 blocks in full, 20 from the floor on


def test_language_of_unseen_texts(spark):
    # Made-up languages with their own syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schre", "gön", "fla", "ühm"]}
    rng = np.random.default_rng(2)
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 80), lang) for lang in syllables for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = [(text(lang, 60), lang) for lang in syllables for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = identify_language(spark.createDataFrame(asked, "text string, expected string"), language_dictionaries(labelled)).collect()
    assert all(r["lang_pred"] == r["expected"] and r["rejected"] == (r["expected"] == "und") and 0 <= r["score"] <= 1 for r in found)


def test_narrow_margins_reject_texts_of_any_length(spark):
    # Made-up languages; a text half in each is as close to one as to the other.
    words = {"aa": [f"kalo{a}{b}" for a in "aeiou" for b in "mntr"], "bb": [f"{a}{b}üsch" for a in "gdfw" for b in "rlnst"]}
    labelled = spark.createDataFrame([(" ".join(words[lang]), lang) for lang in words], "text string, lang string")
    long = " ".join(words["aa"]) + " "
    texts = [("zq", True), ("zq zq", True), ("qxz jvw " * 3000, True), (long, False), (long * 500, False)]
    docs = spark.createDataFrame(texts, "text string, expected boolean")
    dictionaries = language_dictionaries(labelled)
    found = identify_language(docs, dictionaries, least_margin=0.01).collect()
    assert [r["rejected"] for r in found] == [r["expected"] for r in found]
    assert identify_language(docs.where("false"), dictionaries).count() == 0
    assert language_dictionaries(labelled.where("false")) == {}
    assert {(r["lang_pred"], r["rejected"]) for r in identify_language(docs, {}).collect()} == {("und", True)}


def test_copies_of_a_text_fill_one_place_of_a_dictionary(spark):
    texts = [f"text {'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(50)]
    labelled = spark.createDataFrame([(text, "aa") for text in texts for _ in range(200)], "text string, lang string")
    dictionary = language_dictionaries(labelled)["aa"].decode()
    assert sorted(dictionary.replace(" text", "\ntext").split("\n")) == texts


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults: one fixed word and one stem with changing endings.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(500)]

    def row(i):
        text = list(rng.choice(words, 60))
        if i % 4 == 0:
            text[5:8] = [["grobik"] * 3, ["zarfen" + e for e in rng.choice(["a", "o", "ux"], 3)]][i % 8 // 4]
        return (i, " ".join(text), int(i % 4 == 0))

    rows = spark.createDataFrame([row(i) for i in range(800)], "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.where("doc_id < 600"))
    held_out = rows.where("doc_id >= 600").union(spark.createDataFrame([(9001, None, 0), (9002, "", 0)], rows.schema))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(held_out, model).collect()}
    wrong = [i for i, score in scores.items() if (score >= 0.3) != (i % 4 == 0 and i < 9000)]
    assert len(scores) == 202 and len(wrong) <= 4
    assert fit_toxicity(rows.where("false")).weights == {}


def test_toxicity_samples_a_large_group_of_copies(spark, monkeypatch):
    sizes, written = {}, toxicity.written

    def counted(df, name):
        table = written(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(toxicity, "written", counted)
    fit_toxicity(spark.range(4000).selectExpr("id AS doc_id", "'one text' AS text", "0 AS toxic"), most_documents=400)
    assert 300 < sizes["toxicity-sample"] < 500


def test_text_outside_the_usual_container_stays(spark):
    # Made-up pages of one host; the last one has a second part in a container that no other page has.
    part = "<div class=text><p>{} first part of an article that runs over several lines.</p></div>"
    second = "<div class=page2><p>And the second part, which is shorter.</p></div>"
    rows = [(i, "http://host.example/", f"<body><nav>menu</nav>{part.format(i)}{second if i == 9 else ''}</body>") for i in range(10)]
    texts = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "1 first part of an article that runs over several lines."
    assert texts[9] == "9 first part of an article that runs over several lines. And the second part, which is shorter."


def test_memory_grows_with_the_length_of_a_broken_page():
    tracemalloc.start()
    peaks = []
    for n in (5_000, 20_000):
        tracemalloc.reset_peak()
        page = PageText("<div>" * n + "<div class=ad>" * n + "<main><p>The text.</p>")
        assert page.text(page.best_path()) == "The text."
        peaks.append(tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert peaks[1] < 6 * peaks[0]
