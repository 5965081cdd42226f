"""Learned text scores by their accuracy on texts not seen in training, and page extraction."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from fareline.llm import main_text, queries, toxicity


def accuracy(spark, data_dir: str, scores, label: str) -> float:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label)
    held = scores.where("held_out").join(labels, "doc_id")
    return held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_toxicity_on_held_out_documents(spark, sf01):
    scores = queries.toxicity_scores(spark, sf01)
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0
    assert accuracy(spark, sf01, scores, "toxic") >= 0.93


def test_quality_on_held_out_documents(spark, sf01):
    scores = queries.quality_scores(spark, sf01)
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0
    assert accuracy(spark, sf01, scores, "quality") >= 0.93


def test_clauses_not_words_are_scored():
    """Made-up insults: the clause around a word changes what it weighs."""
    grammar = toxicity.Grammar({})
    plain = grammar.score("it was an idiot move")
    assert grammar.score("you are an idiot") > plain > grammar.score("he is not an idiot") > 0
    assert plain > grammar.score("the paper reported an idiot") > 0
    assert grammar.score("i will kill you") > grammar.score("they kill time. you wait") == 0
    assert grammar.score("") == grammar.score("idiotic".replace("idiot", "patriot")) == 0


def test_models_without_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "you idiot")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(none)).collect()}
    assert found[1] == found[2] < 0.5 < found[3]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Menu</a></ul></nav><div class="ad">Buy</div>%s<form>Name</form>
<div class="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    pages = [
        (1, "http://a.example/1", PAGE % "<article><h1>One &amp; two</h1><p>A <b>bold</b>\n start<br>next<p>More<script>x('</p>')</script></article>"),
        (2, "http://a.example/2", PAGE % "<article><h1>Only</h1><aside>Note</aside></article>"),
        (3, "http://b.example/", PAGE % "<div id='content'><p>No article element</p></div>"),
        (4, None, None),
        (5, "not an address", ""),
        (6, "http://c.example/", "plain < text &lt;b&gt;"),
    ]
    docs = spark.createDataFrame([(*p, "w", "h") for p in pages], "page_id long, url string, html string, wrapper string, host string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(docs).collect()}
    assert found == {
        1: "One & two\n\nA bold start next\n\nMore",
        2: "Only",
        3: "No article element",
        4: "",
        5: "",
        6: "plain < text <b>",
    }


def extracted(spark, pages: list[str]) -> list[str]:
    docs = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in main_text.extract_main_text(docs).orderBy("page_id").collect()]


def test_pages_of_one_host_with_different_templates(spark):
    parts = ["<article><p>One</p></article>", "<div class='content'><p>Two</p></div>", "<div><p>Three</p></div>"]
    assert extracted(spark, [PAGE % part for part in parts]) == ["One", "Two", "Three"]


def test_texts_that_all_pages_share_are_no_article(spark):
    part = "<article class='post has-sidebar'><h1>Title %d</h1><p>Text number %d</p><p>Follow us</p></article>"
    assert extracted(spark, [PAGE % (part % (i, i)) for i in range(4)]) == [f"Title {i}\n\nText number {i}" for i in range(4)]


def test_copies_of_an_article_are_no_template(spark):
    part = "<article><h1>Title</h1><p>First part</p><p>Second part</p></article><div class='ad'>Buy %d</div>"
    assert extracted(spark, [PAGE % (part % i) for i in range(4)]) == ["Title\n\nFirst part\n\nSecond part"] * 4


def test_headings_that_return_on_every_page_stay(spark):
    part = "<article><p>Follow us</p><h1>Dish %d</h1><h2>Ingredients</h2><p>Much of %d</p><h2>Method</h2><p>Stir %d times</p><p>Follow us</p></article>"
    expected = [f"Dish {i}\n\nIngredients\n\nMuch of {i}\n\nMethod\n\nStir {i} times" for i in range(4)]
    assert extracted(spark, [PAGE % (part % (i, i, i)) for i in range(4)]) == expected


def test_odd_pages_take_linear_time():
    """Made-up pages of tags that never close; reading them took minutes when time grew with the square."""
    began = time.monotonic()
    for odd in ("<div>x", "<a ", '<a "', "<!", "<!--", "<div>", "<p x='<b>", "</p>"):
        page = main_text.read_page(odd * (100_000 // len(odd)) + "<p>end</p>")
        main_text.article_text(page, frozenset())
    assert time.monotonic() - began < 20
    assert main_text.article_text(main_text.read_page("<p>a<p class='x>b</p><p>c</p>"), frozenset()) == "a\n\nb\n\nc"
