"""Quality rules, classifier, URL rules and page texts on small invented input."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import make_documents, ordered
from tickwise.llm import page_text
from tickwise.llm.boosted_trees import fit
from tickwise.llm.page_text import extract_text, main_text, parse_page
from tickwise.llm.quality_classifier import quality_scores, score_quality
from tickwise.llm.quality_rules import COUNTS, QualityRules, distance, judge_quality
from tickwise.llm.url_filter import filter_urls


def test_quality_counts(documents, no_documents):
    expected = []
    for row in make_documents():
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = judge_quality(documents)
    assert ordered(found.select("row.doc_id", *COUNTS, "base_failed").collect()) == ordered(expected)
    assert not found.where("base_failed and kept").count()
    assert judge_quality(no_documents).count() == 0


def test_distance_bounds():
    counts = np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]])
    assert distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx([0, 1, 0])


def test_odd_texts_are_rejected_and_plain_ones_kept(spark):
    rnd = np.random.default_rng(2)
    common, rare = ["the", "of", "and", "to", "in"], [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnr"]
    plain = [" ".join(rnd.choice(common if rnd.random() < 0.5 else rare) for _ in range(150)) for _ in range(200)]
    odd = [" ".join(rnd.choice(rare) for _ in range(150)), plain[0].upper()]
    docs = spark.createDataFrame(list(enumerate(plain + odd)), "doc_id long, text string").selectExpr("*", "'en' lang")
    found = judge_quality(docs, rules=QualityRules(common_words=len(common)))
    assert {r[0] for r in found.where("not kept").select("row.doc_id").collect()} == {200, 201}


def test_a_large_group_of_copies_does_not_become_the_reference(spark):
    # Invented words; the group has exact copies and copies with one word changed.
    rnd = np.random.default_rng(3)
    words = [a + b + c for a in "bdfg" for b in "aeiou" for c in "klmnr"]
    clean = [" ".join(rnd.choice(words[:20] if rnd.random() < 0.7 else words) for _ in range(150)) for _ in range(60)]
    copied = " ".join(rnd.choice(words[60:70]) for _ in range(150)).split()
    near = [" ".join([*copied[:i % 150], f"x{i}", *copied[i % 150 + 1:]]) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(clean + near + [" ".join(copied)] * 1500)), "doc_id long, text string")
    found = judge_quality(docs.selectExpr("*", "'fr' lang").repartition(5), rules=QualityRules(common_words=20))
    assert found.where("kept and row.doc_id < 60").count() == 60


def test_trees_learn_a_joint_rule():
    rnd = np.random.default_rng(4)
    rows = rnd.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert fit(rows[:0], labels[:0]).predict(rows[:2]) == pytest.approx([0.5, 0.5])


def test_scores_without_labels_and_documents(spark, documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in score_quality(documents, none).collect()} == {0.5}
    assert score_quality(no_documents, none).count() == 0


def test_held_out_accuracy(spark, mid_dir):
    scores = quality_scores(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert held > 0.9


def test_url_rules(spark):
    rules = {"org/": "block", "a.org/x/": "allow", "b.a.org/": "block", "com/p": "allow"}
    cases = {"http://A.org/x/1?q": ("a.org/x/", "allow"), "https://c.a.org/y": ("org/", "block"), "x://b.a.org/x/": (
        "a.org/x/", "allow"), "http://aa.org/x/": ("org/", "block"), "http://z.com/p/q#/": ("com/p", "allow"),
        "http://org": (None, "allow"), "no host": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in cases], "url string, host int")
    found = filter_urls(pages, rules).select("row.url", "rule", "verdict").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == cases | {"x://b.a.org/x/": ("b.a.org/", "block")}


# An invented page with the usual parts around an article, some elements left open.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body class="menu"><header>top</header>
<nav>menu</nav><div class="cookie-notice">We use</div><article><header><h1>A &amp; b</h1></header><p>One <b>two</b>
 three<br>four<ul><li>x<li>y</ul><script>var a="</p>";</script><form>name<input></form><aside>side</aside>
<p>1 < 2&nbsp;! <!-- no --></article><section id="comments"><p>hi</p></section><footer>end</footer>"""


def test_page_parts():
    assert main_text(parse_page(PAGE), set()) == "A & b\nOne two three four\nx\ny\n1 < 2 !"
    assert main_text(parse_page("plain &lt;text"), set()) == "plain <text"
    for broken in ("", "<", "<p", "</p></div>", "<!-- open", "<script>x", "<a href='x>y", "<p>" * 500):
        assert main_text(parse_page(broken), set()) in ("", "<", "<p", "y")


@pytest.mark.parametrize("start", [
    '<div style="overflow:hidden">', '<p title="The hidden city">', "<p data-x='a hidden=1'>", '<div class="has-sidebar">',
    '<article class="post category-social">', '<main id="search">', '<h2 id="search">',
    '<article><section id="related-work">', '<article><h2 id="search">', '<article><p class="social-history">',
    '<main><h2 id="comments">', '<main><p id="cookies-explained">', '<main><div class="has-sidebar">',
    '<div class="entry-header"><h1>'])
def test_parts_of_the_article_stay(start):
    assert main_text(parse_page(f"{start}text"), set()) == "text"


@pytest.mark.parametrize("start", [
    "<div hidden>", '<div title="a"hidden="">', "<p id=x HIDDEN>", '<p aria-hidden="true">', "<div role=search>",
    '<div class="post-comments">', '<div id="cookie-box">', '<article><div class="wide share">', '<div class="header">',
    '<main><section id="comments">', '<main><div class="post-comments">', '<article><div class="cookie-banner">',
    '<article><div class="sidebar-right">'])
def test_marked_parts_go(start):
    assert main_text(parse_page(f"{start}text"), set()) == ""


def test_site_template_goes_but_repeated_articles_stay(spark):
    box = "<div><p>Our partners</p></div>"
    pages = [(i, f"http://h/{i}", f"{box}<div><p>Story {i}</p></div><p>Same words</p>") for i in range(20)]
    pages += [(20, "http://other/", f"{box}<p>x</p>"), (21, None, None), (22, "", "")]
    found = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    expected = [(i, f"Story {i}\nSame words") for i in range(20)] + [(20, "Our partners\nx"), (21, ""), (22, "")]
    assert ordered(found.select("row.page_id", "text").collect()) == ordered(expected)


def test_copies_of_a_page_keep_their_article(spark):
    box = "<div>Our partners</div>"
    pages = [(i, f"http://h/a?v={i}", f"<script>v={i}</script>{box}<div><p>Story</p></div>") for i in range(30)]
    pages += [(i, f"http://h/{i}", f"{box}<div><p>Story {i}</p></div>") for i in range(30, 45)]
    found = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    expected = [(i, "Story" if i < 30 else f"Story {i}") for i in range(45)]
    assert ordered(found.select("row.page_id", "text").collect()) == ordered(expected)


def test_template_of_a_section_and_of_a_small_host_goes(spark):
    box = "<div>Our partners</div>"
    pages = [(i, f"http://h/{'news' if i < 12 else 'blog'}/{i}", f"{box if i < 12 else ''}<div>Story {i}</div>")
             for i in range(40)]
    pages += [(i, f"http://small/{i}", f"{box}<div>Story {i}</div>") for i in range(40, 44)]
    # Versions of one article in a folder of their own.
    pages += [(i, f"http://h/story/{i}", f"<p>Version {i}</p><div>Story</div>") for i in range(44, 47)]
    found = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    expected = [(i, f"Story {i}" if i < 44 else f"Version {i}\nStory") for i in range(47)]
    assert ordered(found.select("row.page_id", "text").collect()) == ordered(expected)


def test_versions_of_a_story_keep_it(spark, monkeypatch):
    # Invented pages: three printings of one story that differ in a line, and another page of the host.
    story = "The ferry left the harbour at noon and came back with all its passengers before the storm reached the coast."
    pages = [(i, f"http://h/{i}", f"<div><p>{story}</p></div><p>Printing {i}</p>") for i in range(3)]
    pages += [(3, "http://h/3", "<div><p>Something else</p></div>")]
    monkeypatch.setattr(page_text, "PAGES_PER_PART", 2)
    found = extract_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
    expected = [(i, f"{story}\nPrinting {i}") for i in range(3)] + [(3, "Something else")]
    assert ordered(found.select("row.page_id", "text").collect()) == ordered(expected)
    assert extract_text(found.select("row.*", "text").limit(0), source="text").count() == 0
