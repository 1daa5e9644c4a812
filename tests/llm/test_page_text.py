"""Main text of made-up web pages."""

from __future__ import annotations

import numpy as np
import pytest

from fathom.llm import decision_tree, main_text


def words(n: int, word: str = "word") -> str:
    return " ".join([word] * n)


PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body class="page with-sidebar"><nav><ul><li><a href="/">Home</a><li><a href="/n">News of the day</a></ul></nav>
<div class="cookie-banner"><p>We use cookies {words(50)}</p><button>OK</button></div><!-- <p>hidden</p> -->
<article class="post"><header class="entry-header"><h1>Fish &amp; chips &lt;3</h1></header><p>Short.<p>Second <b>bo</b>ld&nbsp;text<br>
 line, <a href="x" title="a > b">linked words</a> it's.</p><aside>Also read {words(60)}</aside><blockquote>1 < 2 &eacute;</blockquote>
<ul><li>x<li>y</ul><form><label>Mail</label><input type=text><p>Sign up</p></form>
<section class="comments"><article><p>First! {words(40)}</p></article></section><footer>By me</footer></article>
<div class="sidebar"><p>{words(45)}</p></div><footer><p>(c) us</p></footer></body></html>"""


def extracted(spark, pages: list) -> dict:
    rows = [(i, f"http://x/{i}", page, "mine", "mine") for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, blocks string")
    return {r.page_id: r.text for r in main_text.extract_main_text(table).collect()}


def test_only_the_article_stays(spark):
    found = extracted(spark, [PAGE])
    assert found == {0: "Fish & chips <3 Short. Second bold text line, linked words it's. 1 < 2 é x y"}


def test_pages_without_semantic_elements(spark):
    links = "".join(f"<div><a href='#'>Link {i}</a></div>" for i in range(6))
    page = f"<body>{links}<div>{words(45, 'a')}</div><div>{words(33, 'b')}</div><div>{words(60, 'c')}</div>{links}<div>imprint</div>"
    assert extracted(spark, [page])[0].split() == ["a"] * 45 + ["b"] * 33 + ["c"] * 60


def test_odd_pages(spark):
    long = "<article>" + "<p>one <i>two</i>" * 50_000 + "</article>"
    pages = [None, "", " \n", "no markup", "<article><p>cut off", "<article>x<p class='", "<<<>>><a<b", "</p></div></nav>", long, PAGE, PAGE,
             "<script>never closed <article><p>text</p>", "<!-- never closed <article><p>text</p>", "<article>" + "<div>" * 20_000 + "deep"]
    found = extracted(spark, pages)
    assert len(found) == len(pages) and found[4] == "cut off" and found[13] == "deep" and found[9] == found[10]
    assert [found[i] for i in (0, 1, 2, 11, 12)] == [""] * 5
    assert found[8] == " ".join(["one two"] * 50_000)
    assert extracted(spark, [None])[0] == ""


def test_no_pages(spark):
    table = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(table).collect() == []


def test_tree_holds_for_pages_it_was_not_fitted_on():
    """Each layout in turn is left out of fitting; 9 of 10 blocks of the others get the right answer."""
    pages, right, total = main_text.labelled_pages(), 0, 0
    for i, page in enumerate(pages):
        tree = main_text.learn_main_text(pages[:i] + pages[i + 1:])
        ends = np.cumsum([len(html) for html, _ in page])
        blocks = main_text.text_blocks("".join(html for html, _ in page))
        labels = [page[int(np.searchsorted(ends, b.at))][1] for b in blocks]
        right += int((decision_tree.classify(tree, main_text.block_features([blocks])) == labels).sum())
        total += len(blocks)
    assert right >= 0.9 * total


@pytest.mark.parametrize("seed", range(5))
def test_tree_learns_separable_labels(seed):
    features = np.random.default_rng(seed).integers(0, 9, (200, 3)).astype(float)
    labels = (features[:, 0] > 4) & (features[:, 2] <= 6)
    tree = decision_tree.fit_tree(features, labels)
    assert (decision_tree.classify(tree, features) == labels).all()
