"""Test article extraction and boilerplate removal with the style tree. All pages are synthetic."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lectern.llm import queries
from lectern.llm.html_outline import Outline
from lectern.llm.style_tree import extract_main_text
from tests.llm.support import pages, generate_text
from tests.support.rows import assert_same_rows

STANDALONE_PAGES = {
    None: "",
    "": "",
    "just text &amp; more": "just text & more",
    "<p>a<b>b</b> \n c&nbsp;&#233;&lt;p&gt;<br>d<p>1 < 2": "ab c é<p>\nd\n1 < 2",
    "<script>'</p><p>x'</script><!-- <p>y --><p title='>'>z</p><style>never closed": "z",
    "<nav>menu</nav><footer>end</footer>": "",
    "<p>shown <span hidden>not <span>this</span> either</span>too</p><div style='display: none'>no</div>": (
        "shown too"
    ),
    "<form><div><h1>Title</h1><p>A form around the whole page.</p></div><form>Search</form></form>": (
        "Title\nA form around the whole page."
    ),
    """<header><h1>Site</h1></header><div class="cookie-banner">Accept</div><div>Teaser</div><main><article>
    <header><h1>Title</h1></header><p>Text with <a href="/">a link</a>.<ul><li>one<li>two</ul>
    <div class="ad">Buy</div><aside>Also</aside><table><tr><td>x<td>y</table></article>
    <section id="comments"><article><p>First!</p></article></section></main>""": (
        "Title\nText with a link.\none\ntwo\nx\ny"
    ),
    "<div>Hello</div><div><h1>Title</h1><div><p>The story itself.</div></div><div><p>Nice one!</div>": (
        "Title\nThe story itself."
    ),
    "<section><h1>Title</h1><p>The first part.</section><section><p>The second.</section>": (
        "Title\nThe first part.\nThe second."
    ),
    "<div>" * 3000 + "deep": "deep",
    "<p>" + "long " * 400_000: " ".join(["long"] * 400_000),
}


def make_paragraphs(seed: int) -> list[str]:
    return [
        f"Story {generate_text(seed, 3)}",
        "Summary",
        *generate_text(seed, 150).split("\n"),
    ]


def make_non_semantic_page(seed: int) -> str:
    """Build a page with no semantic markup identifying the article."""
    title, *body = make_paragraphs(seed)
    links = "".join(
        f'<li><a href="/{n}">{generate_text(seed * 10 + n, 3)}</a>' for n in range(5)
    )
    return (
        f"<div><div>The Daily Example</div><ul>{links}</ul></div>"
        f"<div><div><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in body)}</div>"
        f"<div>Read {seed} times. Please support us. We need you. Tip {'ab'[seed % 2]}</div></div>"
        f"<div>Copyright {2000 + seed} Example Press</div>"
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_detects_site_template_from_entropy_alone(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    seeds = list(range(8)) + [0] * 30
    rows = [
        (n, f"http://news.test/{n}", make_non_semantic_page(seed))
        for n, seed in enumerate(seeds)
    ]
    extracted_df = extract_main_text(
        pages(spark, rows + [(99, "http://lone.test/", make_non_semantic_page(1))]),
        aside_weight=1,
    )
    text_by_page = {row.page_id: row.text for row in extracted_df.collect()}
    assert "Example Press" in text_by_page.pop(99)
    assert text_by_page == {
        n: "\n".join(make_paragraphs(seed)) for n, seed in enumerate(seeds)
    }


def test_keeps_article_repeated_on_every_page_of_host(spark):
    rows = [
        (None, None, f'<div class="ad">{ad}</div><article>The same story.</article>')
        for ad in "abcc"
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)), [(None, None, "The same story.")] * 4
    )


def test_extracts_standalone_pages_using_markup(spark):
    rows = [
        (n, f"http://site{n}.test/", html) for n, html in enumerate(STANDALONE_PAGES)
    ]
    extracted_rows = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in extracted_rows] == list(STANDALONE_PAGES.values())


def test_report_contains_article_text_for_each_page(spark, corpus):
    expected = []
    for page_id, url, html in corpus.pages.collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, corpus.folder), expected)


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a\thref> </a> <i\thidden> </i> < > = ' x &#0;".split(
                " "
            )
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    outline = Outline("".join(fragments))
    assert all(element.parent < n for n, element in enumerate(outline.elements))
    assert outline.elements[0].n_chars == sum(
        len(block.text) for block in outline.blocks
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<svg ", "</x>", "<div>", "&", "&#1", "9"]
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    Outline("&#" + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark)).isEmpty()
