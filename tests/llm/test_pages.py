"""Main text of small made-up pages."""

import pytest
from conftest_texts import prose

from recordflow.llm.pages import cut_suffixes, extract_main_text, page_blocks

MENU = "<div class=x1><a href=/>Home</a></div><div class=x1>News and weather</div><div class=x1>Sport from all over the world</div>"
LEGAL = "<div class=x9>All rights reserved, no part of this site may be copied without consent</div>"


def soup(*paragraphs):
    """A page that marks nothing."""
    return f"<html><head><title>t</title></head><body>{MENU}{''.join(f'<div>{text}</div>' for text in paragraphs)}{LEGAL}</body></html>"


@pytest.fixture(scope="module")
def texts(spark):
    marked = "<nav>Menu</nav><article><h1>{0}</h1><p>{1}<div class='ad'>Buy now</div></article><aside>More</aside>"
    teaser = f"<article><h2>Popular</h2><p>{prose(90, 12)}</article>"
    pages = [
        (1, "http://a.example/1", soup(prose(1, 30), prose(2, 30))),
        (2, "http://A.example/2", soup(prose(3, 30))),
        (3, "http://a.example/3", soup(prose(3, 30))),  # a copy of page 2
        (4, "http://b.example/", soup(prose(4, 30))),  # alone on its host
        (5, "http://a.example/5", marked.format("Title &amp; more", prose(5, 30))),
        (6, "http://a.example/6", marked.format("Other", prose(5, 30))),
        (7, "http://c.example/7", teaser + f"<article>{prose(7, 40)}</article>"),
        (8, "http://c.example/8", teaser + f"<article>{prose(8, 40)}</article>"),
        (9, None, None),
        (10, "no url", ""),
        (None, "http://a.example/x", "<p>" + "word " * 200_000),
        (11, "http://d.example/", "<nav>Only a menu</nav>"),
        (12, "http://e.example/", "<p>kept</p>"),
        (12, "http://e.example/", "<p>kept</p>"),
    ]
    rows = spark.createDataFrame([(*page, "extra") for page in pages], "page_id long, url string, html string, text string")
    return extract_main_text(rows).collect()


def test_repeats_of_a_host_go_and_articles_stay(texts):
    found = {row.page_id: row.text for row in texts}
    assert found[1] == f"{prose(1, 30)}\n\n{prose(2, 30)}"
    assert found[2] == found[3] == prose(3, 30)
    assert found[4].startswith("Home\n\nNews") and prose(4, 30) in found[4]
    assert found[5] == f"Title & more\n\n{prose(5, 30)}" and found[6] == f"Other\n\n{prose(5, 30)}"
    assert found[7] == prose(7, 40) and found[8] == prose(8, 40)


def test_odd_pages(texts):
    assert len(texts) == 14 and all(row.n_chars == len(row.text) for row in texts)
    found = {row.page_id: row.text for row in texts}
    assert found[9] == found[10] == found[11] == "" and found[12] == "kept" and len(found[None]) == 999_999


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b><br>c &lt;p&gt;&nbsp; d<p>e", ["ab c <p> d", "e"]),
        ('<script>var t="</p><p>x";</script>y<!-- <p>z -->', ["y"]),
        ("<ul><li class=ad>Buy<li>Real</ul>", ["Real"]),
        ('<p><span class="promo">Ad</span>One <i>two</p>three</i>', ["One two", "three"]),
        ('<div class="cookie-notice">We use</div><form>Name</form><section id=comments><p>Hi</section>x', ["x"]),
        ('<div class="with-sidebar"><div class="entry-header">Title</div>1 < 2', ["Title", "1 < 2"]),
        ('<a title="a>b">q</a><p title="x>r</p>s', ["q", "r", "s"]),
        ("<td>1</td><td>2</td></b></div>", ["1 2"]),
    ],
)
def test_blocks(page, blocks):
    assert [block.text for block in page_blocks(page) if not block.aside] == blocks


def test_every_long_run_is_covered_by_its_cut_suffixes():
    blocks = page_blocks("".join(f"<p>{'w ' * (1 + i * i % 5)}" for i in range(12)))
    sizes = [1 + len(block.text.split()) for block in blocks]
    runs = cut_suffixes(blocks)
    for first in range(12):
        for last in range(first, 12):
            if sum(sizes[first : last + 1]) >= 8:
                inside = {i for a, b in runs if first <= a and b <= last for i in range(a, b + 1)}
                assert inside == set(range(first, last + 1))
