"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from marketfold.llm.main_text import Page, extract_main_text

ARTICLE = "<h1>Head &amp; line</h1><p>A long first\n paragraph of   the article, with &lt;signs&gt;.</p><p>Also <a href='x'>linked</a> words.<br>More</p><p>End.</p>"
TEXT = "Head & line\n\nA long first paragraph of the article, with <signs>.\n\nAlso linked words. More\n\nEnd."
AROUND = [
    "<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>",
    "<header><h2>Site name</h2></header>",
    "<div class='cookie-notice'>This site uses cookies for many good reasons and more.</div>",
    "<aside>Something beside the article that is also quite long.</aside>",
    "<form><label>Your name</label><input name=n><button>Send</button></form>",
    "<script>var x = '<p>no text</p>';</script><style>p { margin: 0 }</style>",
    "<section id=comments><p>I liked this long article very much, thank you.</p></section>",
    "<div class=ad>Buy this thing now, it is cheaper than ever before.</div>",
    "<footer>&copy; nobody</footer>",
]


@pytest.mark.parametrize("tag", ["article", "main", "div class=content"])
def test_only_the_article_stays(tag):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(AROUND)}<{tag}>{ARTICLE}</{tag.split()[0]}>{''.join(AROUND)}</body></html>"
    assert Page(page).main_text() == TEXT


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=no-comments", "div id=search-results", "form id=page", "div class=with-nav><div class=no-ads"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_after_what_they_lack(wrapper, tag):
    """The parts that such a wrapper holds beside the article are still left out."""
    ends = "".join(f"</{w.split()[0]}>" for w in wrapper.split("><"))
    page = f"<body><header>Site name</header><{wrapper}>{''.join(AROUND)}<{tag}>{ARTICLE}</{tag}>{''.join(AROUND)}{ends}<div class=ad>Buy</div></body>"
    assert Page(page).main_text() == TEXT


def test_long_comments_beside_an_article():
    comments = "<section id=comments>" + "<article><p>I liked this long article very much, thank you.</p></article>" * 50 + "</section>"
    assert Page(f"<article>{ARTICLE}</article>{comments}").main_text() == TEXT
    assert Page(f"<div class=has-sidebar><article>{ARTICLE}</article>{comments}</div>").main_text() == TEXT


def test_articles_of_several_parts():
    long = "A sentence of the article that says a little more than the one before it. " * 4
    parts = [f"{k}. {long}".strip() for k in range(4)]
    whole = "\n\n".join(parts)
    first, *others = (f"<p>{part}</p>" for part in parts)
    around = "".join(AROUND)
    for page in (
        f"<main><h1>{parts[0]}</h1><article>{''.join(others)}</article></main>",
        f"<article>{first}<article>{''.join(others)}</article></article>",
        "".join(f"<article><p>{part}</p></article>" for part in parts),
        f"{first}<article>{''.join(others)}</article>",
    ):
        assert Page(f"<body>{around}{page}{around}</body>").main_text() == whole


def test_damaged_pages():
    assert Page("<article><p><b>never closed<br><p>next</article><footer>cut o").main_text() == "never closed\n\nnext"
    assert Page("just &nbsp; text").main_text() == "just text"
    assert Page("<p>a < b and <unfinished").main_text() == "a < b and"
    assert Page("<div>" * 5000 + "deep").main_text() == "deep"


def test_pages_table(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", 5), (2, None, None, 5), (2, "u", "", 5), (None, "u", "<p>é</p>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = sorted((tuple(r) for r in extract_main_text(pages).collect()), key=repr)
    assert found == sorted([(1, "u", TEXT, len(TEXT)), (2, None, "", 0), (2, "u", "", 0), (None, "u", "é", 1)], key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
