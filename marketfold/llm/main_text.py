"""The main text of web pages by composite text density.

Every element of a page has a density: its characters per tag, lowered by the
share of them in links. The element whose children's densities have the
largest sum holds the article. Parts that are marked as something else, such
as menus, adverts, forms or reader comments, are left out from the start. A
name alone does not leave out the element that holds the article: wrappers
around whole pages are called "has-sidebar" or "no-comments" too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketfold.llm.batches import bounded

#: Elements whose content is not text of the page, comments and declarations, then tags with their attributes.
MARKUP = re.compile(
    r"<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|object|select|math)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)[^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
#: Attributes that say what an element is for.
PURPOSE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end when another of their kind begins beside them, with the elements that such an end cannot cross.
REPEATED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
ARTICLE = {"article", "main"}
NOT_TEXT = set("aside button dialog footer head menu nav".split())
#: Words in an element's class, id or role that mark it as no part of an article.
NOT_ARTICLE = set(
    "ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs byline captcha comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr login menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion recommended related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words that do so outside an article only, where they mean the site's own header.
NOT_ARTICLE_OUTSIDE = {"header", "masthead"}
#: Shares of the text from which an element named so holds the article: with the only <article> in it, and without.
WITH_ARTICLE, WITHOUT = 0.5, 0.8


def left_out(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of the page's article, whatever it holds."""
    if tag in NOT_TEXT or tag == "header" and not in_article:
        return True
    return bool(attributes and tag not in ARTICLE and tag not in ("html", "body") and HIDDEN.search(attributes))


def named_otherwise(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name says that it is no part of the article; forms count as named so."""
    if tag == "form":
        return True
    if not attributes or tag in ARTICLE or tag in ("html", "body"):
        return False
    words = {w.lower() for found in PURPOSE.findall(attributes) for w in NAME_PART.findall("".join(found))}
    return bool(words & NOT_ARTICLE or not in_article and words & NOT_ARTICLE_OUTSIDE)


class Page:
    """The elements of a page in the order in which they begin, and the pieces of text between their tags."""

    def __init__(self, source: str):
        self.tags, self.parents, self.out = ["html"], [0], [False]
        self.chars, self.links = [0], [False]
        self.in_article = [0]  # how many of ARTICLE an element is or lies in
        self.named: list[int] = []  # elements whose name says that they are no part of the article
        self.open: Counter[str] = Counter()  # how often each tag is on the stack
        self.pieces: list[tuple[int, str]] = []  # element and text; an empty text ends a block
        stack, done = [0], 0
        for m in MARKUP.finditer(source):
            if m.start() > done:
                self._text(stack[-1], source[done : m.start()])
            done = m.end()
            if tag := (m["tag"] or "").lower():
                self._close(tag, stack) if m["end"] else self._open(tag, m["attributes"], stack)
        if done < len(source):
            self._text(stack[-1], source[done:])
        if self.named:
            self._leave_out_named()

    def _text(self, at: int, text: str) -> None:
        if not self.out[at]:
            text = html.unescape(text) if "&" in text else text
            self.chars[at] += len(text.strip())
            self.pieces.append((at, text))

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        if tag in BLOCKS:
            self._end_to("p", stack, BLOCKS)
            self.pieces.append((stack[-1], ""))
        elif tag in ("br", "td", "th"):
            self.pieces.append((stack[-1], " "))
        if tag in REPEATED:
            for other in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                self._end_to(other, stack, REPEATED[tag])
        if tag == "html" or tag == "body" and self.open["body"]:
            return
        above = stack[-1]
        self.tags.append(tag)
        self.parents.append(above)
        self.chars.append(0)
        self.links.append(self.links[above] or tag == "a")
        self.in_article.append(self.in_article[above] + (tag in ARTICLE))
        self.out.append(self.out[above] or left_out(tag, attributes, self.in_article[above] > 0))
        if not self.out[-1] and named_otherwise(tag, attributes, self.in_article[above] > 0):
            self.named.append(len(self.tags) - 1)
        if tag not in VOID:
            stack.append(len(self.tags) - 1)
            self.open[tag] += 1

    def _end_to(self, tag: str, stack: list[int], until: set[str] = frozenset()) -> None:
        """End the open ``tag`` and all in it, unless an element of ``until`` lies between."""
        if not self.open[tag]:
            return
        for k in range(len(stack) - 1, 0, -1):
            if self.tags[stack[k]] == tag:
                self.open.subtract(self.tags[i] for i in stack[k:])
                del stack[k:]
                return
            if self.tags[stack[k]] in until:
                return

    def _close(self, tag: str, stack: list[int]) -> None:
        self._end_to(tag, stack)
        if tag in BLOCKS:
            self.pieces.append((stack[-1], ""))

    def _leave_out_named(self) -> None:
        """Leave out the named elements, except those that hold the article; in these, the named ones are judged anew.

        An element holds it if it has a <main>, or if no other <article> is
        beside it and it has most of the text outside links.
        """
        n = len(self.tags)
        plain = [0 if linked else c for c, linked in zip(self.chars, self.links)]
        articles, mains = [0] * n, [0] * n  # with text, in each element
        for i in range(n - 1, 0, -1):
            if plain[i] and self.tags[i] in ARTICLE:
                articles[i] += 1
                mains[i] += self.tags[i] == "main"
            up = self.parents[i]
            plain[up] += plain[i]
            articles[up] += articles[i]
            mains[up] += mains[i]
        within, named = [0] * n, set(self.named)  # the innermost named element around each, or the page
        inner: dict[int, list[int]] = {}
        for i in range(1, n):
            up = self.parents[i]
            within[i] = up if up in named else within[up]
            if i in named:
                inner.setdefault(within[i], []).append(i)

        def ranked(i: int) -> tuple[bool, int, int]:
            return not mains[i], -plain[i], i

        judged = [ranked(i) for i in inner[0]]
        heapify(judged)
        text = plain[0] - sum(plain[i] for i in inner[0])
        beside = articles[0] - sum(articles[i] for i in inner[0])
        while judged:
            i = judged[0][2]
            least = WITH_ARTICLE if articles[i] and not self.in_article[i] else WITHOUT
            if not mains[i] and (beside > self.in_article[i] or plain[i] <= least * (plain[i] + text)):
                break
            heappop(judged)
            named.remove(i)
            text += plain[i] - sum(plain[k] for k in inner.get(i, ()))
            beside += articles[i] - sum(articles[k] for k in inner.get(i, ()))
            for k in inner.get(i, ()):
                heappush(judged, ranked(k))
        for i in range(1, n):
            self.out[i] = self.out[i] or i in named or self.out[self.parents[i]]

    def densities(self) -> tuple[list[float], list[float], list[int]]:
        """Of each element: its density, the sum of its children's, and the element after its last descendant."""
        n = len(self.tags)
        chars, tags, linked, links = self.chars[:], [1] * n, [0] * n, [0] * n
        ends = list(range(1, n + 1))
        for i in range(n - 1, -1, -1):
            if self.links[i]:
                linked[i], links[i] = chars[i], tags[i]
            if i and not self.out[i]:
                up = self.parents[i]
                chars[up] += chars[i]
                tags[up] += tags[i]
                linked[up] += linked[i]
                links[up] += links[i]
            if i:
                ends[self.parents[i]] = max(ends[self.parents[i]], ends[i])
        overall = linked[0] / max(1, chars[0])
        density, sums = [0.0] * n, [0.0] * n
        for i in range(n):
            c, lc = chars[i], linked[i]
            if c and not self.out[i]:
                plain = log(1 + c / max(1, lc) * tags[i] / max(1, links[i]))
                density[i] = c / tags[i] * plain / log(1 + log(c / max(1, c - lc) * lc + overall * c + e))
                if i:
                    sums[self.parents[i]] += density[i]
        return density, sums, ends

    def main_text(self) -> str:
        """The article's blocks in page order, joined by empty lines."""
        density, sums, ends = self.densities()
        best = max(range(len(sums)), key=lambda i: sums[i] or density[i] * 1e-9)
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        # The outermost <article> or <main> around the densest element counts as a whole.
        whole = next((i for i in reversed(path) if self.tags[i] in ARTICLE), best)
        # What stands beside the way to the body and is as dense as the thinnest part of it belongs to the article.
        least, way = min(density[i] for i in path), set(path)
        beside = (i for i in range(1, len(density)) if self.parents[i] in way and i not in way and density[i] >= least > 0)
        held = [(whole, ends[whole]), *((i, ends[i]) for i in beside), *((i, i + 1) for i in path[1:])]
        inside = bytearray(len(density))
        for a, b in held:
            inside[a:b] = b"\1" * (b - a)
        blocks, block = [], []
        for at, text in [*self.pieces, (0, "")]:
            if not text:
                if block and (joined := " ".join("".join(block).split())):
                    blocks.append(joined)
                block = []
            elif inside[at] and not self.out[at]:
                block.append(text)
        return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page; null and empty pages have an empty text.

    A block's white space becomes one space. Rows keep a null or repeated
    ``page_id``; other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "html"):
            texts = [Page(source or "").main_text() for source in run.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [run.column("page_id"), run.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page below ``root``."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
