"""Main text of web pages, from the density of text between tags.

The page runs through the standard library's streaming HTML parser.  Its
events become blocks: the text between two block-level tags, with the number
of tags met on the way and the element that holds it.  A block's ratio of text
to tags, smoothed over its neighbours with a Gaussian, is high in running text
and low in menus, link lists and forms.  Two-means clustering of the smoothed
ratios finds the threshold between the two.  The content region is the
innermost element that holds nearly all text in blocks above the threshold; if
an article is among the elements that do, it is the region.  All blocks of the
region belong to the result, so headings and one-word paragraphs stay.

Elements that never hold an article (menus, headers, footers, sidebars,
scripts, styles) are left out, and so are forms and elements whose class or id
names a notice, advert or reader comments.  But a form or a name such as
"no-sidebar" may also belong to a wrapper around the whole story, so such an
element stays if it holds the article or most of the dense text.  A header
inside an article stays if it holds the heading.  Null and empty pages, and
pages without such text, give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that are never part of an article.
LEFT_OUT = frozenset("nav footer aside script style noscript template iframe object svg canvas button select textarea dialog menu title head".split())
#: Elements that may stand in the head; any other ends it, as its end tag may be omitted.
OF_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img br input".split())
#: Words of a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice notices pagination pager popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget contentinfo complementary search".split()
)
_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: Elements that end an open paragraph or list item of their kind.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("main section div td blockquote center body".split())
#: Share of the dense text that the region must hold.
_MOST = 0.85
#: Weights of a block's neighbours, a Gaussian with a standard deviation of one block.
_SMOOTH = np.exp(-0.5 * np.square(np.arange(-2, 3)))


#: Text, tags before and inside it, and the number of the innermost element around it.
Block = tuple[str, int, int]


class _Blocks(HTMLParser):
    """Collects the blocks of a page: text, tags before and inside it, and the number of the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, left out, number of the element
        self.parts: list[str] = []
        self.names: Counter[str] = Counter()  # of the open elements
        self.tags = 0
        self.parents = [0]  # of every element; 0 is the page itself
        self.articles: set[int] = set()
        self.containers: set[int] = set()
        self.furniture: set[int] = set()
        self.in_head = False
        self.blocks: list[Block] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are of no use here

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.open[-1][2] if self.open else 0))
            self.tags = 0
        self.parts = []

    def left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not self.names["article"] + self.names["main"]):
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        return any(name in ("hidden", "aria-hidden") and value in (None, "", "true", "hidden") for name, value in attributes)

    def end_head(self) -> None:
        self.close_to({"head"}, {"noscript", "template"})
        self.in_head = self.names["head"] > 0

    def close_to(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` stands in between."""
        if not any(map(self.names.__getitem__, tags)):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.names.subtract(name for name, *_ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.in_head and tag not in OF_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, {"article", "main", "section", "div", "td", "li", "body", "table"})
            if tag in _CLOSES:
                self.close_to(_CLOSES[tag], {"ul", "ol", "dl", "table", "select", "body"})
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            number = len(self.parents)
            self.parents.append(self.open[-1][2] if self.open else 0)
            out = bool(self.open and self.open[-1][1]) or self.left_out(tag, attrs)
            self.open.append((tag, out, number))
            self.names[tag] += 1
            if tag == "head":
                self.in_head = True
            if not out and _is_furniture(tag, attrs):
                self.furniture.add(number)
            if tag == "article":
                self.articles.add(number)
            elif tag in CONTAINERS:
                self.containers.add(number)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in LEFT_OUT:  # in HTML the slash means nothing, but people close empty elements so
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        stop = set() if tag not in INLINE else {"p", "div", "li", "td", "article", "section", "body"}
        self.close_to({tag}, stop)

    def handle_data(self, data: str) -> None:
        if self.in_head and self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def _is_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is a form or named like page furniture."""
    if tag in ("html", "body", "main", "article"):
        return False
    return tag == "form" or any(
        name in ("class", "id", "role") and value and not FURNITURE.isdisjoint(map(str.lower, _NAME.findall(value)))
        for name, value in attributes
    )


def _threshold(ratios: np.ndarray) -> float:
    """Middle between the means of the low and the high ratios."""
    low, high = ratios.min(), ratios.max()
    while True:
        middle = (low + high) / 2
        above = ratios > middle
        if above.all() or not above.any():
            return middle
        means = ratios[~above].mean(), ratios[above].mean()
        if means == (low, high):
            return middle
        low, high = means


def dense_text(blocks: list[Block]) -> list[int]:
    """Length of each block's text, zero for blocks below the threshold."""
    lengths = np.array([len(text) for text, *_ in blocks])
    ratios = lengths / np.maximum(1, [tags for _, tags, _ in blocks])
    reach = np.convolve(np.ones(len(ratios)), _SMOOTH)[2:-2]
    smooth = np.convolve(ratios, _SMOOTH)[2:-2] / reach
    return np.where(smooth >= _threshold(smooth), lengths, 0).tolist()


def _held(blocks: list[Block], lengths: list[int], parents: list[int]) -> list[int]:
    """Sum of the lengths in each element.  An element's number is higher than its parent's."""
    held = [0] * len(parents)
    for (*_, element), length in zip(blocks, lengths, strict=True):
        held[element] += length
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    return held


def _inside(marked: set[int], parents: list[int]) -> list[bool]:
    """Whether each element is or lies in one of ``marked``."""
    inside = [False] * len(parents)
    for element in range(1, len(parents)):
        inside[element] = element in marked or inside[parents[element]]
    return inside


def without_furniture(blocks: list[Block], furniture: set[int], articles: set[int], parents: list[int]) -> list[Block]:
    """Blocks outside of ``furniture``, of which wrappers around the story are no part."""
    inside = _inside(furniture, parents)
    if not any(inside[element] for *_, element in blocks):
        return blocks
    dense, lengths = dense_text(blocks), [len(text) for text, *_ in blocks]
    held, held_in_all = _held(blocks, dense, parents), _held(blocks, lengths, parents)
    least, half = _MOST * sum(dense), sum(lengths) / 2
    wrappers = {element for element in furniture if held[element] >= least and held_in_all[element] > half}
    article = max((element for element in articles if held[element]), key=lambda element: (held[element], -element), default=0)
    outside = sum(length for (*_, element), length in zip(blocks, dense, strict=True) if not inside[element])
    if held[article] > outside:
        while article := parents[article]:
            wrappers.add(article)
    inside = _inside(furniture - wrappers, parents)
    kept, tags = [], 0
    for text, before, element in blocks:
        tags += before
        if not inside[element]:
            kept.append((text, tags, element))
            tags = 0
    return kept


def content_region(blocks: list[Block], articles: set[int], containers: set[int], parents: list[int]) -> int:
    """Number of the element whose blocks are the main text, 0 for the whole page."""
    dense = dense_text(blocks)
    held = _held(blocks, dense, parents)
    least = max(1, _MOST * sum(dense))
    most = [element for element in range(1, len(parents)) if held[element] >= least]
    if found := [element for element in most if element in articles]:
        return min(found)  # of nested articles the outer one
    return max((element for element in most if element in containers), default=0)  # the innermost has the highest number


def main_text(html: str) -> str:
    """Blocks of the content region in page order, with an empty line between them."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = without_furniture(page.blocks, page.furniture, page.articles, page.parents)
    if not blocks:
        return ""
    region = content_region(blocks, page.articles, page.containers, page.parents)
    inside = _inside({region}, page.parents)
    return "\n\n".join(text for text, _, element in blocks if not region or inside[element])


def extract_main_text(html: Column) -> Column:
    """Main text of a string column of HTML pages."""

    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return page_text(html)
