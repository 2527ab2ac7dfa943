"""The main text of web pages by the ratio of text to tags.

The standard library's parser streams through a page once. Each block (a
paragraph, a heading, a list item) becomes a line with the number of its
characters for each tag. These ratios are smoothed with a Gaussian kernel, and
lines that reach one standard deviation count as content. The content lines
select a region of the page: the ``article`` or ``main`` element that holds most
of them or, on pages without one, the innermost element that holds nearly all.
Every block of that region is part of the text, however short, unless it stands
in a part that its element, role or class declares to be something else: menus,
headers, footers, sidebars, notices, adverts, forms, comments.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by a newline. A line break within a block is white space.

Defined cases: a null or empty page, and one without main text, give the empty
string. A page without any tag is its own main text. What an unfinished tag,
comment or script leaves open at the end is not text. Very long pages are read
whole, one at a time; repeated rows give equal texts.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that hold other blocks and must be closed.
CONTAINERS = frozenset("html body div section article main nav header footer aside form ul ol dl menu table blockquote "
                       "figure fieldset details dialog".split())
# Elements that end one block and start another.
BREAKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr address figcaption legend summary "
                                "title thead tbody tfoot hgroup search".split())
# Elements whose content is no text of the page.
UNREAD = frozenset("script style title template noscript svg math iframe object select option button textarea label "
                   "canvas audio video".split())
# Elements, roles and words of class names that declare a part to be no main text.
SIDE_ELEMENTS = frozenset("nav footer aside form menu dialog".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
SIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner breadcrumb "
                       "breadcrumbs comment comments reply replies disqus cookie cookies consent gdpr notice notices popup "
                       "modal overlay footer masthead menu menus nav navbar navigation newsletter subscribe signup login "
                       "pagination pager related recommended share sharing social sidebar toolbar widget".split())
NAME = re.compile(r"[A-Z]?[a-z]+")
# Class names such as "no-sidebar" tell of a layout, not of the part itself.
LAYOUT = re.compile(r"(?:has|no|with|without|hide|show)[-_]")

# The standard deviation of the Gaussian kernel, in lines, and how far it reaches.
SPREAD, REACH = 1.0, 2
# The share of the content that a region without a telling element must hold.
NEARLY_ALL = 0.9


def _named_aside(attributes: dict[str, str | None]) -> bool:
    """Whether an element's role, class or id declares it to be no main text."""
    if (attributes.get("role") or "").lower() in SIDE_ROLES:
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    return any(word.lower() in SIDE_NAMES for name in names if not LAYOUT.match(name) for word in NAME.findall(name))


class PageLines(HTMLParser):
    """The blocks of a page, each with its container and its characters for each tag."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Containers: parent, element, whether they are aside, characters in all and in links, number of links.
        self.parents, self.elements, self.aside = [-1], ["page"], [False]
        self.n_chars, self.n_linked, self.n_links = [0], [0], [0]
        self.open = [0]
        self.mains: list[int] = []
        self.unread: list[str] = []
        self.in_link = False
        self.parts: list[str] = []
        self.linked = self.tags = 0
        self.lines: list[tuple[str, int, float]] = []

    def read(self, page: str) -> PageLines:
        self.feed(page)
        # The rest is text if no tag, comment or script has begun in it.
        if not self.cdata_elem and not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_line()
        return self

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            self.lines.append((text, here, len(text) / max(self.tags, 1)))
            self.n_chars[here] += len(text)
            self.n_linked[here] += min(self.linked, len(text))
            self.tags = 0
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAKS:
            self._end_line()
            self.in_link = False
        self.tags += 1
        if tag in UNREAD:
            self.unread.append(tag)
        elif tag in CONTAINERS:
            above = self.open[-1]
            inside = self.elements[above] in ("article", "main") or above in self.mains
            aside = tag in SIDE_ELEMENTS or tag == "header" and not inside
            aside = aside or tag not in ("html", "body", "main") and bool(attrs) and _named_aside(dict(attrs))
            self.open.append(len(self.parents))
            self.parents.append(above)
            self.elements.append(tag)
            if tag == "main" or ("role", "main") in attrs:
                self.mains.append(self.open[-1])
            self.aside.append(aside or self.aside[above])
            for counts in (self.n_chars, self.n_linked, self.n_links):
                counts.append(0)
        elif tag == "a":
            self.in_link = True
            self.n_links[self.open[-1]] += 1
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The slash closes drawings and formulas; in all other elements it means nothing.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKS:
            self._end_line()
            self.in_link = False
        self.tags += 1
        if tag in self.unread:
            del self.unread[self.unread.index(tag):]
        elif tag in CONTAINERS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[depth]] == tag:
                    del self.open[depth:]
                    break
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines have as much text for each tag, smoothed over their neighbours, as content has."""
    kernel = np.exp(-np.arange(-REACH, REACH + 1) ** 2 / (2 * SPREAD ** 2))
    reached = np.convolve(np.ones(len(ratios)), kernel)[REACH:REACH + len(ratios)]
    smooth = np.convolve(ratios, kernel)[REACH:REACH + len(ratios)] / reached
    return smooth >= smooth.std()


def main_text(page: str | None) -> str:
    """The main text of one page."""
    read = PageLines().read(page or "")
    lines = [line for line in read.lines if not read.aside[line[1]]]
    if not lines:
        return ""
    content = content_lines(np.array([ratio for _, _, ratio in lines]))
    # Characters of content lines and of all lines, in each container and all that it holds.
    weight = [[0, 0] for _ in read.parents]
    for (text, place, _), counts in zip(lines, content.tolist(), strict=True):
        weight[place][0] += counts * len(text)
        weight[place][1] += len(text)
    links = [list(x) for x in zip(read.n_chars, read.n_linked, read.n_links, strict=True)]
    for place in range(len(weight) - 1, 0, -1):
        for totals in (weight, links):
            totals[read.parents[place]] = [a + b for a, b in zip(totals[read.parents[place]], totals[place], strict=True)]
    region, menus = _region(read, weight), set()
    if read.elements[region] != "article" and region not in read.mains:
        menus = {i for i, (chars, linked, n) in enumerate(links) if n > 1 and linked >= chars and i != region}
    inside = {region}
    for place in range(region + 1, len(weight)):
        if read.parents[place] in inside and place not in menus:
            inside.add(place)
    return "\n".join(text for text, place, _ in lines if place in inside)


def _region(read: PageLines, weight: list[list[int]]) -> int:
    """The container that holds the main text."""
    articles = [i for i, name in enumerate(read.elements) if name == "article"]
    for declared in (articles, read.mains):
        found = [i for i in declared if weight[i][1]]
        if found:
            return max(found, key=lambda i: (weight[i], -i))
    region = 0
    for place in range(1, len(weight)):
        if read.parents[place] == region and weight[place][0] >= NEARLY_ALL * max(weight[0][0], 1):
            region = place
    return region


def page_text(html: Column) -> Column:
    """The main text of each page of a column."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        # Lone surrogates, which character references may name, are no text.
        return pa.array((main_text(page.as_py()).encode("utf-8", "replace").decode() for page in pages), pa.string())

    return extract(html)
