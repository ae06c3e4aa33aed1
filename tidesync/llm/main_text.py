"""Extract the main text of web pages by the ratio of text to tags.

The standard library's parser streams through a page. Its events build lines,
one per block of text, each with its characters, tags and element. Menus,
scripts and the like are set aside at once. Parts that only their names tell
from the article are judged when the whole page is known: a name like
"has-sidebar" can also belong to the element around the article. The ratio of
text to tags is smoothed along the page with a Gaussian, and lines above a
threshold form the content regions. All lines of the smallest element around
these regions are kept, so a heading, a short paragraph between long ones, or
one after the last, stays in the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
ASIDE = frozenset("aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea".split())
ARTICLE = frozenset(("article", "main"))
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a class, id or role that name a part beside the article.
BESIDE = re.compile(
    r"(?:^|(?<=[_-]))(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[_-])",
    re.IGNORECASE,
)
#: Readers' comments, which are often longer than the article.
REPLIES = re.compile(r"comments?|disqus|replies|respond", re.IGNORECASE)
#: Shares of a page's text from which a name cannot mean a part beside the article.
MOST, NEARLY_ALL = 0.5, 0.9
SMOOTHING = 1.5


@dataclass
class Element:
    """An element with the place of its parent and the names that may set it aside."""

    parent: int
    tag: str
    names: frozenset[str]


class Lines(HTMLParser):
    """Collects the lines of a page outside the parts that are set aside at once.

    A line is (pieces, tags, element): each piece is a text with the place of
    the innermost element that holds it, ``element`` that of the line's block.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", frozenset())]
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[tuple[str, int]] = []
        self.tags = 0
        self.lines: list[tuple[list[tuple[str, int]], int, int]] = []

    def end_line(self) -> None:
        if any(not text.isspace() for text, _ in self.parts):
            self.lines.append((self.parts, self.tags, self.open[-1][2]))
            self.tags = 0
        self.parts = []

    def _close(self, names: tuple[str, ...], within: frozenset[str] | None = None) -> None:
        """Close the innermost open element with one of the names, and all that is open in it."""
        if not any(self.open_tags[x] for x in names):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in names:
                while len(self.open) > i:
                    self._leave()
                return
            if within is not None and self.open[i][0] not in within:
                return

    def _leave(self) -> None:
        self.open_tags[self.open.pop()[0]] -= 1

    def _enter(self, tag: str, aside: bool, element: int) -> None:
        self.open.append((tag, aside, element))
        self.open_tags[tag] += 1

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], names: frozenset[str]) -> None:
        _, aside, parent = self.open[-1]
        self.elements.append(Element(parent, tag, names))
        self._enter(tag, aside or self._aside(tag, attrs), len(self.elements) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append((" ", self.open[-1][2]))
        if tag in INLINE or tag in VOID - {"hr"}:
            names = beside_names(attrs)
            if tag in INLINE and (names or self._aside(tag, attrs)):
                self._open(tag, attrs, names)
            elif tag in INLINE and self.open[-1][0] == tag:
                self._enter(*self.open[-1])  # so that its end tag does not close the outer one
            return
        self.end_line()
        if tag == "hr":
            return
        self._close(("p",), INLINE)
        if tag in CLOSES:
            self._close(CLOSES[tag], INLINE | {"p"})
        whole = tag in ("html", "body") or tag in ARTICLE and not self._in_article()
        self._open(tag, attrs, frozenset() if whole else beside_names(attrs))

    def _in_article(self) -> bool:
        return any(self.open_tags[x] for x in ARTICLE)

    def _aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not self._in_article():
            return True
        if tag in ("html", "body") or tag in ARTICLE and not self._in_article():
            return False
        return any(name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or "", re.IGNORECASE) for name, value in attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            if self.open[-1][0] == tag:
                self._leave()
            return
        self.end_line()
        self._close((tag,))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append((data, self.open[-1][2]))


def beside_names(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """Names that speak of a part beside the article, each up to the word that does.

    "elementor-widget-text" gives "elementor-widget", so that all elements of
    one kind are judged together.
    """
    return frozenset(
        token[: word.end()].lower() for name, value in attrs if name in ("class", "id", "role") for token in (value or "").split() for word in BESIDE.finditer(token)
    )


def set_aside(page: Lines) -> list[bool]:
    """For every element whether it lies in a part that its name sets aside.

    A name does not count on an element around the article, nor anywhere if
    the elements with this name hold most of the article's text, or nearly all
    of the page's. On a page without an article, most of its text is enough.
    """
    elements = page.elements
    own = [0] * len(elements)
    for pieces, _, _ in page.lines:
        for text, element in pieces:
            own[element] += len(text.strip())
    size = own.copy()
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
    above: list[frozenset[str]] = [frozenset()]
    depth = [0]
    for x in elements[1:]:
        above.append(above[x.parent] | x.names if x.names else above[x.parent])
        depth.append(depth[x.parent] + bool(x.names))

    article = min((i for i, x in enumerate(elements) if x.tag in ARTICLE and size[i]), key=lambda i: (depth[i], -size[i]), default=0)
    around, i = set(), article
    while i:
        around.add(i)
        i = elements[i].parent
    inside = [article == 0]
    in_page: Counter[str] = Counter()
    in_article: Counter[str] = Counter()
    for i, x in enumerate(elements[1:], 1):
        inside.append(i == article or inside[x.parent])
        for name in above[i]:
            in_page[name] += own[i]
            in_article[name] += own[i] * inside[i]
    most = lambda name: NEARLY_ALL if REPLIES.search(name) else MOST
    spared = {name for name, n in in_page.items() if n > NEARLY_ALL * size[0] or in_article[name] > most(name) * size[article]}
    gone = [False]
    for i, x in enumerate(elements[1:], 1):
        gone.append(gone[x.parent] or i not in around and bool(x.names - spared))
    return gone


def content_lines(page: Lines) -> list[str]:
    """The text of all lines in the smallest element around the content regions.

    If articles hold most of the regions' text, only regions in articles count.
    """
    gone = set_aside(page)
    lines, tags = [], 0
    for pieces, n, element in page.lines:
        text = " ".join("".join(x for x, of in pieces if not gone[of]).split())
        tags += n
        if text:
            lines.append((text, tags, element))
            tags = 0
    if not lines:
        return []
    size = np.array([len(x[0]) for x in lines], float)
    ratio = size / np.maximum([x[1] for x in lines], 1)
    reach = np.arange(-4, 5)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 4, "edge"), kernel / kernel.sum(), "valid")
    content = smooth >= min(smooth.std(), smooth.max())

    elements = page.elements
    in_article = [False]
    for x in elements[1:]:
        in_article.append(x.tag in ARTICLE or in_article[x.parent])
    articles = np.array([in_article[element] for _, _, element in lines])
    if 2 * size[content & articles].sum() > size[content].sum():
        content = articles
    # Children come after their parents, so the last element that holds all regions is the smallest.
    held = np.bincount([lines[i][2] for i in np.flatnonzero(content)], minlength=len(elements)).tolist()
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    common = max(i for i, n in enumerate(held) if n == held[0])
    inside = [common == 0]
    for i, x in enumerate(elements[1:], 1):
        inside.append(i == common or inside[x.parent])
    return [text for text, _, element in lines if inside[element]]


def main_text(html: str | None) -> str:
    """The main text of one page; empty for null, empty or textless pages."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return "\n".join(content_lines(parser))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Repeated pages are extracted alike, and so are pages without an id. Other
    columns are ignored, and no pages give no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(x) for x in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array([len(x) for x in text], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
