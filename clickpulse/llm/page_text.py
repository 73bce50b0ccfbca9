"""Main text of web pages: a minimum cut separates article blocks from boilerplate."""

from __future__ import annotations

import math
import re
from collections import deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

#: Elements whose start and end part the text into blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
#: Elements that hold no text of the page.
SILENT_TAGS = frozenset(
    "script style head title noscript template iframe object svg math canvas audio video select option textarea button".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Log-odds that the text inside an element belongs to the article.
TAG_ODDS = {"article": 5.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0,
            "header": -12.0, "dialog": -12.0, "h1": 1.0}
#: The same for words in an element's class, id or role.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond"
    r"|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.IGNORECASE)
#: Names that describe the layout around an element, such as ``with-sidebar``, and say nothing of its text.
LAYOUT = re.compile(r"(?:no|has|with|without)[_-].*", re.IGNORECASE)
#: Names that do so on an element that is named as an article too, such as ``post comments-open``.
ARTICLE_STATE = re.compile(r".*[_-](?:left|right|none|open|closed|on|off|enabled|disabled)", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _naming_odds(tag: str, attrs: dict[str, str | None]) -> float:
    """Log-odds that an element's class, id, role and style give its text."""
    if "hidden" in attrs or HIDDEN.search(attrs.get("style") or ""):
        return -12.0
    if tag in ("html", "body"):
        return 0.0
    names = [x for k in ("class", "id", "role") for x in (attrs.get(k) or "").split() if not LAYOUT.fullmatch(x)]
    if tag in ("article", "main") or any(ARTICLE.fullmatch(x) for x in names):
        names = [x for x in names if not ARTICLE_STATE.fullmatch(x)]
    if any(BOILERPLATE.search(x) for x in names):
        return -12.0
    return 2.0 * any(ARTICLE.search(x) for x in names)


class _Blocks(HTMLParser):
    """Text blocks of a page with the log-odds and the path of the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, float]] = []
        self.silent = self.linked = self.elements = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.found: list[tuple[str, float, tuple[int, ...]]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            odds = sum(x[2] for x in self.open) - 4 * self.link_chars / len(text)
            odds += min(text.count(" ") / 10, 1.5) + (text[-1] in ".!?:;\"'”")
            self.found.append((text, odds, tuple(x[1] for x in self.open if x[0] in BLOCK_TAGS)))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        self.elements += 1
        odds = TAG_ODDS.get(tag, 0.0)
        if tag == "header" and any(x[0] in ("article", "main") for x in self.open):
            odds = 0.0
        self.open.append((tag, self.elements, odds + _naming_odds(tag, dict(attrs))))
        self.silent += tag in SILENT_TAGS
        self.linked += tag == "a"

    def _end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, a new list item the one before it."""
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name == "p" or (name == tag and tag in ("li", "dt", "dd", "tr", "td", "th")):
                self._close(at)
            elif name in BLOCK_TAGS:
                return

    def _close(self, at: int) -> None:
        for name, _, _ in self.open[at:]:
            self.silent -= name in SILENT_TAGS
            self.linked -= name == "a"
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if any(x[0] in BLOCK_TAGS for x in self.open[at:]):
                    self.end_block()
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data) * bool(self.linked)


def source_side(pull: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with positive ``pull`` hangs on the source by that capacity, one with
    negative pull on the sink; ``ties`` are ``(a, b, capacity)`` both ways. The
    flow grows along shortest paths until none is left.
    """
    source, sink = len(pull), len(pull) + 1
    arcs: list[list[list[int]]] = [[] for _ in range(len(pull) + 2)]

    def tie(a: int, b: int, there: int, back: int) -> None:
        arcs[a].append([b, there, len(arcs[b])])
        arcs[b].append([a, back, len(arcs[a]) - 1])

    for node, p in enumerate(pull):
        tie(*((source, node, p, 0) if p > 0 else (node, sink, -p, 0)))
    for a, b, capacity in ties:
        tie(a, b, capacity, capacity)
    while True:
        depth = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for to, room, _ in arcs[node]:
                if room and to not in depth:
                    depth[to] = depth[node] + 1
                    queue.append(to)
        if sink not in depth:
            return [node in depth for node in range(len(pull))]
        tried = [0] * len(arcs)
        path: list[list[int]] = []
        node = source
        while True:
            if node == sink:
                flow = min(arc[1] for arc in path)
                for arc in path:
                    arc[1] -= flow
                    arcs[arc[0]][arc[2]][1] += flow
                path, node = [], source
            elif tried[node] < len(arcs[node]):
                arc = arcs[node][tried[node]]
                if arc[1] and depth.get(arc[0]) == depth[node] + 1:
                    path.append(arc)
                    node = arc[0]
                else:
                    tried[node] += 1
            elif path:
                back = path.pop()
                node = arcs[back[0]][back[2]][0]
                tried[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page as one line of text, empty if there is none.

    Each block's log-odds become the costs of keeping and of dropping it, the
    terminal capacities. Neighbours are tied the more, the more elements enclose
    both, and so are the next blocks of one parent, whatever stands between them.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.found
    pull, ties, last_of = [], [], {}
    for at, (_, odds, path) in enumerate(blocks):
        keep, drop = math.log1p(math.exp(-odds)), math.log1p(math.exp(odds))
        pull.append(round(1000 * (drop - keep)))
        if at:
            before = blocks[at - 1][2]
            common = sum(a == b for a, b in zip(path, before, strict=False))
            ties.append((at - 1, at, 100 + 900 * common // max(len(path), len(before), 1)))
        parent = path[:-1]
        if last_of.get(parent, at) < at - 1:
            ties.append((last_of[parent], at, 200))
        last_of[parent] = at
    return " ".join(b[0] for b, kept in zip(blocks, source_side(pull, ties), strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page.

    White space inside a block becomes one space and blocks are joined by one.
    Null and empty pages, and pages without an article, give an empty text;
    repeated rows are all returned; further columns are ignored.
    """
    extract = F.pandas_udf(lambda html: html.map(main_text), "string")
    return (
        pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))
        .select("page_id", "url", "text")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
