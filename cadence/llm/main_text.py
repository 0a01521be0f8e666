"""The main text of web pages, found by a minimum cut through their blocks.

A page is read as a row of text blocks. A classifier turns what is known of each block (the elements and
class names around it, its length, its links) into a cost for calling it boilerplate or content. These costs
are the capacities to two terminals. Blocks that follow one another or lie close together in the document
tree are tied by edges, so that a short line among paragraphs goes with them. The maximum flow between the
terminals gives the cheapest labelling of all blocks together.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^<>]*+)>|<[!?/][^<>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A class that tells of a page's layout, a text's topic or a setting, and not of what the element is: has-sidebar,
#: category-social, comment-enabled.
_ASIDE = re.compile(r"(?<![\w-])(?:(?:has|with|no|without|category|cat|tag|topic|section|format|type|status|author)[-_][\w-]+"
                    r"|[\w-]+[-_](?:enabled|disabled|open|closed|allowed|on|off|active))(?![\w-])", re.I)
_MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?main\b""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't part of the page's text.
_SKIPPED = frozenset("script style noscript template svg math iframe object textarea select title head".split())
#: Elements inside a line of text; all others begin and end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A start tag ends an open element of these kinds.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())

#: What an enclosing element says for content (above 0) or boilerplate, in log odds.
ELEMENT_COSTS = {
    "article": 5.0, "main": 3.0, "nav": -12.0, "menu": -12.0, "footer": -10.0, "aside": -12.0, "form": -12.0,
    "button": -12.0, "header": -8.0, "dialog": -12.0, "address": -2.0, "figcaption": -0.5}
#: The same for words in the class, id or role of an enclosing element.
NAME_COSTS = {
    **dict.fromkeys(["ad", "ads", "advert", "advertisement", "advertorial", "sponsor", "sponsored", "promo",
                     "comment", "comments", "disqus", "replies", "responses", "reviews", "discussion", "sidebar", "nav", "navbar", "navigation", "menu",
                     "breadcrumb", "breadcrumbs", "cookie", "consent", "gdpr", "popup", "modal", "newsletter",
                     "subscribe", "signup", "login", "share", "sharing", "social", "related", "recommended", "footer",
                     "complementary", "contentinfo", "dialog", "search", "pagination", "pager"], -12.0),
    **dict.fromkeys(["notice", "banner", "alert", "widget", "masthead", "legal", "copyright", "disclaimer", "toolbar",
                     "header"], -8.0),
    **dict.fromkeys(["article", "content", "entry", "post", "story", "body", "main"], 2.0)}
#: Pull between a block and the next one, and what is left of it per step apart in the document tree.
ADJACENT, PER_STEP, FARTHEST = 1.5, 0.75, 100


class Element(NamedTuple):
    """An element's number is its place in the page's list; ``parent`` is the number of the one around it."""

    name: str
    parent: int
    depth: int
    odds: float
    hidden: float
    main: bool


class Block(NamedTuple):
    """``element`` is the innermost element that isn't part of a line of text."""

    text: str
    cost: float
    element: int


class OpenElements:
    """The elements that are open at a place in the page, found by name without a look at all of them."""

    def __init__(self):
        self.names, self.numbers, self.solid = ["#page"], [0], [0]  # solid: the innermost one that isn't inline
        self.places: dict[str, list[int]] = {}

    def add(self, name: str, number: int) -> None:
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)
        self.numbers.append(number)
        self.solid.append(self.solid[-1] if name in _INLINE else number)

    def last(self, names) -> int:
        """The place of the innermost open element with one of the names; 0 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def leave(self, to: int) -> None:
        while len(self.names) > to:
            self.places[self.names.pop()].pop()
            self.numbers.pop()
            self.solid.pop()


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Blocks in page order with the classifier's log odds for content, and the page's elements."""
    blocks: list[Block] = []
    elements, holders = [Element("#page", 0, 0, 0.0, 0.0, False)], []
    opened = OpenElements()
    pieces: list[str] = []
    links, in_link = 0, 0

    def close() -> None:
        nonlocal links
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            element = opened.solid[-1]
            blocks.append(Block(text, _text_odds(text, links, elements[element].name), element))
            holders.append(opened.numbers[-1])
        pieces.clear()
        links = 0

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at:tag.start()] if tag else html[at:]
        if text:
            pieces.append(text)
            if in_link:
                links += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name == "br":
            pieces.append(" ")
            continue
        if name not in _INLINE:
            close()
        if name == "a":
            in_link = 0 if closing else 1
        if closing:
            if place := opened.last([name]):
                opened.leave(place)
            continue
        if name in _SKIPPED:
            at = _after(html, name, at)
            continue
        if name in _VOID or attributes.endswith("/") and name in _INLINE:
            continue
        if name in _ENDS_PARAGRAPH and (place := opened.last(["p"])):
            opened.leave(place)
        ended = opened.last(_ENDS.get(name, ()))
        if name != "p" and ended > opened.last(("ul", "ol", "dl", "table", "select")):
            opened.leave(ended)
        parent = opened.numbers[-1]
        elements.append(Element(name, parent, elements[parent].depth + 1, *_element_odds(name, attributes),
                                name == "main" or bool(_MAIN_ROLE.search(attributes))))
        opened.add(name, len(elements) - 1)
    close()
    odds = _odds_inside(elements, _wrappers(elements, blocks, holders))
    return [block._replace(cost=odds[holder] + block.cost) for block, holder in zip(blocks, holders)], elements


def _wrappers(elements: list[Element], blocks: list[Block], holders: list[int]) -> set[int]:
    """The elements around the page's main element, whose own names say nothing against what is in it.

    Without a main element, they are those that hold every article of the page and most of its text. A box of
    related articles or comments beside the text is none of them.
    """
    mains = [k for k, element in enumerate(elements) if element.main]
    articles = [] if mains else [k for k, element in enumerate(elements) if element.name == "article"]
    if not mains and not articles:
        return set()
    inside, size = [0] * len(elements), [0] * len(elements)
    for k in mains or articles:
        inside[k] = 1
    for block, holder in zip(blocks, holders):
        size[holder] += len(block.text)
    found, whole = set(), sum(size)
    for k in range(len(elements) - 1, 0, -1):
        # Elements are numbered as they begin, so all that is in this one has been added to it.
        own = elements[k].main or elements[k].name == "article"
        if not own and inside[k] and (mains or inside[k] == len(articles) and 2 * size[k] > whole):
            found.add(k)
        inside[elements[k].parent] += inside[k]
        size[elements[k].parent] += size[k]
    return found


def _odds_inside(elements: list[Element], wrappers: set[int]) -> list[float]:
    """What all elements around a text say for content, for each innermost element."""
    odds = [0.0]
    for k, element in enumerate(elements[1:], 1):
        around, own = odds[element.parent], element.odds
        if k in wrappers:
            own = max(own, 0.0)
        if element.name == "header" and around > 0:
            odds.append(around)  # an article's own heading
        else:
            odds.append(around + own + element.hidden)
    return odds


def _after(html: str, name: str, at: int) -> int:
    """Where the element that begins at ``at`` ends; a head also ends where the body begins."""
    end = re.compile(r"</head\s*>|(?=<body\b)" if name == "head" else rf"</{name}\b[^>]*>", re.I).search(html, at)
    return end.end() if end else at if name == "head" else len(html)


def _element_odds(name: str, attributes: str) -> tuple[float, float]:
    """What an element's name and classes say, and what it costs to be hidden."""
    odds, hidden = ELEMENT_COSTS.get(name, 0.0), 0.0
    if attributes and name not in ("html", "body"):
        found = set()
        for key, value in _ATTRIBUTE.findall(attributes):
            key = key.lower()
            if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
                hidden -= 12.0
            elif key != "style":
                value = _ASIDE.sub("", value).strip("\"'")
                # Blogs put topics into the classes of an article, so there only whole classes count.
                found.update(value.lower().split() if name in ("article", "main") else map(str.lower, _NAME_PART.findall(value)))
        known = [NAME_COSTS[part] for part in found if part in NAME_COSTS]
        odds += min(known, default=0.0) if min(known, default=0.0) < 0 else max(known, default=0.0)
    return odds, hidden


def _text_odds(text: str, linked: int, element: str) -> float:
    """Long running text speaks for content; links, and short lines outside headings, against it."""
    length = min(2.0, math.log((text.count(" ") + 1) / 8.0))
    if element in _HEADINGS:
        length = max(length, 0.0)
    return length - 2.5 * min(1.0, linked / len(text)) + (1.0 if element in _HEADINGS or element in ("p", "pre", "blockquote") else 0.0)


def ties(blocks: list[Block], elements: list[Element]) -> list[tuple[int, int, float]]:
    """Edges from each block to the next, and to the next in the same element, weaker the further apart."""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        holder = elements[block.element].parent
        for other in {k - 1, last.get(holder, -1)} - {-1}:
            edges.append((other, k, ADJACENT * PER_STEP ** _steps(block.element, blocks[other].element, elements)))
        last[holder] = k
    return edges


def _steps(a: int, b: int, elements: list[Element]) -> int:
    """Steps from one element to another through the tree; beyond ``FARTHEST`` they no longer matter."""
    steps = 0
    while a != b and steps < FARTHEST:
        if elements[a].depth >= elements[b].depth:
            a = elements[a].parent
        else:
            b = elements[b].parent
        steps += 1
    return steps


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays with the source. costs above 0 tie a node to the source, below 0 to the sink.

    A node whose own cost outweighs all its edges keeps its side in every minimum cut; it is settled first
    and its edges become costs of its neighbours. Maximum flow by shortest paths settles the rest, one surplus at a time.
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    sides: list[bool | None] = [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        node = queue.popleft()
        if sides[node] is None and abs(costs[node]) > sum(near[node].values()):
            sides[node] = costs[node] > 0
            for other, weight in near[node].items():
                costs[other] += weight if sides[node] else -weight
                del near[other][node]
                queue.append(other)
            near[node] = {}
    stuck: set[int] = set()  # what can be reached from a node whose surplus finds no way to the sink
    for giver in [k for k, side in enumerate(sides) if side is None and costs[k] > 0]:
        while costs[giver] > 1e-9 and giver not in stuck:
            came, queue, end = {giver: giver}, deque([giver]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in near[node].items():
                    if room > 1e-9 and other not in came and other not in stuck:
                        came[other] = node
                        if costs[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                stuck.update(came)
                break
            path = [end]
            while path[-1] != giver:
                path.append(came[path[-1]])
            flow = min(costs[giver], -costs[end], *(near[a][b] for b, a in zip(path, path[1:])))
            costs[giver] -= flow
            costs[end] += flow
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return [node in stuck if side is None else side for node, side in enumerate(sides)]


def main_text(html: str | None) -> str:
    """The blocks labelled content, white space made single, joined by an empty line."""
    blocks, elements = read_blocks(html or "")
    kept = minimum_cut([b.cost for b in blocks], ties(blocks, elements))
    return "\n\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Return (id, url, text, n_chars) for each page; n_chars counts code points.

    A null or empty page, and one without content, has an empty text. Pages of any length are read whole, in time that
    grows with it. Other columns are not read, and rows that share an id each have their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])
    chosen = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                          F.col(html_column).alias("html"))
    return chosen.mapInArrow(run, "id long, url string, text string, n_chars long") \
        .withColumnsRenamed({"id": id_column, "url": url_column})
