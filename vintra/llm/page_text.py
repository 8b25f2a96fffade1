"""The main text of a web page, by a minimum cut between content and boilerplate.

A page becomes a list of text blocks.  Each block's tags, class names, links
and length speak for content or against it; that is the capacity between the
block and one of the two terminals.  Blocks that follow each other, and blocks
in the same element, are joined by edges that it costs to cut, unless tags or names set them apart.  The cheapest
cut keeps doubtful blocks with their surroundings.

A null or empty page gives an empty text.  Broken markup is read as far as it
goes: elements may stay open, and a stray end tag is passed over.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*/>
  | <(?P<raw>script|style|title|noscript|template|textarea|iframe|svg|select)\b(?:[^>"']|"[^"]*"|'[^']*')*>
    .*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>
  | <[!?][^>]*>
  | (?P<text>[^<]+|<)
""", re.VERBOSE | re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves where the next block begins.
LOOSE = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

#: How much each element around a block speaks for content.
TAG_EVIDENCE = {"article": 40, "main": 30, "nav": -90, "footer": -90, "aside": -90, "form": -90, "button": -90,
                "menu": -90, "dialog": -90, "header": -50, "head": -90}
#: Class names, ids and roles that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted recommended related reply replies respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget "
    "ad-container ad-slot ad-wrapper breadcrumb-nav comment-list comment-section comments-area cookie-banner "
    "cookie-bar cookie-consent cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup "
    "page-footer page-header post-comments related-articles related-posts share-buttons sidebar-left sidebar-right "
    "site-footer site-header site-nav social-links social-share widget-area".split())
NAME_EVIDENCE = -90
#: Text that is all links speaks against content, but an article may well have a list of links.
LINKS, LINKS_IN_ARTICLE = -40, -20
#: Bytes that count as one word: not every language puts spaces between words.
WORD_BYTES = 6
NEIGHBOURS, SAME_ELEMENT = 6, 6


@dataclass
class Element:
    tag: str
    tagged: int  # what the tag speaks for content
    named: int  # what the names speak for it
    number: int
    parent: Element | None = None
    n_chars: int = 0
    evidence: int = 0  # of this element and all around it
    in_article: bool = False


@dataclass
class Block:
    element: Element
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def named_evidence(attributes: str) -> int:
    for values in NAMES.findall(attributes):
        if not BOILERPLATE_NAMES.isdisjoint("".join(values).lower().replace("_", "-").split()):
            return NAME_EVIDENCE
    return 0


def weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Add up the evidence around each element, parents first.

    Names on what holds the main element or the longest article tell of the page's layout, not of its text.
    """
    articles = [e for e in elements if e.tag == "article"]
    if articles:
        for block in blocks:
            element = block.element
            while element:
                element.n_chars += sum(map(len, block.parts))
                element = element.parent
        articles = [max(articles, key=lambda e: e.n_chars)]
    for element in articles + [e for e in elements if e.tag == "main"]:
        while element := element.parent:
            element.named = 0
    for element in elements:
        element.evidence = element.tagged + element.named + (element.parent.evidence if element.parent else 0)
        element.in_article = element.tag == "article" or bool(element.parent and element.parent.in_article)


def blocks_of(page: str) -> list[Block]:
    """The page's pieces of text between block tags, in order."""
    elements = [Element("", 0, 0, 0)]
    open_elements = elements[:]
    blocks = [Block(open_elements[0], "")]
    links = 0
    for token in TOKEN.finditer(page):
        text = token["text"]
        if text:
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text) * (links > 0)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if token["end"] else 1
        if tag == "br":
            blocks[-1].parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        links = 0
        if token["end"]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag == tag:
                    del open_elements[depth:]
                    break
        elif tag not in VOID:
            named = 0 if tag in ("html", "body") else named_evidence(token["attributes"])
            tagged = TAG_EVIDENCE.get(tag, 0)
            if tag not in LOOSE or named + tagged:
                elements.append(Element(tag, tagged, named, len(elements), open_elements[-1]))
                open_elements.append(elements[-1])
        blocks.append(Block(open_elements[-1], "" if token["end"] else tag))
    weigh(elements, blocks)
    return blocks


def evidence(block: Block, text: str) -> int:
    """Capacity to the content terminal, or, if negative, to the boilerplate terminal."""
    size = len(text.encode("utf-8", "surrogatepass")) / WORD_BYTES
    linked = min(1.0, block.linked / len(text))
    heading = block.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    links = LINKS_IN_ARTICLE if block.element.in_article else LINKS
    return round(block.element.evidence - 12 + min(size, 40) + 6 * (block.tag == "p") + 12 * heading + links * linked)


def set_apart(a: Block, b: Block) -> bool:
    """Tags or names mark one of the two as boilerplate, but not the other."""
    return abs(a.element.evidence - b.element.evidence) >= -NAME_EVIDENCE


def content_side(capacities: list[int], edges: list[tuple[int, int, int]]) -> set[int]:
    """Nodes on the content side of a minimum cut, by augmenting paths.

    ``capacities`` join nodes to the content terminal (positive) or to the other
    (negative); ``edges`` (a, b, capacity) run both ways.
    """
    left = list(capacities)
    room: list[dict[int, int]] = [{} for _ in left]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    content: set[int] = set()
    for source in range(len(left)):
        while left[source] > 0 and source not in content:
            came_from, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 0 and other not in came_from and other not in content:
                        came_from[other] = node
                        if left[other] < 0:
                            sink = other
                            break
                        queue.append(other)
            if sink is None:
                # Nothing reached from here can pass more flow, now or later.
                content.update(came_from)
                break
            path, node = [], sink
            while node != source:
                path.append((came_from[node], node))
                node = came_from[node]
            flow = min(left[source], -left[sink], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            left[source] -= flow
            left[sink] += flow
    return content


def main_text(page: str | None) -> str:
    """The content blocks of a page, one to a line."""
    found = [(block, text) for block in blocks_of(page or "") if (text := block.text())]
    edges, last_in = [], {}
    for i, (block, _) in enumerate(found):
        if i and not set_apart(block, found[i - 1][0]):
            edges.append((i - 1, i, NEIGHBOURS))
        if block.element.number in last_in:
            edges.append((last_in[block.element.number], i, SAME_ELEMENT))
        last_in[block.element.number] = i
    content = content_side([evidence(block, text) for block, text in found], edges)
    return "\n".join(text for i, (_, text) in enumerate(found) if i in content)


def extract_text(html: str | Column) -> Column:
    """The main text of each page (string, empty if there is none)."""

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    extract.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string").asNondeterministic()(html)
