"""Main text of web pages: blocks are labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from netgauge.llm.tables import ship_package
from netgauge.llm.words import text_groups

# Elements whose content is never shown as text. Annotations repeat a formula in another notation.
_HIDDEN = "script style title noscript template svg textarea select iframe object canvas annotation annotation-xml"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?![\w:-])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({'|'.join(_HIDDEN.split())})(?![\w:-])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_END_OF_HIDDEN = re.compile(r"(?:-->|</[a-z][a-z0-9:-]*\s*>)\Z", re.IGNORECASE)
# A slash at the end of an unquoted value, as in <a href=/>, does not close the element.
_SLASH_IN_VALUE = re.compile(r"=\s*[^\s\"']*/\Z")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br td th "
    "math maction menclose merror mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
_SPACED = frozenset("br td th mspace mtd".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_WHOLE_PAGE = frozenset(["html", "body"])
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LISTS = frozenset("ul ol dl li dt dd".split())
_WITHIN = _INLINE | _HEADINGS | _LISTS | {"p"}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_BOILERPLATE_NAMES = re.compile(
    r"(?<!\bhas)(?<!\bwith)(?<!\bno)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|"
    r"repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_HEADER_NAME = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.IGNORECASE)
_CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.IGNORECASE)

# Log-odds of content: for every block, per ln(1 + words), for a text all of links, inside content, inside boilerplate.
_BASE, _WORDS, _LINKS, _INSIDE_CONTENT, _INSIDE_BOILERPLATE = -1.5, 0.5, -3.0, 4.0, -8.0
# Text within some number of wrappers may be the article from this part of the most text within any number on.
_FAIR_PART = 0.2
# Cost of separating blocks that follow each other, and blocks that follow each other in one parent element.
_NEXT, _SIBLING = 0.2, 0.4
# Headings and list items are short by nature: least log-odds of each, and their further cost of separation from siblings.
_HEADING, _ITEM, _BELONGS = 0.3, 0.0, 0.2


class Block:
    """A run of text between block-level tags: its text, log-odds of being content, and parent element.

    ``linked`` says that it is mostly links, ``heading`` and ``item`` what holds it.
    """

    __slots__ = ("text", "odds", "parent", "linked", "heading", "item")

    def __init__(self, text: str, odds: float, parent: int, linked: bool = False, heading: bool = False, item: bool = False):
        self.text, self.odds, self.parent = text, odds, parent
        self.linked, self.heading, self.item = linked, heading, item


def _tokens(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The page's tags, comments and hidden elements in order, each with the text before it; the text behind the last is alone.

    Only what is left open reaches beyond the last ``>``, so tags are searched up to there: a page that opens
    many and closes none would be read to its end for each.
    """
    last, at, token = page.rfind(">") + 1, 0, None
    for token in _TOKEN.finditer(page, 0, last):
        yield page[at : token.start()], token
        at = token.end()
    if token and at == last and (token[1] or token[0].startswith("<!--")) and not _END_OF_HIDDEN.search(token[0][-100:]):
        return
    yield page[at:].split("<!--", 1)[0], None


class _Element:
    """An open element: what it is within, and the parents of the blocks directly in it."""

    __slots__ = ("name", "content", "boilerplate", "wrappers", "article", "holder", "parent", "section")

    def __init__(self, name: str, number: int, outer: _Element | None):
        self.name = name
        self.content, self.boilerplate, self.wrappers, self.article = (
            (outer.content, outer.boilerplate, outer.wrappers, outer.article) if outer else (False, False, 0, False)
        )
        # Inline elements and paragraphs hold no blocks of their own; headings and lists belong to the section around them.
        own = outer is None or (name not in _INLINE and name != "p")
        self.holder, self.parent = (name, number) if own else (outer.holder, outer.parent)
        self.section = number if outer is None or name not in _WITHIN else outer.section


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in page order, character references decoded and white space collapsed.

    An article or main element ends the boilerplate marks around it, and a form
    is no mark by itself: both may wrap the whole page. Nor is a header within an
    article, which holds its headline. Blocks under more such wrappers than the
    page's text are boilerplate, as teasers in a sidebar are.
    """
    blocks, parts, linked = [], [], 0
    stack, number, links = [_Element("", 0, None)], 0, 0
    opened: Counter[str] = Counter()
    wrapped: list[tuple[Block, int]] = []
    words_within: dict[int, int] = {0: 0}

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            within = stack[-1]
            is_linked, heading, item = 2 * linked > len(text), within.holder in _HEADINGS, within.holder in _LISTS
            # Headings and items of text are siblings of the paragraphs around the heading or list.
            parent = within.section if (heading or item) and not is_linked else within.parent
            words = text.count(" ") + 1
            odds = _BASE + _WORDS * math.log(1 + words) + _LINKS * min(1.0, linked / len(text))
            odds += _INSIDE_CONTENT * within.content + _INSIDE_BOILERPLATE * within.boilerplate
            blocks.append(Block(text, odds, parent, is_linked, heading, item))
            if not within.boilerplate:
                wrapped.append((blocks[-1], within.wrappers))
                if odds > 0:
                    words_within[within.wrappers] = words_within.get(within.wrappers, 0) + words
        parts.clear()
        linked = 0

    for text, token in _tokens(page):
        if text:
            parts.append(text)
            linked += len(text) if links and token else 0
        if not token or not token[3]:
            continue
        name = token[3].lower()
        if name not in _INLINE:
            close_block()
        elif name in _SPACED:
            parts.append(" ")
        if token[2]:
            while opened[name]:
                closed = stack.pop().name
                opened[closed] -= 1
                links -= closed == "a"
                if closed == name:
                    break
        elif name not in _VOID and not (token[4].endswith("/") and not _SLASH_IN_VALUE.search(token[4])):
            number += 1
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])) if "=" in token[4] else ""
            element = _Element(name, number, stack[-1])
            if name not in _WHOLE_PAGE:
                named_content = bool(names and _CONTENT_NAMES.search(names))
                if name == "header" and element.article:
                    marked = bool(_BOILERPLATE_NAMES.search(_HEADER_NAME.sub(" ", names)))
                else:
                    marked = name in _BOILERPLATE_TAGS or bool(names and _BOILERPLATE_NAMES.search(names))
                if name in _CONTENT_TAGS:
                    element.wrappers, element.boilerplate = element.wrappers + element.boilerplate, False
                    element.article = name == "article"
                    marked = marked and name == "article" and not named_content
                elif name == "form" and not element.boilerplate:
                    element.wrappers, marked = element.wrappers + 1, False
                element.content = element.content or name in _CONTENT_TAGS or named_content
                element.boilerplate = element.boilerplate or marked
            stack.append(element)
            opened[name] += 1
            links += name == "a"
    close_block()
    # The fewest wrappers that hold a fair part of the text.
    usual = min(n for n, words in words_within.items() if words >= _FAIR_PART * max(words_within.values()))
    for block, wrappers in wrapped:
        block.odds += _INSIDE_BOILERPLATE * (wrappers > usual)
    # A heading goes with what is below it, so one above links or above nothing gets no help.
    text_below = False
    for block, wrappers in reversed(wrapped):
        if wrappers > usual:
            continue
        if block.heading and text_below and not block.linked:
            block.odds = max(block.odds, _HEADING)
        elif block.item and not block.linked:
            block.odds = max(block.odds, _ITEM)
        if not block.heading:
            text_below = not block.linked
    return blocks


# Capacities below this are rounding errors.
_NOTHING = 1e-12


def _source_side(nodes: list[int], odds: list[float], room: list[dict[int, float]]) -> set[int]:
    """Those of the connected ``nodes`` that the source still reaches under a maximum flow.

    Each pass measures every node's distance from the nodes with supply left and
    fills all paths that lead away from them, so the shortest open path grows
    from pass to pass.
    """
    supply = {i: odds[i] for i in nodes if odds[i] > _NOTHING}
    demand = {i: -odds[i] for i in nodes if odds[i] < -_NOTHING}
    while True:
        distance = {i: 0 for i, s in supply.items() if s > _NOTHING}
        queue, open_path = deque(distance), False
        while queue:
            a = queue.popleft()
            open_path = open_path or demand.get(a, 0.0) > _NOTHING
            for b, capacity in room[a].items():
                if capacity > _NOTHING and b not in distance:
                    distance[b] = distance[a] + 1
                    queue.append(b)
        if not open_path:
            return set(distance)
        onward: dict[int, list[int]] = {}
        for source in [i for i, d in distance.items() if d == 0]:
            path = [source]
            while path and supply[source] > _NOTHING:
                a = path[-1]
                if demand.get(a, 0.0) > _NOTHING:
                    steps = list(zip(path, path[1:]))
                    flow = min(supply[source], demand[a], *(room[x][y] for x, y in steps))
                    supply[source] -= flow
                    demand[a] -= flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    # Go on from the first step that is full now.
                    full = next((k for k, (x, y) in enumerate(steps) if room[x][y] <= _NOTHING), len(steps))
                    del path[full + 1 :]
                    continue
                if a not in onward:
                    onward[a] = [b for b in room[a] if distance.get(b, 0) == distance[a] + 1]
                while onward[a] and room[a][onward[a][-1]] <= _NOTHING:
                    onward[a].pop()
                if onward[a]:
                    path.append(onward[a][-1])
                else:
                    path.pop()
                    if path:
                        onward[path[-1]].pop()


def content_side(odds: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    Positive odds are a node's capacity from the source, negative ones its
    capacity to the sink, and ``edges`` connect nodes in both directions.
    A node whose own capacity outweighs all its edges is on that side in any
    minimum cut; its edges then count for its neighbours' own capacities, which
    may settle them too. What is left falls into short pieces, and a maximum flow
    through each finds its cut: what the source still reaches is content.
    """
    odds = list(odds)
    room: list[dict[int, float]] = [{} for _ in odds]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    side: list[bool | None] = [None] * len(odds)
    waiting = deque(range(len(odds)))
    while waiting:
        i = waiting.popleft()
        held = sum(room[i].values())
        if side[i] is None and (odds[i] > held + _NOTHING or -odds[i] >= held - _NOTHING):
            side[i] = odds[i] > held + _NOTHING
            for j, capacity in room[i].items():
                odds[j] += capacity if side[i] else -capacity
                del room[j][i]
                waiting.append(j)
            room[i].clear()
    for i in range(len(odds)):
        if side[i] is None:
            piece, side[i] = [i], False
            for a in piece:
                for b in room[a]:
                    if side[b] is None:
                        side[b] = False
                        piece.append(b)
            for a in _source_side(piece, odds, room):
                side[a] = True
    return side


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty when there are none or the page is null."""
    blocks = page_blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = _NEXT
        if (sibling := last_of.get(block.parent)) is not None:
            other = blocks[sibling]
            belongs = (block.item or other.item or other.heading) and not (block.linked or other.linked)
            edges[sibling, i] = edges.get((sibling, i), 0.0) + _SIBLING + _BELONGS * belongs
        last_of[block.parent] = i
    sides = content_side([b.odds for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, sides) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of each page's ``html``, in place of ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts
    and markup are left out. Blocks keep page order, one per line. A null or
    empty page has an empty text. A column ``text`` is replaced, and all others
    are kept.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sources in text_groups(batch, "html"):
                texts = pa.array([main_text(page) for page in sources], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, texts], [*kept, "text"])

    return pages.select(*kept, "html").mapInArrow(extracted, pages.select(*kept).schema.add("text", "string"))
