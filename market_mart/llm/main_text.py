"""Main text of web pages by minimum-cut labelling of their blocks.

Each block of text is a node. A linear classifier's cost of calling it boilerplate or
content is its capacity from the source or to the sink; blocks that follow each other or
share a parent element are tied by smoothness edges. The minimum cut labels all blocks at once.
"""

import html
import math
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_mart.llm.batches import row_values

# A comment, or the beginning of a tag: slash and name. Both end with the page if nothing ends them before.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
TAG_MARKS = re.compile("[>\"']")
# Elements whose content is never part of the page's text: those that hold no markup, and those that
# do, which end with their parent element if they have no closing tag.
RAW = {"script", "style", "title", "iframe", "textarea"}
NESTING = {"noscript", "template", "svg", "select", "button", "object"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# Names that tell what a page's layout has or lacks, such as has-sidebar, and names of lists whose items are articles too.
LAYOUT_NAMES = re.compile(r"(?:^|[_-])(?:has|have|no|not|with|without|hide|show)[_-]", re.I)
THREAD_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
ADJACENT, SIBLING = 0.6, 0.6
# What blocks gain on a page without <main> or <article>: more than both ties to neighbours cost, so that
# short ones between menu and footer count as content unless something speaks against them.
UNDIVIDED = 1.6


def is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag or visibility marks all it holds as boilerplate."""
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and in_article)
    return not is_plain(tag, attributes) and bool(HIDDEN.search(attributes))


def is_plain(tag: str, attributes: str) -> bool:
    """Whether an element's attributes say nothing about what it holds."""
    return not attributes or tag in ("html", "body", "main", "article") or tag[0] == "h" and tag[1:].isdigit()


def boilerplate_name(tag: str, attributes: str) -> float:
    """1 for an element with a class, id or role of boilerplate, infinity for one of comments or related articles, else 0."""
    if is_plain(tag, attributes):
        return 0
    names = " ".join(n for m in NAMED.finditer(attributes) for n in m[1].strip("\"'").split() if not LAYOUT_NAMES.search(n))
    return math.inf if THREAD_NAMES.search(names) else int(bool(BOILERPLATE_NAMES.search(names)))


def tag_end(page: str, at: int, endless: set[int]) -> int:
    """Place of the ``>`` that ends a tag, or the page's length.

    One within quotes doesn't end it, unless the quotes leave the tag without an end.
    ``endless`` keeps the quotes that do, so that no part of a page is searched for each of its tags.
    """
    place, met = at, []
    while mark := TAG_MARKS.search(page, place):
        if mark[0] == ">":
            return mark.start()
        if mark.start() in endless:
            break
        met.append(mark.start())
        place = page.find(mark[0], mark.end()) + 1
        if not place:
            break
    endless.update(met)
    end = page.find(">", at)
    return end if end >= 0 else len(page)


def blocks(page: str) -> list[tuple[str, float, int]]:
    """The page's text blocks: text, classifier score (positive: content) and number of the parent element.

    A wrapper's name doesn't count for a <main> inside it, nor for an <article> unless
    another article of the page has fewer such wrappers, as beside a sidebar of teasers.
    """
    found, wrappers, parts, linked, divided, endless = [], [], [], 0, False, set()
    # Open elements: tag, number, inside <main> (1) or <article> (2), inside boilerplate, inside a link, wrappers named as boilerplate, skipped.
    stack, number, at = [("", 0, 0, False, False, 0, False)], 0, 0

    def flush():
        nonlocal parts, linked, divided
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, parent, article, boilerplate, _, named, _ = next(x for x in reversed(stack) if x[0] not in INLINE)
            score = -0.3 + min(2.0, len(text) / 100) + 0.5 * (text[-1] in ".!?:;\"'”»…") - 3.0 * min(1.0, linked / len(text))
            score += 3.5 * (article > 0) - 12.0 * (boilerplate or article < 2 and named > 0) - 3.0 * (text[0] == "©")
            divided |= article > 0 and not boilerplate
            found.append((text, score, parent))
            wrappers.append(named if article == 2 and not boilerplate else None)
        parts, linked = [], 0

    def add(text):
        nonlocal linked
        if not stack[-1][6]:
            parts.append(text)
            linked += len(text) * stack[-1][4]

    while tag := MARKUP.search(page, at):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        end = tag_end(page, at, endless)
        name, closing, attributes = tag[2].lower(), tag[1], page[at:end]
        at = end + 1
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE:
            flush()
        if closing:
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
        elif attributes.endswith("/") and (name == "svg" or stack[-1][6]):
            continue
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE and name not in NESTING and (open_p := next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)):
                if stack[open_p][0] == "p" or stack[open_p][0] == name == "li":
                    del stack[open_p:]
            _, _, article, boilerplate, link, named, skipped = stack[-1]
            number += 1
            marked = boilerplate_name(name, attributes)
            boilerplate = boilerplate or is_boilerplate(name, attributes, article > 0) or article == 2 and marked > 0
            named = 0 if name == "main" and article < 2 else named if article == 2 else named + marked
            article = max(article, {"main": 1, "article": 2}.get(name, 0))
            stack.append((name, number, article, boilerplate, link or name == "a", named, skipped or name in NESTING))
    if at < len(page):
        add(page[at:])
    flush()
    fewest = min((n for n in wrappers if n is not None and n < math.inf), default=0)
    gain = 0.0 if divided else UNDIVIDED
    return [(text, score + gain - 12.0 * (n is not None and n > fewest), parent) for (text, score, parent), n in zip(found, wrappers)]


def source_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut (Dinic's algorithm).

    A positive score is a capacity from the source, a negative one to the sink.
    """
    n = len(scores)
    source, sink = n, n + 1
    to, room, edges = [], [], [[] for _ in range(n + 2)]

    def tie(a, b, forth, back):
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for v, score in enumerate(scores):
        tie(*((source, v) if score > 0 else (v, sink)), abs(score), 0.0)
    for a, b, capacity in ties:
        tie(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            v = queue.popleft()
            for e in edges[v]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[v] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        following, path, v = [0] * (n + 2), [], source
        while True:
            if v == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, v = [], source
            while following[v] < len(edges[v]):
                e = edges[v][following[v]]
                if room[e] > 1e-9 and level[to[e]] == level[v] + 1:
                    break
                following[v] += 1
            if following[v] < len(edges[v]):
                path.append(edges[v][following[v]])
                v = to[path[-1]]
            elif path:
                v = to[path.pop() ^ 1]
                following[v] += 1
            else:
                break


def extract(page: str | None) -> str:
    """Content blocks of a page in order, joined by one space; empty for null, empty or text-free pages."""
    found = blocks(page or "")
    ties, last = [], {}
    for i, (_, _, parent) in enumerate(found):
        if i:
            ties.append((i - 1, i, ADJACENT))
        if parent in last:
            ties.append((last[parent], i, SIBLING))
        last[parent] = i
    content = source_side([score for _, score, _ in found], ties)
    return " ".join(text for (text, _, _), keep in zip(found, content) if keep)


def main_text(page: Column) -> Column:
    """Main text of a column of HTML."""

    @F.arrow_udf(T.StringType())
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((extract(p) for p in row_values(pages)), pa.string())

    return texts(page)
