"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into text blocks.  A small classifier states what it costs to call
a block content or boilerplate, from its surrounding elements, their names, its
links and its length.  Elements laid around the whole article, such as a page-wide
form, say nothing.  These costs are the capacities to the two terminals of a
graph; neighbouring blocks, and blocks close in the document tree, are joined by
edges that cost something to cut.  The minimum cut labels all blocks at once.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import read_corpus

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "svg", "iframe", "object", "math",
          "select", "textarea", "title", "head", "canvas", "video", "audio"}
#: Elements that run inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose content is plain characters up to their own closing tag.
RAW_TEXT = {"script", "style", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements and name parts that speak for or against content.
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "replies", "reply", "sidebar", "signup", "sponsored", "subscribe"}
#: Names that parts of an article bear too; the blocks around them may overrule these.
DOUBTFUL_NAMES = {"share", "sharing", "social", "toolbar", "widget"}
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
                    r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW_TEXT - {"script"}}
SCRIPT_MARK = re.compile(r"<!--(?!-?>)|-->|<(/?)script(?=[\s/>])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Names that say what an element holds or lacks, not what it is.
FEATURE = re.compile(r"(?:^|\s)(?:has|no|with|without)[-_]\S+")
WORD = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")

CLUE = 6.0
DOUBT = 0.4
NEIGHBOUR = 0.6
RELATED = 0.4


class Node:
    """An element with the evidence that it and its parents carry.

    ``size`` counts the characters outside links in the element, ``lead`` is 2 if it
    holds the page's main element, 1 if it holds an article or a top heading.
    """

    __slots__ = ("tag", "parent", "own", "clue", "article", "comments", "size", "lead")

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        self.tag, self.parent, self.size, self.clue = tag, parent, 0, 0.0
        self.article = tag in CONTENT_TAGS or (parent.article if parent else False)
        self.lead = 2 if tag == "main" else 1 if tag in ("article", "h1") else 0
        self.own, names = 0.0, set()
        if tag not in ("html", "body") and attributes:
            names = {w for found in NAMES.findall(attributes)
                     for w in WORD.findall(FEATURE.sub(" ", "".join(found).lower()))}
        self.comments = bool(names & COMMENT_NAMES)
        if tag in BOILERPLATE_TAGS and not (tag == "header" and parent and parent.article):
            self.own = -1.0
        elif tag in CONTENT_TAGS:
            self.own = 1.0
        elif names & BOILERPLATE_NAMES:
            self.own = -1.0
        elif names & DOUBTFUL_NAMES:
            self.own = -DOUBT
        elif names & CONTENT_NAMES:
            self.own = 1.0

    def is_frame(self, page_size: int) -> bool:
        """Whether the element is laid around the article, whatever its name says."""
        return (not self.comments and (self.tag == "form" or self.tag not in BOILERPLATE_TAGS)
                and (self.lead == 2 or self.lead == 1 and 2 * self.size > page_size))


def weigh(nodes: list[Node]) -> None:
    """Set the clue of every element; ``nodes`` lists parents before their children."""
    for node in reversed(nodes[1:]):
        node.parent.size += node.size
        node.parent.lead = max(node.parent.lead, node.lead)
    for node in nodes[1:]:
        own, above = node.own, node.parent.clue
        if own < 0 and node.is_frame(nodes[0].size):
            own = 0.0
        node.clue = min(own, above) if min(own, above) < 0 else max(own, above)


def raw_text_end(html: str, tag: str, start: int) -> int:
    """Where the closing tag of a raw-text element begins; the page's end if there is none.

    Inside a script, a comment may hold a script element of its own.
    """
    if tag != "script":
        end = RAW_END[tag].search(html, start)
        return end.start() if end else len(html)
    comment = inner = False
    for mark in SCRIPT_MARK.finditer(html, start):
        if mark[1] is None:
            comment, inner = mark[0] != "-->", inner and mark[0] != "-->"
        elif not mark[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return mark.start()
    return len(html)


def text_blocks(html: str) -> list[tuple[str, int, Node]]:
    """The page's blocks in order: text, characters inside links, innermost block element."""
    node = Node("html", "", None)
    nodes = [node]
    blocks, pieces, linked, links, at, hidden = [], [], 0, 0, 0, ""

    def close_block():
        nonlocal linked
        text = SPACE.sub(" ", "".join(pieces)).strip()
        if text:
            blocks.append((text, linked, node))
            node.size += max(len(text) - linked, 0)
        pieces.clear()
        linked = 0

    match = MARKUP.search(html)
    while match:
        if not hidden and match.start() > at:
            piece = unescape(html[at:match.start()])
            pieces.append(piece)
            linked += len(piece.strip()) if links else 0
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        raw = tag in RAW_TEXT and not closing and not match[3].endswith("/") and (
            not hidden or tag in ("script", "style"))
        following = MARKUP.search(html, raw_text_end(html, tag, at) if raw else at)
        if hidden:
            hidden = "" if closing and tag == hidden else hidden
        elif not tag:
            pass
        elif tag in HIDDEN and not closing:
            hidden = "" if tag == "head" or match[3].endswith("/") else tag
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            if tag == "br":
                pieces.append(" ")
        else:
            close_block()
            if closing:
                open_node = node
                while open_node.parent and open_node.tag != tag:
                    open_node = open_node.parent
                node = open_node.parent or node
            elif tag not in VOID:
                if node.tag == "p" or node.tag == tag == "li":
                    node = node.parent
                node = Node(tag, match[3], node)
                nodes.append(node)
                links = 0
        match = following
    if not hidden and at < len(html):
        pieces.append(unescape(html[at:]))
    close_block()
    weigh(nodes)
    return blocks


def costs(text: str, linked: int, node: Node) -> tuple[float, float]:
    """What it costs to call a block boilerplate, and to call it content."""
    odds = CLUE * node.clue + min(len(text), 400) / 200 - 4 * linked / len(text)
    odds += 0.5 * (text[-1] in ".!?…。") + (1 if node.tag in ("h1", "h2", "p") else 0) - 1
    return max(odds, 0.0), max(-odds, 0.0)


def minimum_cut(terminals: list[tuple[float, float]], edges: dict[tuple[int, int], float]
                ) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut.

    ``terminals`` holds each node's capacity from the source and to the sink,
    ``edges`` the capacity between two nodes in either direction.  Flow is sent
    along shortest paths until none is left.
    """
    spare = [a - b for a, b in terminals]
    around = [{} for _ in terminals]
    for (a, b), capacity in edges.items():
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    while True:
        via = {i: i for i, left in enumerate(spare) if left > 1e-9}
        queue, end = deque(via), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in around[a].items():
                if capacity > 1e-9 and b not in via:
                    via[b] = a
                    if spare[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in via for i in range(len(terminals))]
        path = [end]
        while via[path[-1]] != path[-1]:
            path.append(via[path[-1]])
        flow = min(-spare[end], spare[path[-1]],
                   *(around[a][b] for b, a in zip(path, path[1:])))
        spare[end] += flow
        spare[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            around[a][b] -= flow
            around[b][a] += flow


def main_text(html: str | None) -> str:
    """The content blocks of a page, one a line; empty if it has none."""
    blocks = text_blocks(html or "")
    group, groups, terminals = [], {}, []
    for text, linked, node in blocks:
        # Blocks under one parent with the same evidence are one node of the graph.
        holder = node.parent or node
        key = id(holder), node.clue
        if key not in groups:
            groups[key] = len(terminals), holder
            terminals.append([0.0, 0.0])
        number = groups[key][0]
        group.append(number)
        for side, cost in enumerate(costs(text, linked, node)):
            terminals[number][side] += cost
    edges = {}
    for a, b in zip(group, group[1:]):
        if a != b:
            edges[a, b] = edges.get((a, b), 0.0) + NEIGHBOUR
    latest = {}
    for number, holder in groups.values():
        above = id(holder.parent or holder)
        if above in latest:
            edges[latest[above], number] = edges.get((latest[above], number), 0.0) + RELATED
        latest[above] = latest[id(holder)] = number
    content = minimum_cut(terminals, edges)
    return "\n".join(text for (text, _, _), g in zip(blocks, group, strict=True) if content[g])


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with text, the main text of its column html.

    Null, empty and text-free pages give an empty text.  Character references
    are decoded, white space inside a block becomes one space, and blocks are
    joined by a line feed.  Each page is handled alone; an input column text is
    replaced.
    """
    pages = pages.drop("text")
    html = pages.columns.index("html")

    def run(batches):
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [main_text(x.as_py()) for x in part.column(html)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "text"])

    return pages.mapInArrow(run, pages.limit(0).withColumn("text", F.lit("")).schema)


def page_texts(spark, data_dir):
    """The main text of every page and its length in characters."""
    return extract(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
