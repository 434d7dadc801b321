"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where many of
them are links, as in menus. A parent's score is the sum of its children's densities,
markup inside a paragraph apart, which favours the element that holds the article's paragraphs side by side. The text
comes from the highest-scoring subtree, and from headings and those elements next to the
path from it up to the body that are at least as dense as the thinnest element on the
path. Article and main elements count like any other, since teasers are often articles
too; they only decide between equal scores.

Elements that are no article text by their tag, role or class name are left out first,
however long they are: comments and related posts often outweigh the story. Such a name may
also belong to a wrapper around the page. That shows by what is left without the element:
next to nothing. Comments, footers, advertisements and cookie notices count as wrappers
only if the page's article, main element or title is inside them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Markup inside a paragraph, which makes the paragraph no holder of others.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that end where another of these starts in the same parent.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"tr", "td", "th", "thead"}, "option": {"option"},
}
HOLDERS = frozenset("ul ol menu dl table".split())  # their items do not end an outer item
# Never text of the page: what is not shown as such, and the controls of forms.
UNREAD_TAGS = frozenset(
    "head script style noscript template button select datalist textarea label iframe object svg canvas audio video".split()
)
DROPPED_TAGS = frozenset("nav aside footer dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
DROPPED_NAMES = frozenset(
    "promo promotion banner notice notices alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar side aside widget header masthead discussion replies share sharing social related recommended newsletter "
    "subscribe subscription signup login search pagination pager toolbar skip".split()
)
# Names that hardly ever stand for a wrapper around the story.
STRICT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored comment comments disqus respond cookie cookies "
    "consent gdpr footer".split()
)
# Words that may stand beside these in a class name, as in "site-header" or "related-posts".
BESIDE = frozenset(
    "area articles bar block box button buttons container form group inner item items link links list main outer page "
    "panel posts primary secondary section site slot stories top bottom wrap wrapper".split()
)
# Why an element is left out: by a name that wrappers have too, by one that they hardly
# ever have, or because it is never read.
LOOSE, STRICT, UNREAD = 1, 2, 3
# Characters outside links, such as a copyright line, that may stand beside a wrapper.
BESIDE_WRAPPER = 40


class Node:
    """An element, or a text with tag ``""``."""

    __slots__ = ("tag", "children", "parent", "text", "chars", "tags", "link_chars", "link_tags", "density", "dropped", "plain", "in_story", "has_story", "in_link")

    def __init__(self, tag: str, parent: Node | None, text: str = ""):
        self.tag, self.parent, self.text, self.children = tag, parent, text, []
        self.dropped, self.density = 0, 0.0  # dropped: LOOSE, STRICT or UNREAD, 0 if it stays
        self.chars = self.tags = self.link_chars = self.link_tags = self.plain = 0
        self.in_story = tag in ("article", "main") or (parent is not None and parent.in_story)
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.has_story = False


@lru_cache(maxsize=10_000)
def _names(value: str) -> frozenset[str]:
    """Names in a class or id by which elements are dropped. A class counts as a whole:
    "no-sidebar" is no sidebar."""
    found = set()
    for name in value.split():
        # Words are parted at punctuation and where capitals begin.
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words <= DROPPED_NAMES | STRICT_NAMES | BESIDE:
            found |= words - BESIDE
    return frozenset(found)


def _dropped(tag: str, attributes: dict[str, str | None], in_story: bool) -> int:
    """LOOSE, STRICT or UNREAD for an element to leave out, else 0."""
    if tag in UNREAD_TAGS:
        return UNREAD
    names = frozenset()
    if tag not in ("html", "body", "article", "main"):
        names = _names(attributes.get("class") or "") | _names(attributes.get("id") or "")
    if tag in DROPPED_TAGS or attributes.get("role") in DROPPED_ROLES or names & STRICT_NAMES:
        return STRICT
    if (tag == "header" and not in_story) or names - ({"header"} if in_story else set()):
        return LOOSE
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return LOOSE
    return 0


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end("p", BLOCKS - {"p"})
        if tag in CLOSES:
            self._end_any(CLOSES[tag])
        node = Node(tag, self.at)
        node.dropped = _dropped(tag, dict(attrs), self.at.in_story)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, frozenset({"article", "body", "td", "th"}) - {tag} if tag not in BLOCKS else frozenset())

    def handle_data(self, data: str) -> None:
        self.at.children.append(Node("", self.at, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` are comments up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def _end(self, tag: str, stops: frozenset[str]) -> None:
        """Closes the innermost open ``tag``, unless an element in ``stops`` stands between."""
        node = self.at
        while node.parent and node.tag != tag and node.tag not in stops:
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent

    def _end_any(self, tags: set[str]) -> None:
        node, outermost = self.at, None
        while node.parent and node.tag not in HOLDERS:
            outermost = node if node.tag in tags else outermost
            node = node.parent
        if outermost:
            self.at = outermost.parent


def _ordered(root: Node, most: int = 0) -> list[Node]:
    """All elements and texts below ``root``, parents first, without those dropped for a
    reason above ``most``."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.dropped <= most:
            found.append(node)
            waiting.extend(reversed(node.children))
    return found


def _keep_wrappers(body: Node) -> None:
    """Keeps dropped elements without which next to nothing would be left to read."""
    nodes = _ordered(body, STRICT)
    for node in reversed(nodes):
        if node.text:
            node.chars = node.plain = len("".join(node.text.split()))
        elif node.tag == "a":
            node.plain = 0
        node.has_story |= node.tag in ("article", "main", "h1")
        if node is not body:
            node.parent.plain += node.plain
            node.parent.has_story |= node.has_story
    while True:
        kept = _ordered(body)
        left = sum(n.plain for n in kept if n.text and not n.in_link)
        outer = [c for n in kept for c in n.children if 0 < c.dropped < UNREAD and c.plain > left]
        outer = [n for n in outer if n.dropped == LOOSE or n.has_story]
        if left > BESIDE_WRAPPER or not outer or any(n.tag in ("article", "main") for n in kept):
            return
        max(outer, key=lambda n: (n.has_story, n.plain)).dropped = 0


def _measure(nodes: list[Node]) -> None:
    """Density of every element: characters per tag, adjusted for links. Texts have their characters."""
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            parent = node.parent
            parent.chars += node.chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.tag and node.chars:
            chars, tags, links = node.chars, max(node.tags, 1), max(node.link_chars, 1)
            base = math.log(chars * links / max(chars - node.link_chars, 1) + share * chars + math.e)
            adjusted = chars / links * tags / max(node.link_tags, 1)
            node.density = chars / tags * math.log(max(adjusted, 1) + 1) / math.log(base + 1)


def _chosen(body: Node, nodes: list[Node]) -> list[Node]:
    """Subtrees that hold the main text, in page order."""
    sums = lambda node: sum(c.density for c in node.children if c.tag not in INLINE and not c.dropped)
    elements = [n for n in nodes if n.tag and n.chars]
    if not elements:
        return [body]
    best = max([n for n in elements if n.children], key=lambda n: (sums(n), n.tag in ("article", "main"), n.chars))
    path, node = [best], best
    while node is not body and node.parent:
        node = node.parent
        path.append(node)
    least = min(n.density for n in path)
    on_path, found, waiting = set(map(id, path)), [], [body]
    while waiting:
        node = waiting.pop()
        if node is best or (
            id(node) not in on_path and not node.dropped and (node.density >= least or not node.tag or node.tag in HEADINGS)
        ):
            found.append(node)
        elif id(node) in on_path:
            waiting.extend(reversed(node.children))
    return found


def _blocks(roots: list[Node]) -> Iterator[str]:
    """Texts of the blocks below ``roots`` with single spaces, empty ones left out."""
    parts: list[str] = []
    for root in roots:
        waiting: list[Node | None] = [root]
        while waiting:
            node = waiting.pop()
            if node is not None and node.dropped:
                continue
            if node is None or node.tag in BLOCKS:
                if text := " ".join("".join(parts).split()):
                    yield text
                parts = []
            if node is None:
                continue
            parts.append(" " if node.tag == "br" else node.text)
            if node.tag in BLOCKS:
                waiting.append(None)
            waiting.extend(reversed(node.children))
    if text := " ".join("".join(parts).split()):
        yield text


def main_text(html: str) -> str:
    """Main text of one page, its blocks joined by line breaks; empty if it has none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    body = next((n for n in _ordered(tree.root, STRICT) if n.tag == "body"), tree.root)
    _keep_wrappers(body)
    nodes = _ordered(body)
    if not nodes:
        return ""
    outer, body.parent = body.parent, None
    _measure(nodes)
    body.parent = outer
    return "\n".join(_blocks(_chosen(body, nodes)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html or "") for html in batch["html"].to_pylist()], pa.string())
        yield batch.append_column("_text", texts)


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (html, ...) with ``_text``, each page's main text.

    Character references are decoded, white space inside a block becomes one space.
    Null and empty pages, and pages of nothing but menus and the like, give an empty
    text. Broken markup is read as far as it goes; whole pages are read at any length.
    Repeated rows stay, and other columns pass through, except that ``_text`` is replaced.
    """
    pages = pages.drop("_text")
    schema = pages.withColumn("_text", F.lit("")).schema
    for field in schema:
        field.nullable = True
    return pages.mapInArrow(_extract, schema)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, sf_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars")
    )
