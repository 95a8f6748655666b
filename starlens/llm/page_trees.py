"""HTML pages as small trees of blocks, and their alignment by simple tree matching."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import count, takewhile
from math import isqrt

import numpy as np

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that run inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the first kind ends an open element of the second.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
# Open elements that shield what is outside them from such an end.
SHIELDS = frozenset("table ul ol dl div article section main aside nav header footer form blockquote".split())

# Elements, and words in class, id or role, that mark what surrounds an article.
ASIDE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words that may stand beside these in the name of such an element. Inside an article other words mean content:
# ``comment-list`` is a list of comments, ``share-price`` a price.
CONTAINER_NAMES = frozenset(
    "area bar block body box buttons container content form group icons inner item items links list panel post posts "
    "section slot text thread unit widget wrapper".split())
# Elements of running text, which belong to the article they stand in.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre".split())
# Elements that hold the page or its article, whatever their names.
HOLDERS = ARTICLE_TAGS | {"html", "body"}
# Deeper elements are taken as siblings in the tree, which bounds recursion; their tags stay nested.
MAX_DEPTH = 60
# Compared trees whose result is remembered; others are compared again when needed.
MAX_SIZES = 100_000


@dataclass
class Node:
    label: str
    aside: bool = False
    article: bool = False
    children: list[Node] = field(default_factory=list)
    number: int = -1
    parent: Node | None = field(default=None, repr=False, compare=False)
    named: bool = False  # surroundings by its names or as a form, unless it holds the article
    story: Node | None = field(default=None, repr=False, compare=False)  # the nearest article around it


@dataclass
class Page:
    root: Node
    title: str
    blocks: list[tuple[Node, str]]  # in page order


def _names(attributes: str) -> list[set[str]]:
    """The words of each name in class, id and role."""
    found = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    split = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", found).lower().split()
    return [set(re.split(r"[^a-z]+", name)) for name in split]


def _names_surroundings(tag: str, names: list[set[str]], in_article: bool) -> bool:
    if not in_article:
        return any(name & ASIDE_NAMES for name in names)
    return tag not in TEXT_TAGS and any(name & ASIDE_NAMES and name <= ASIDE_NAMES | CONTAINER_NAMES | {""} for name in names)


def _enter(parent: Node, tag: str, attributes: str) -> Node:
    parts = _names(attributes)
    names = set().union(*parts)
    # A header inside an article holds its headline.
    aside = tag in ASIDE_TAGS and tag != "form" or tag == "header" and not parent.article
    named = tag not in HOLDERS and (tag == "form" or _names_surroundings(tag, parts, parent.article))
    article = tag in ARTICLE_TAGS or "main" in names
    node = Node(" ".join([tag, *sorted(names)]), parent.aside or aside, parent.article or article, parent=parent, named=named)
    node.story = node if article else parent.story
    return node


def _around(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _mark_named(page: Page, nodes: list[Node]) -> None:
    """Make named elements surroundings, except those around the article.

    The article is the longest one in such elements if it is longer than all text outside them. A page without
    articles that has no text outside them is in a form as a whole, so its forms are not surroundings.
    """
    hidden: set[int] = set()
    for node in nodes:
        if node.named or id(node.parent) in hidden:
            hidden.add(id(node))
    if not hidden:
        return
    outside, stories = 0, {}
    for node, text in page.blocks:
        if node.aside:
            continue
        if id(node) not in hidden:
            outside += len(text)
        elif node.story:
            length, _ = stories.get(id(node.story), (0, None))
            stories[id(node.story)] = length + len(text), node.story
    length, story = max(stories.values(), key=lambda s: s[0], default=(0, None))
    if length > outside:
        for node in _around(story):
            node.named = False
    elif not outside and not any(node.article for node in nodes):
        for node in nodes:
            node.named = node.named and not node.label.startswith("form")
    for node in nodes:
        node.aside = node.aside or node.named or node.parent.aside


def parse_page(html: str) -> Page:
    """Blocks of text with the element each stands in; broken markup is read as browsers would."""
    root = Node("")
    stack, tags = [root], [""]
    pieces: list[str] = []
    page = Page(root, "", [])
    nodes: list[Node] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and tags[-1] == "title":
            page.title = page.title or text
        elif text:
            page.blocks.append((stack[-1], text))

    at = 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            pieces.append(html[at:mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            pieces.append(" ")
            continue
        close_block()
        if mark["end"]:
            if tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                del tags[depth:], stack[depth:]
            continue
        if tag in ENDS:
            depth = len(tags) - 1
            while depth and tags[depth] not in ENDS[tag] and tags[depth] not in SHIELDS:
                depth -= 1
            if tags[depth] in ENDS[tag]:
                del tags[depth:], stack[depth:]
        node = _enter(stack[-1], tag, mark["attributes"])
        stack[min(len(stack), MAX_DEPTH) - 1].children.append(node)
        stack.append(node)
        tags.append(tag)
        nodes.append(node)
    pieces.append(html[at:])
    close_block()
    _mark_named(page, nodes)
    return page


def outline(node: Node) -> str:
    """The tree's labels as text: ``label(child,child)``."""
    inside = ",".join(map(outline, node.children))
    return f"{node.label}({inside})" if inside else node.label


@lru_cache(maxsize=256)
def read_outline(text: str) -> Node:
    """The tree of an outline, its nodes numbered in order."""
    numbers = count()
    root = Node("", number=next(numbers))
    stack = [root]
    for label, mark in re.findall(r"([^(),]*)([(),]|\Z)", text):
        if label:
            stack[-1].children.append(Node(label, number=next(numbers)))
        if mark == "(":
            stack.append(stack[-1].children[-1] if stack[-1].children else stack[-1])
        elif mark == ")":
            stack.pop()
    return root


class _Matching:
    """Largest matchings of trees that keep order and levels (simple tree matching).

    Trees of the same shape count as one, so long lists of like elements take little work.
    """

    def __init__(self) -> None:
        self.shapes: dict[tuple, int] = {}
        self.parts: list[tuple] = []
        self.of_node: dict[int, int] = {}
        self.size = lru_cache(maxsize=MAX_SIZES)(self._size)

    def shape(self, node: Node) -> int:
        """Number of the tree's shape: its label and the shapes of its children."""
        if id(node) not in self.of_node:
            parts = node.label, tuple(map(self.shape, node.children))
            if parts not in self.shapes:
                self.shapes[parts] = len(self.parts)
                self.parts.append(parts)
            self.of_node[id(node)] = self.shapes[parts]
        return self.of_node[id(node)]

    def _size(self, a: int, b: int) -> int:
        """Nodes in the largest matching of two shapes."""
        (label, left), (other, right) = self.parts[a], self.parts[b]
        if label != other:
            return 0
        if not left or not right:
            return 1
        for row in self.rows(left, right):
            pass
        return 1 + int(row[-1])

    def rows(self, left: Sequence[int], right: Sequence[int], row: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """For each beginning of ``left``: the nodes it matches in every beginning of ``right``; ``row`` is the first."""
        shapes, places = np.unique(right, return_inverse=True)
        shapes = shapes.tolist()
        row = np.zeros(len(right) + 1, np.int32) if row is None else row
        yield row
        for a in left:
            gains = np.array([self.size(a, b) for b in shapes], np.int32)[places]
            above, row = row, np.zeros_like(row)
            np.maximum.accumulate(np.maximum(above[1:], above[:-1] + gains), out=row[1:])
            yield row

    def pairs(self, left: list[Node], right: list[Node]) -> Iterator[tuple[Node, Node]]:
        """The matched nodes of two lists, from the last.

        A few of the rows are kept and those between them worked out again, so memory doesn't grow with the
        product of the lengths.
        """
        a, b = [list(map(self.shape, nodes)) for nodes in (left, right)]
        step = isqrt(len(a)) + 1
        kept = [row for i, row in enumerate(self.rows(a, b)) if i % step == 0]
        j = len(b)
        for start in reversed(range(0, len(a), step)):
            table = list(self.rows(a[start:start + step], b, kept[start // step]))
            i = len(table) - 1
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    yield left[start + i], right[j]


def _alike(left: Iterable[Node], right: Iterable[Node]) -> int:
    """How many of the first nodes have the same labels."""
    return sum(1 for _ in takewhile(lambda pair: pair[0].label == pair[1].label, zip(left, right)))


def align(page: Node, model: Node) -> None:
    """Give the nodes of ``page`` the numbers of the nodes of ``model`` they match; others keep -1."""
    matching = _Matching()
    waiting = [(page, model)]
    while waiting:
        a, b = waiting.pop()
        a.number = b.number
        left, right = a.children, b.children
        if [x.label for x in left] == [x.label for x in right]:
            waiting += zip(left, right, strict=True)
            continue
        # Equal beginnings and ends match as they are, which leaves little of long pages.
        start = _alike(left, right)
        waiting += zip(left[:start], right[:start])
        left, right = left[start:], right[start:]
        end = _alike(reversed(left), reversed(right))
        waiting += zip(left[len(left) - end:], right[len(right) - end:])
        left, right = left[:len(left) - end], right[:len(right) - end]
        if left and right:
            waiting += matching.pairs(left, right)
