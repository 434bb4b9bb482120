"""Parse a batch of web pages into a forest of block and text nodes, and extract node features."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from eventmill.llm.words import lengths_to_offsets

# HTML void elements, and elements whose content is not rendered as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Block-level elements, grouped by their role in a page.
ROLES = {
    "division": "address center details dialog div fieldset hgroup legend section summary",
    "landmark": "article aside footer form header main menu nav",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "excerpt": "blockquote figcaption figure pre",
}
ROLE_BY_TAG = {
    tag: role_id for role_id, tags in enumerate(ROLES.values()) for tag in tags.split()
}
# Open elements that a start tag implicitly closes. Every block also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tag names and keywords in class, id and role attributes that hint at a page section.
HINTS = {
    "article": "article",
    "content": "body content entry main post prose story text",
    "header": "head header logo masthead top topbar",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social "
    "teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice "
    "paywall popup",
    "advert": "ad ads advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion feedback replies reply responses thread",
}
HINT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
CONTENT_HINTS = HINT_BY_WORD["article"] | HINT_BY_WORD["content"]
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A block element, or a text run directly inside one. Only text runs have nonzero ``chars``."""

    parent: int
    root: int
    depth: int
    role: int
    hints: int  # bitmask of this node's hints
    outer_hints: int  # bitmask of all its ancestors' hints
    aside: int  # nearest ancestor-or-self with a boilerplate hint, otherwise the root
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    inline_tags: int = 0
    is_title: bool = False


@dataclass(frozen=True)
class Forest:
    """The nodes of all pages in document order. Each field of ``nodes`` is an array."""

    nodes: Node
    texts: list[str]
    ends: np.ndarray  # exclusive end index of each node's subtree
    roots: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse full pages without recursion, tolerating malformed or deeply nested HTML."""
        builder = _DomBuilder()
        roots = np.array([builder.add_page(html) for html in pages], np.intp)
        fields = np.array(builder.nodes, np.int64).reshape(-1, len(Node._fields))
        return cls(
            Node(*fields.T.copy()),
            builder.texts,
            np.array(builder.ends, np.intp),
            roots,
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        nodes = self.nodes
        subtree_sums = self.subtree_sums
        is_text = nodes.chars > 0
        parent = nodes.parent
        root = nodes.root
        chars = subtree_sums(nodes.chars)
        blocks = subtree_sums(is_text)
        size = np.maximum(chars, 1)
        page_size = np.maximum(chars[root], 1)
        link_density = subtree_sums(nodes.link_chars) / size
        is_headline = is_text & (nodes.role == ROLE_BY_TAG["h1"])
        is_article = ~is_text & (nodes.hints & HINT_BY_WORD["article"] > 0)
        landmarks = [
            subtree_sums(flag) > 0 for flag in (nodes.is_title, is_headline, is_article)
        ]
        chars_before = lengths_to_offsets(nodes.chars)
        titles_before = lengths_to_offsets(nodes.is_title)
        sibling_counts = np.bincount(parent, minlength=len(parent))[parent]
        sibling_group = parent * len(ROLES) + nodes.role
        group_chars = np.bincount(sibling_group, chars * (nodes.depth > 0))[
            sibling_group
        ]
        in_boilerplate = nodes.aside != root
        density = [
            chars,
            blocks,
            chars / page_size,
            chars / np.maximum(blocks, 1),
            chars / (subtree_sums(nodes.inline_tags + ~is_text) + 1),
            subtree_sums(nodes.stops) / size,
            link_density,
            subtree_sums(nodes.chars * (nodes.role == ROLE_BY_TAG["p"])) / size,
            subtree_sums(nodes.chars * in_boilerplate) / size,
        ]
        attributes = [
            *(nodes.hints >> bit & 1 for bit in range(len(HINTS))),
            *(nodes.outer_hints >> bit & 1 for bit in range(len(HINTS))),
            *(nodes.role == role for role in range(len(ROLES))),
            *(in_boilerplate & ~landmark[nodes.aside] for landmark in landmarks),
            in_boilerplate * chars[nodes.aside] / page_size,
            is_text,
        ]
        position = [
            nodes.depth,
            (chars_before[:-1] - chars_before[root]) / page_size,
            titles_before[:-1] > titles_before[root],
            *(
                flag[i]
                for flag in landmarks
                for i in (slice(None), parent, parent[parent], root)
            ),
        ]
        context = [
            sibling_counts,
            np.bincount(sibling_group)[sibling_group] / sibling_counts,
            group_chars / size[parent],
            chars / size[parent],
            link_density[parent],
            chars[parent] / page_size,
            chars[parent[parent]] / page_size,
        ]
        return np.array([*density, *attributes, *position, *context], np.float32)


class _OpenElement(NamedTuple):
    tag: str
    block: int  # index of the innermost block element, which may be this one
    is_block: bool
    in_link: bool
    unseen: bool


class _DomBuilder(HTMLParser):
    """HTML parser that accumulates nodes across pages."""

    def __init__(self):
        super().__init__()
        self.nodes: list[Node] = []
        self.texts: list[str] = []
        self.ends: list[int] = []

    def add_page(self, html: str) -> int:
        root = len(self.nodes)
        self._add(Node(root, root, 0, ROLE_BY_TAG["div"], 0, 0, root), "")
        self._open = [_OpenElement("", root, True, False, False)]
        self._depths_of = defaultdict(list, {"": [0]})
        self._title, self._run, self._link_chars, self._inline_tags = "", [], 0, 0
        self.reset()
        # The parser rejects unknown marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!x["))
        self.close()
        self._close_from(0)
        return root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_run()
            return
        is_block = tag in ROLE_BY_TAG and not self._open[-1].unseen
        if is_block:
            for end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_if_innermost(end_tag)
        parent = self._open[-1]
        hints = HINT_BY_WORD.get(tag, 0)
        is_hidden = tag in NON_CONTENT_TAGS
        for name, value in attrs:
            if is_block and name in ("class", "id", "role", "itemprop") and value:
                hints |= _attribute_hints(value)
            elif name == "hidden" or (
                name == "style" and INVISIBLE_STYLE.search(value or "")
            ):
                is_hidden = tag not in ("html", "body")
        block = self._add_block(tag, hints) if is_block else parent.block
        self._inline_tags += not is_block
        self._depths_of[tag].append(len(self._open))
        in_link = parent.in_link or tag == "a"
        self._open.append(
            _OpenElement(tag, block, is_block, in_link, parent.unseen or is_hidden)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in ROLE_BY_TAG and self._depths_of[tag]:
            self._close_from(self._depths_of[tag][-1])
        else:
            self._close_if_innermost(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self._title = self._title or " ".join(data.split())
        elif not element.unseen:
            self._run.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def _add(self, node: Node, text: str) -> None:
        self.nodes.append(node)
        self.texts.append(text)
        self.ends.append(len(self.nodes))

    def _add_block(self, tag: str, hints: int) -> int:
        self._end_run()
        parent_index = self._open[-1].block
        index = len(self.nodes)
        parent = self.nodes[parent_index]
        aside = index if hints & ~CONTENT_HINTS else parent.aside
        outer_hints = parent.hints | parent.outer_hints
        node = Node(
            parent_index,
            parent.root,
            parent.depth + 1,
            ROLE_BY_TAG[tag],
            hints,
            outer_hints,
            aside,
        )
        self._add(node, "")
        return index

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._open[-1].block
            _, root, depth, role, hints, outer_hints, aside, *_ = self.nodes[parent]
            is_heading = role in (ROLE_BY_TAG["h1"], ROLE_BY_TAG["h2"])
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                text.count(".") + text.count(","),
            )
            context = parent, root, depth + 1, role, hints, hints | outer_hints, aside
            is_title = is_heading and self._title.startswith(text)
            self._add(Node(*context, *counts, self._inline_tags, is_title), text)
        self._run, self._link_chars, self._inline_tags = [], 0, 0

    def _close_if_innermost(self, tag: str) -> None:
        """Close an open element, unless a block nested inside it is still open."""
        depths = self._depths_of[tag]
        if depths and self._open[depths[-1]].block == self._open[-1].block:
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].is_block:
                self._end_run()
                self.ends[self._open[-1].block] = len(self.nodes)
            self._depths_of[self._open.pop().tag].pop()


@lru_cache(maxsize=4096)
def _attribute_hints(value: str) -> int:
    hints = 0
    for word in ATTRIBUTE_WORD.findall(value):
        hints |= HINT_BY_WORD.get(word.lower(), 0)
    return hints
