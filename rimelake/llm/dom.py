"""Parse HTML into a tree of block elements whose leaves hold consecutive text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

PROSE_TAG = "#prose"
# HTML tags grouped by their role in text extraction.
FLOW_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address".split()
)
CONTAINER_TAGS = set(
    "div section article main header hgroup center details summary fieldset"
    " table caption thead tbody tfoot tr td th".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video"
    " button select textarea".split()
)
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "navigation banner contentinfo complementary search dialog alert"
    " nav navbar menu breadcrumb breadcrumbs pagination header masthead footer sidebar widget"
    " cookie cookies consent notice popup modal newsletter subscribe share social related"
    " ad ads advert adverts advertisement promo sponsor sponsored comment comments replies".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)-\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
INCOMPLETE_MARKUP_PATTERN = re.compile("<[!/?A-Za-z]")
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
LAYOUT_TAGS = {"div", "section", "article", "form"}
LINK_LIST_TAGS = {"ul", "ol", "div", "section", "table"}
MAX_LINK_DENSITY = 0.75
# Text nested deeper than this is flattened into sibling nodes to bound the recursion depth.
MAX_DEPTH = 64


class BlockFingerprint(NamedTuple):
    """A text block's fingerprint for comparing pages; ``position`` is relative to the whole page."""

    key: int
    chars: int
    position: int


class Node:
    """An element with ``children``, or a prose leaf with text ``blocks``."""

    def __init__(self, tag: str, label: str = "", is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.label = label or tag
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[str] = []
        self.marks: list[BlockFingerprint] = []
        # Shared by siblings with the same label; derived from their location and count.
        self.group_key = 0
        self.chars = self.link_chars = 0
        self.landmarks = {tag} & {"h1", "article", "main"}
        # Landmarks inside descendants that may still be removed as boilerplate.
        self.doubtful_landmarks: set[str] = set()

    def leaves(self) -> Iterator[Node]:
        if self.tag == PROSE_TAG:
            yield self
        for child in self.children:
            yield from child.leaves()

    def add_blocks(self, blocks: list[str]) -> None:
        if not self.children or self.children[-1].tag != PROSE_TAG:
            self.children.append(Node(PROSE_TAG))
        self.children[-1].blocks += blocks


def parse(html: str) -> Node:
    """Parse HTML into a tree, dropping scripts, hidden elements and those marked as boilerplate."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but some versions of HTMLParser reject them.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    if not INCOMPLETE_MARKUP_PATTERN.match(builder.rawdata):
        builder.close()
    root = builder.finish()
    _remove_boilerplate(root, root.chars)
    return root


def _remove_boilerplate(node: Node, page_chars: int) -> None:
    """Recursively remove boilerplate nodes, unless they hold most of the page's text.

    An element with the headline and most of the text is a content wrapper, regardless of its markup.
    """
    node.children = [
        c for c in node.children if not c.is_furniture or 2 * c.chars > page_chars
    ]
    for child in node.children:
        _remove_boilerplate(child, page_chars)
        node.landmarks |= child.landmarks


def _make_paragraph(element: Node, leaf: Node) -> Node:
    """Wrap a prose leaf in a paragraph with its element's label, separating it from adjacent leaves."""
    paragraph = Node("p", element.label)
    paragraph.children.append(leaf)
    return paragraph


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Node("body")]
        self.pending: list[list[str]] = [[]]
        self.open_tags: Counter[str] = Counter()
        self.in_link = False

    def finish(self) -> Node:
        while len(self.path) > 1:
            self._close()
        self._end_block()
        return self.path[0]

    def handle_data(self, data: str) -> None:
        self.pending[-1].append(data)
        if self.in_link:
            self.path[-1].link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return self.handle_endtag(tag)
        attr_map = {name: value or "" for name, value in attrs}
        tokens = self._names(attr_map)
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        is_boilerplate = self._is_furniture(tag, tokens, attr_map)
        if tag == "a":
            self.in_link = "href" in attr_map
        if is_block or tag in BOILERPLATE_TAGS:
            while self.path[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            self._end_block()
        if is_block or is_boilerplate or self.open_tags[tag]:
            node = Node(tag, " ".join([tag, *tokens[:2]]), is_boilerplate)
            if attr_map.get("role") == "main":
                node.landmarks.add("main")
            self.path.append(node)
            self.pending.append([])
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "br":
            self.pending[-1].append(" ")
        elif tag in ("p", "hr"):
            self._end_block()

    @staticmethod
    def _names(attr_map: dict[str, str]) -> list[str]:
        attr_text = " ".join(
            attr_map[name] for name in ("role", "class", "id") if name in attr_map
        )
        return [
            part.lower()
            for part in NAME_PART_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        ]

    def _is_furniture(
        self, tag: str, tokens: list[str], attr_map: dict[str, str]
    ) -> bool:
        if (
            tag in NON_TEXT_TAGS
            or "hidden" in attr_map
            or HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        ):
            return True
        # Skip keyword matching for headings, whose ids repeat the heading text.
        is_heading = tag in FLOW_TAGS and tag.startswith("h")
        signals = ({tag} & BOILERPLATE_TAGS) | BOILERPLATE_KEYWORDS.intersection(
            () if is_heading else tokens
        )
        # An article's own header contains its headline, so it is not boilerplate.
        if self.open_tags["article"] or self.open_tags["main"]:
            signals.discard("header")
        return bool(signals)

    def _end_block(self) -> None:
        if block := " ".join("".join(self.pending[-1]).split()):
            self.path[-1].add_blocks([block])
            self.path[-1].chars += len(block)
        self.pending[-1].clear()

    def _close(self) -> str:
        self._end_block()
        self.pending.pop()
        node, self.in_link = self.path.pop(), False
        self.open_tags[node.tag] -= 1
        is_link_list = (
            node.tag in LINK_LIST_TAGS
            and node.link_chars > MAX_LINK_DENSITY * node.chars
        )
        landmarks = node.landmarks | node.doubtful_landmarks
        may_be_wrapper = "main" in landmarks or (
            "h1" in landmarks and node.tag in LAYOUT_TAGS
        )
        if node.chars and (may_be_wrapper or not (node.is_furniture or is_link_list)):
            self._attach(node, self.path[-1])
        return node.tag

    def _attach(self, node: Node, parent: Node) -> None:
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.doubtful_landmarks |= node.doubtful_landmarks
        if node.is_furniture:
            parent.doubtful_landmarks |= node.landmarks
        else:
            parent.landmarks |= node.landmarks
        is_plain_prose = node.label in FLOW_TAGS and all(
            child.tag == PROSE_TAG for child in node.children
        )
        if is_plain_prose:
            parent.add_blocks(
                [block for leaf in node.leaves() for block in leaf.blocks]
            )
        elif len(self.path) > MAX_DEPTH:
            parent.children += [
                _make_paragraph(node, c) if c.tag == PROSE_TAG else c
                for c in node.children
            ]
        else:
            parent.children.append(node)
