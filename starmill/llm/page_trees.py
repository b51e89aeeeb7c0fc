"""Parse a web page into a tree of block elements and their text blocks. Malformed markup never raises.

A node is identified by a hash of its site and path, so a site's trees can be merged by grouping on that key.
Sibling paragraphs, headings and list items with the same signature share one node; other elements are numbered.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags, grouped by their role in content extraction.
TEXT_TAGS = frozenset(
    "address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
CELL_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTAINER_TAGS = frozenset(
    "article center details div fieldset form hgroup main section summary table".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# ARIA roles and class or id keywords that indicate boilerplate rather than main content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# How strongly the markup indicates that a subtree is boilerplate.
NO_CUE, WEAK_CUE, STRONG_CUE = range(3)

_BLOCK_TAGS = TEXT_TAGS | CELL_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*_HEADING_TAGS, "p"), _HEADING_TAGS),
}
# Classes and ids in which a boilerplate keyword describes the article or its surrounding layout.
_NON_BOILERPLATE_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*header|\b(?:has|with|no|category|tag)[-_]\S+",
    re.I,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# HTMLParser raises on unknown marked sections and on numeric character references with thousands of digits.
_UNPARSABLE = re.compile(r"(?<=<!)\[|(?<=&#[0-9]{16})[0-9]+")
# Terminates a comment, quoted attribute or tag left open by truncation. After a complete page it is just a comment.
_SENTINEL_MARKUP = """<!--"'-->"""


@dataclass(eq=False, slots=True)
class Node:
    """``name`` hashes the path with each element's index among same-signature siblings; ``family`` omits the last index."""

    name: int
    family: int
    parent: "Node | None"
    tag: str
    cue: int = NO_CUE
    # Child signatures in order, with consecutive duplicates collapsed.
    style: list[str] = field(default_factory=list)
    children_by_look: dict[str, int] = field(default_factory=dict)


class TextBlock(NamedTuple):
    node: Node
    text: str
    link_chars: int


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str, site: str) -> tuple[list[Node], list[TextBlock]]:
    """Return the root and all nodes with text in their subtree, parents first, and the text blocks in page order."""
    parser = _TreeBuilder(site)
    parser.feed(_UNPARSABLE.sub("", html) if "<![" in html or "&#" in html else html)
    parser.feed(_SENTINEL_MARKUP)
    parser.close()
    parser.end_block()
    used_nodes = {parser.root}
    for block in parser.blocks:
        node = block.node
        while node not in used_nodes:
            used_nodes.add(node)
            node = node.parent
    return [node for node in parser.nodes.values() if node in used_nodes], parser.blocks


@lru_cache(maxsize=4096)
def _classify_element(tag: str, classes: str, element_id: str) -> tuple[str, bool]:
    """Return an element's signature, without digits as they vary by page, and whether it has a boilerplate keyword."""
    selector = re.sub(r"\d+", "", f"{''.join(classes.split()[:1])}#{element_id}")
    words = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", _NON_BOILERPLATE_NAME.sub("", f"{classes} {element_id}")
    )
    return f"{tag}.{selector}", not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, words)
    )


class _OpenElement(NamedTuple):
    """An open element, with its nearest block element (itself or an ancestor) and that block's stack depth."""

    tag: str
    node: Node
    node_depth: int
    is_link: bool
    is_silent: bool


class _TreeBuilder(HTMLParser):
    def __init__(self, site: str):
        super().__init__()
        self.root = Node(hash_text(site), hash_text(site), None, "body")
        self.nodes = {self.root.name: self.root}
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("", self.root, 0, False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        top = self._stack[-1]
        if tag in _HEADING_TAGS and top.node.tag in _HEADING_TAGS:
            self._close_down_to(top.node_depth)
        elif self._open_tags[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._close_down_to(depth)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "p" and not top.is_silent:
            self.end_block()

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.is_silent:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if top.is_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).replace("\ufeff", "").split()):
                self.blocks.append(
                    TextBlock(
                        self._stack[-1].node, text, min(self._link_chars, len(text))
                    )
                )
            self._parts, self._link_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        # Heading ids are generated from the heading text, so they say nothing about the element's role.
        element_id = "" if tag in _HEADING_TAGS else attributes.get("id", "")
        signature, has_boilerplate_keyword = _classify_element(
            tag, attributes.get("class", ""), element_id
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        top = self._stack[-1]
        if tag in _BLOCK_TAGS and not (
            top.is_silent and any(map(self._open_tags.get, IGNORED_TAGS))
        ):
            self.end_block()
            while (
                top := self._stack[-1]
            ).node.tag == "p" or top.node.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(top.node_depth)
            node = self._child(
                top.node,
                tag,
                signature,
                self._cue(tag, attributes.get("role"), has_boilerplate_keyword),
            )
            element = _OpenElement(
                tag, node, len(self._stack), top.is_link, top.is_silent or is_hidden
            )
        else:
            is_link = top.is_link or (tag == "a" and "href" in attributes)
            # Inside a code block, a class such as "comment" is only syntax highlighting.
            is_boilerplate = has_boilerplate_keyword and not self._open_tags["pre"]
            skip_text = (
                top.is_silent or is_hidden or is_boilerplate or tag in IGNORED_TAGS
            )
            if not (is_link or skip_text or self._open_tags[tag]):
                # Formatting-only tags are not tracked, so they are harmless if left unclosed or spanning blocks.
                return
            element = _OpenElement(tag, top.node, top.node_depth, is_link, skip_text)
        self._stack.append(element)
        self._open_tags[tag] += 1

    def _cue(self, tag: str, role: str | None, has_boilerplate_keyword: bool) -> int:
        is_article_header = tag == "header" and (
            self._open_tags["article"] or self._open_tags["main"]
        )
        if role in BOILERPLATE_ROLES or (
            tag in BOILERPLATE_TAGS and not is_article_header
        ):
            return STRONG_CUE
        return WEAK_CUE if has_boilerplate_keyword or tag == "form" else NO_CUE

    def _child(self, parent: Node, tag: str, signature: str, cue: int) -> Node:
        signature = f"{signature}!{cue}"
        if parent.style[-1:] != [signature]:
            parent.style.append(signature)
        node_id = family_id = hash_text(signature, parent.name)
        if tag not in TEXT_TAGS:
            parent.children_by_look[signature] = sibling_index = (
                parent.children_by_look.get(signature, 0) + 1
            )
            node_id = hash_text(str(sibling_index), family_id)
        if node_id not in self.nodes:
            self.nodes[node_id] = Node(node_id, family_id, parent, tag, cue)
        return self.nodes[node_id]

    def _close_down_to(self, depth: int) -> None:
        if depth <= self._stack[-1].node_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1
