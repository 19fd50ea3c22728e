"""Parse HTML into a simplified DOM tree of layout containers whose leaves are runs of text blocks.

Like a browser, the parser tolerates missing or unmatched end tags and markup inside scripts.
Elements whose tag, role or class marks them as non-content are dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_RUN = "#text"
# Containers nested deeper than this are flattened into their ancestor, keeping all their text.
MAX_DEPTH = 48

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?(.*?)(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Letters between digits, as in the generated class x9ad3f, do not count as a word.
NAME_WORD = re.compile(
    r"(?:[A-Z]|(?<![A-Za-z0-9]))[a-z]++(?![0-9]++[a-z])|[A-Z]{2,}(?![a-z])"
)
SERIAL_NUMBER = re.compile(r"[-_][0-9]++$")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by how the parser handles them.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside center details div dl fieldset footer form header main nav ol section".split()
)
CONTAINER_TAGS |= {"table", "td", "th", "ul"}
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS
BLOCK_TAGS |= set(
    "address blockquote br caption dd dt figcaption figure hr li p pre summary th tr".split()
)
NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_WORDS = set("article content entry main post story".split())
# A class that starts with one of these words describes the page, not the element.
MODIFIER_WORDS = set("category has no tag with".split())


@dataclass
class Node:
    """A container with ``children``, or a run of text ``blocks``. The root stores the page's title and headlines."""

    label: str
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    titles: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    has_headline: bool = False
    looks_like_furniture: bool = False

    @property
    def tag(self) -> str:
        """The element's tag name, without its class."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def keep(self, children: list["Node"]) -> None:
        """Replace this node's children with the non-empty ``children`` and recompute its text statistics."""
        self.children = [child for child in children if child.n_chars]
        self.n_chars = sum(child.n_chars for child in self.children)
        self.n_link_chars = sum(child.n_link_chars for child in self.children)
        self.has_headline = any(child.has_headline for child in self.children)


class _OpenElement(NamedTuple):
    """An open element and the parser state that its descendants inherit."""

    tag: str
    container: Node
    depth: int
    block: str
    is_muted: bool


class _TreeBuilder:
    def __init__(self):
        self.root = Node("page")
        self.open = [_OpenElement("", self.root, 0, "", False)]
        self.n_open = Counter()
        self.parts, self.n_link_chars = [], 0

    def text(self, raw: str) -> None:
        if not self.open[-1].is_muted:
            self.parts.append(decoded := _decode_entities(raw))
            self.n_link_chars += len(decoded.strip()) if self.n_open["a"] else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag != "br" and self.open[-1].block == "p":
                self.end("p")
            while self.open[-1].block in IMPLIED_END_TAGS.get(tag, ()):
                self.end(self.open[-1].block)
        elif tag == "a":
            self.end("a")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag not in BLOCK_TAGS
            and attributes.endswith((" /", '"/'))
        ):
            return

        _, container, depth, block, is_skipped = self.open[-1]
        if not is_skipped:
            name, keywords, is_hidden = _parse_attributes(attributes)
            is_boilerplate = (
                tag == "form" or bool(keywords & BOILERPLATE_WORDS) and tag != "h1"
            )
            if tag == "header" or "header" in keywords and tag not in HEADING_TAGS:
                is_boilerplate |= not (
                    keywords & ARTICLE_WORDS
                    or self.n_open["article"]
                    or self.n_open["main"]
                )
            is_boilerplate &= not (self.n_open["pre"] or self.n_open["code"])
            is_container = depth < MAX_DEPTH and (
                tag in CONTAINER_TAGS or tag in BLOCK_TAGS and bool(name)
            )
            is_skipped = (
                is_hidden
                or tag in NON_CONTENT_TAGS
                or is_boilerplate
                and not is_container
            )
            if is_container and not is_skipped:
                label = f"{'td' if tag == 'th' else tag}.{name}"
                container.children.append(
                    Node(label, looks_like_furniture=is_boilerplate)
                )
                container = container.children[-1]
                depth = depth + 1
        self.open.append(
            _OpenElement(
                tag, container, depth, tag if tag in BLOCK_TAGS else block, is_skipped
            )
        )
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_block()
        while self.n_open[tag]:
            closed_tag = self.open[-1].tag
            if closed_tag in BLOCK_TAGS:
                self.end_block()
            self.open.pop()
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if not self.parts or self.open[-1].is_muted:
            return
        if block := " ".join("".join(self.parts).split()):
            siblings = self.open[-1].container.children
            if not siblings or siblings[-1].label != TEXT_RUN:
                siblings.append(Node(TEXT_RUN))
            run = siblings[-1]
            is_headline = self.n_open["h1"] > 0
            run.blocks.append(block)
            run.n_chars += len(block)
            run.n_link_chars += 0 if is_headline else min(self.n_link_chars, len(block))
            run.has_headline |= is_headline
            if self.open[-1].block in ("h1", "h2"):
                self.root.titles.append(block)
        self.parts, self.n_link_chars = [], 0


def _decode_entities(raw: str) -> str:
    """Decode HTML entities. Python rejects numeric ones with thousands of digits, so replace those as invalid."""
    try:
        return unescape(raw)
    except ValueError:
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw))


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's first class or id, the keywords describing its purpose, and whether it is hidden."""
    if not attributes:
        return "", set(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    name_tokens = [
        keywords
        for name in names
        if (keywords := [word.lower() for word in NAME_WORD.findall(name)])
    ]
    name_tokens = [
        set(tokens) for tokens in name_tokens if tokens[0] not in MODIFIER_WORDS
    ]
    # After an article class such as post-body, a compound class such as comments-open does not indicate boilerplate.
    article_tokens = [tokens for tokens in name_tokens[:1] if tokens & ARTICLE_WORDS]
    keywords = set().union(
        *article_tokens,
        *[tokens for tokens in name_tokens if len(tokens) == 1 or not article_tokens],
    )
    is_hidden = "hidden" in values or bool(
        INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return SERIAL_NUMBER.sub("", names[0]) if names else "", keywords, is_hidden


def _compute_text_stats(node: Node) -> Node:
    if node.label != TEXT_RUN:
        node.keep([_compute_text_stats(child) for child in node.children])
    return node


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Check whether ``node`` holds the article. A form or a class such as ``layout-sidebar`` can wrap a whole page."""
    subtree = list(node.walk())
    is_main_text = (
        node.has_headline
        and 2 * node.n_chars > page_chars
        and sum(len(run.blocks) for run in subtree) > 1
    )
    return (
        any(descendant.tag == "main" for descendant in subtree)
        or is_main_text
        and node.tag != "header"
    )


def _remove_boilerplate(node: Node, page_chars: int) -> Node:
    if node.label != TEXT_RUN:
        content = [
            child
            for child in node.children
            if not child.looks_like_furniture or _wraps_article(child, page_chars)
        ]
        node.keep([_remove_boilerplate(child, page_chars) for child in content])
    return node


def parse(html: str | None) -> Node:
    """Parse a page into a tree, dropping containers with no text. Null input is treated as an empty page."""
    html = (html or "").removeprefix("﻿")
    builder = _TreeBuilder()
    position = 0
    for markup in MARKUP.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        raw_tag, raw_text, slash, tag, attributes = markup.groups()
        if raw_tag and raw_tag.lower() == "title":
            builder.root.titles.append(raw_text)
        elif tag and slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    while len(builder.open) > 1:
        builder.end(builder.open[-1].tag)
    builder.end_block()
    return _remove_boilerplate(builder.root, _compute_text_stats(builder.root).n_chars)
