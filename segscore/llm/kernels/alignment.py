"""Align pages with their host's skeleton by top-down tree matching, and extract the article text.

A skeleton is the union of the pages' DOM trees, and its nodes are *slots*. Siblings with the same label merge into
one repeating slot, so the slot count is independent of article length and matching takes one step per node.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import TypedDict

import xxhash

from segscore.llm.kernels.dom import TEXT_RUN, Node

MAX_LINK_DENSITY = 0.7
MIN_MAIN_CONTENT_SHARE = 0.75
LAYOUT_TAGS = {"article", "center", "div", "form", "main", "section", "table", "td"}


class Slot(TypedDict):
    """A skeleton node with child slots keyed by label. ``number`` is a hash of the label path from the root."""

    number: int
    children: dict[str, "Slot"]


def text_hash(blocks: Iterable[str]) -> int:
    """Hash text blocks to a value that fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest("\n".join(blocks).encode()) >> 1


def match_trees(node: Node, slot: Slot) -> Iterator[tuple[Node, Slot]]:
    """Yield the (node, slot) pairs of the maximum matching that preserves parents and labels, in document order."""
    yield node, slot
    for child in node.children:
        if child_slot := slot["children"].get(child.label):
            yield from match_trees(child, child_slot)


def build_skeleton(pages: Iterable[Node]) -> Slot:
    """Build a skeleton by aligning each page in turn and adding slots for its unmatched nodes."""
    skeleton = Slot(number=0, children={})

    def extend(slot: Slot, node: Node) -> None:
        for child in node.children:
            if child.label not in slot["children"]:
                slot["children"][child.label] = Slot(
                    number=text_hash([str(slot["number"]), child.label]), children={}
                )
            extend(slot["children"][child.label], child)

    for page in pages:
        extend(skeleton, page)
    return skeleton


def match_text_slots(page: Node, skeleton: Slot) -> Iterator[tuple[int, Node]]:
    """Yield (slot number, text run) for each of the page's text runs that matches a slot."""
    return (
        (slot["number"], node)
        for node, slot in match_trees(page, skeleton)
        if node.label == TEXT_RUN
    )


def extract_article_text(
    page: Node,
    skeleton: Slot | None,
    template: Mapping[int, int],
    inline_boilerplate: Collection[tuple[int, int]] = (),
) -> str:
    """Extract the main region's text, excluding link lists, runs in ``template`` slots and ``inline_boilerplate``.

    ``template`` maps each slot to the length of its longest repeated text. Longer runs are kept, because they come from
    a page with a different layout. ``inline_boilerplate`` holds (slot, hash) pairs of template text mixed with content.
    """
    boilerplate_ids = {
        id(run)
        for slot_id, run in (
            match_text_slots(page, skeleton) if template or inline_boilerplate else ()
        )
        if run.n_chars <= template.get(slot_id, 0)
        or (slot_id, text_hash(run.blocks)) in inline_boilerplate
    }

    def prune(node: Node, in_article: bool) -> Node:
        if node.label != TEXT_RUN:
            node.keep(
                [
                    prune(child, in_article or node.tag == "article")
                    for child in node.children
                ]
            )
        elif not (in_article and node.has_headline):
            if (
                id(node) in boilerplate_ids
                or node.n_link_chars > MAX_LINK_DENSITY * node.n_chars
            ):
                return Node(TEXT_RUN)
        return node

    return "\n".join(
        block
        for node in _find_main_region(prune(page, False)).walk()
        for block in node.blocks
    )


def _find_main_region(page: Node) -> Node:
    """Return the page's main article element, falling back to the container with the headline and most of the text."""
    candidates = [node for node in page.walk() if node.tag in ("article", "main")]
    candidates = [
        node
        for node in candidates
        if node.has_headline or 4 * node.n_chars >= page.n_chars
    ]
    region = max(
        candidates,
        key=lambda node: (node.has_headline, node.tag == "article", node.n_chars),
        default=page,
    )
    while region.tag != "article" and (main_child := _find_main_child(region)):
        region = main_child
    if region.tag != "article" and region.children:
        region.keep(_trim_to_article(region.children))
    return region


def _is_similar_sibling(other: Node, child: Node) -> bool:
    """Check whether ``other`` is a sibling with the same label. A div or cell without a class is too generic to count."""
    return (
        other is not child
        and other.label == child.label
        and child.label not in ("div.", "td.")
    )


def _find_main_child(region: Node) -> Node | None:
    with_headline = [child for child in region.children if child.has_headline]
    child = max(
        with_headline or region.children, key=lambda child: child.n_chars, default=None
    )
    if (
        child is None
        or child.tag not in LAYOUT_TAGS
        or any(_is_similar_sibling(other, child) for other in region.children)
    ):
        return None
    # Sibling text outside layout containers may be the article's heading or the rest of its body.
    non_layout_chars = sum(
        other.n_chars for other in region.children if other.tag not in LAYOUT_TAGS
    )
    if non_layout_chars > (1 - MIN_MAIN_CONTENT_SHARE) * region.n_chars * bool(
        with_headline
    ):
        return None
    n_blocks = sum(len(node.blocks) for node in child.walk())
    if (
        with_headline
        and n_blocks > 2
        and (
            child is _find_body_container(region.children)
            or 4 * child.n_chars >= region.n_chars
        )
    ):
        return child
    return (
        child
        if child.n_chars >= MIN_MAIN_CONTENT_SHARE * region.n_chars and n_blocks > 1
        else None
    )


def _find_body_container(children: list[Node]) -> Node:
    """Return the child with the longest text run. Comments and teasers may be longer in total, but are fragmented."""
    return max(
        children,
        key=lambda child: max(node.n_chars for node in child.walk() if node.blocks),
    )


def _trim_to_article(children: list[Node]) -> list[Node]:
    """Return ``children`` without the layout containers that precede or follow the article."""
    body = _find_body_container(children)
    content_indices = [
        i
        for i, child in enumerate(children)
        if child.has_headline
        or child.label == body.label
        or child.tag not in LAYOUT_TAGS
    ]
    end = content_indices[-1] + 1
    while end < len(children) and children[end].label in ("section.", "table."):
        end += 1
    return children[content_indices[0] : end]
