"""Wrapper induction: learn a site's template from its pages and extract their main content.

Each page's DOM tree is aligned with the site's wrapper by simple tree matching (Yang, 1991), and
unmatched nodes are inserted into the wrapper. Text that recurs at a node is template text. Nodes
with variable text are slots, and the subtree containing most of that text is the main content.
Slots under a recurring boilerplate caption, such as "Advertisement", are excluded from the content.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from ledgerwatch.llm.html_tree import HEADINGS, PROSE_TAGS, Block, Element, parse_page

# Above this count, siblings with the same label are treated as repeated records rather than layout.
_MAX_LAYOUT_SIBLINGS = 8
# (minimum fraction, minimum count) of pages on which a text must appear to count as template text.
# Plain paragraphs and headings use higher thresholds, since two articles may share a sentence.
_LAYOUT_RECURRENCE = (0.6, 2)
_PROSE_RECURRENCE = (0.9, 5)
_CONTENT_FRACTION = 0.7
_MENU_LINK_DENSITY = 0.6
# Captions of comment, advert and recommendation sections, in English, French, German and Spanish.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"\W*(?:(?:reader |user )?comments|replies|advertisements?|sponsored(?: content| links)?|also read|read more"
    r"|(?:related|recommended|popular)(?: articles| posts| stories)?|commentaires|publicité|à lire aussi"
    r"|kommentare|anzeige|werbung|comentarios|publicidad)\W*",
    re.IGNORECASE,
)

# Matched children as (wrapper child index, page child index, alignment of their children).
Alignment = list[tuple[int, int, "Alignment"]]


class TemplateNode:
    """A normalised page element. Repeated siblings, such as paragraphs, are collapsed into one node, so that
    articles of any length have the same tree structure.
    """

    __slots__ = ("tag", "label", "blocks", "children")

    def __init__(self, elements: Sequence[Element]):
        self.tag = elements[0].tag
        self.label = elements[0].label
        self.blocks = [block for element in elements for block in element.blocks]
        child_elements = [child for element in elements for child in element.children]
        label_counts = (
            Counter(child.label for child in child_elements) if child_elements else {}
        )
        groups: dict[str | int, list[Element]] = {}
        for idx, child in enumerate(child_elements):
            is_repeated = (
                child.tag in PROSE_TAGS
                or label_counts[child.label] > _MAX_LAYOUT_SIBLINGS
            )
            groups.setdefault(child.label if is_repeated else idx, []).append(child)
        self.children = [TemplateNode(group) for group in groups.values()]


class Node:
    """A wrapper tree node that tracks how many pages contain each text at this position."""

    def __init__(self, tag: str, label: str, parent: "Node | None" = None):
        self.tag, self.label = tag, label
        self.ancestry: tuple[Node, ...] = (*(parent.ancestry if parent else ()), self)
        self.children: list[Node] = []
        self.pages_with: Counter[str] = Counter()
        self.chars = self.link_chars = self.varying = self.varying_below = 0

    def absorb(
        self, page_node: TemplateNode, alignment: Alignment
    ) -> list[tuple[Block, "Node"]]:
        """Merge a page subtree, inserting unmatched nodes after their left siblings. Return (block, node) pairs."""
        block_nodes = [(block, self) for block in page_node.blocks]
        matches = {
            page_idx: (wrapper_idx, child_alignment)
            for wrapper_idx, page_idx, child_alignment in alignment
        }
        next_idx = num_inserted = 0
        for page_idx, child in enumerate(page_node.children):
            wrapper_idx, child_alignment = matches.get(page_idx, (None, []))
            if wrapper_idx is None:
                self.children.insert(next_idx, Node(child.tag, child.label, self))
                num_inserted += 1
            else:
                next_idx = wrapper_idx + num_inserted
            block_nodes += self.children[next_idx].absorb(child, child_alignment)
            next_idx += 1
        return block_nodes

    def slots(self) -> list["Node"]:
        """Return this node and all descendants whose subtrees contain variable text, in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(child for child in node.children if child.varying_below)
        return nodes

    def discount(self) -> None:
        """Zero this subtree's variable text counts and subtract its total from its ancestors."""
        subtree_chars = self.varying_below
        for node in self.slots():
            node.varying = node.varying_below = 0
        for ancestor in self.ancestry[:-1]:
            ancestor.varying_below -= subtree_chars


def match_trees(wrapper_node: Node, page_node: TemplateNode) -> tuple[int, Alignment]:
    """Return the best score and alignment of two trees with the same root label, preserving order and depth.

    A matched pair scores 1, or 2 if the page node contains a text already seen at the wrapper node.
    """
    root_score = 1 + any(
        block.text in wrapper_node.pages_with for block in page_node.blocks
    )
    if not wrapper_node.children or not page_node.children:
        return root_score, []
    child_matches = {}
    scores = [[0] * (len(page_node.children) + 1)]
    for wrapper_idx, wrapper_child in enumerate(wrapper_node.children):
        prev_row, row = scores[-1], [0]
        for page_idx, page_child in enumerate(page_node.children):
            score = max(row[page_idx], prev_row[page_idx + 1])
            if wrapper_child.label == page_child.label:
                child_matches[wrapper_idx, page_idx] = match_trees(
                    wrapper_child, page_child
                )
                score = max(
                    score, prev_row[page_idx] + child_matches[wrapper_idx, page_idx][0]
                )
            row.append(score)
        scores.append(row)

    alignment = []
    wrapper_idx = len(wrapper_node.children)
    page_idx = len(page_node.children)
    while wrapper_idx and page_idx:
        if scores[wrapper_idx][page_idx] == scores[wrapper_idx - 1][page_idx]:
            wrapper_idx -= 1
        elif scores[wrapper_idx][page_idx] == scores[wrapper_idx][page_idx - 1]:
            page_idx -= 1
        else:
            wrapper_idx = wrapper_idx - 1
            page_idx = page_idx - 1
            alignment.append(
                (wrapper_idx, page_idx, child_matches[wrapper_idx, page_idx][1])
            )
    return root_score + scores[-1][-1], alignment


class ExtractionResult(NamedTuple):
    """The main text of a page and the number of template characters removed."""

    text: str
    template_chars: int


class SiteTemplate:
    """A wrapper tree merged from the pages of one site. Pages with identical text are counted once."""

    def __init__(self, html_pages: Sequence[str]):
        self._root = Node("body", "body")
        self._pages: list[tuple[Element, list[tuple[Block, Node]]]] = []
        unique_pages = {}
        for html in html_pages:
            tree = parse_page(html)
            page_root = TemplateNode([tree])
            block_nodes = self._root.absorb(
                page_root, match_trees(self._root, page_root)[1]
            )
            block_nodes.sort(key=lambda pair: pair[0].order)
            self._pages.append((tree, block_nodes))
            if (
                block_nodes
                and unique_pages.setdefault(
                    tuple(block.text for block, _ in block_nodes), block_nodes
                )
                is block_nodes
            ):
                for text, node in {(block.text, node) for block, node in block_nodes}:
                    node.pages_with[text] += 1
        self._distinct_pages = len(unique_pages)
        for block_nodes in unique_pages.values():
            self._weigh(block_nodes)
        self._boxes = self._captioned_boxes(unique_pages.values())
        for container in self._boxes:
            container.discount()
        self._content = _narrow_to_headline(self._content_root())

    def extracts(self) -> list[ExtractionResult]:
        """Extract the main text of each page, in input order."""
        return [self._extract(tree, block_nodes) for tree, block_nodes in self._pages]

    def _recurs(self, block: Block, node: Node, thresholds: tuple[float, int]) -> bool:
        min_fraction, min_pages = thresholds
        return node.pages_with[block.text] >= max(
            min_pages, min_fraction * self._distinct_pages
        )

    def _is_template(self, block: Block, node: Node) -> bool:
        if node.label in PROSE_TAGS and node.ancestry[-2].varying_below:
            return self._recurs(block, node, _PROSE_RECURRENCE)
        return self._recurs(block, node, _LAYOUT_RECURRENCE)

    def _weigh(self, block_nodes: Sequence[tuple[Block, Node]]) -> None:
        for block, node in block_nodes:
            node.chars += len(block.text)
            node.link_chars += block.link_chars
            if not self._recurs(block, node, _LAYOUT_RECURRENCE):
                node.varying += len(block.text) - block.link_chars
                for ancestor in node.ancestry:
                    ancestor.varying_below += len(block.text) - block.link_chars

    def _captioned_boxes(
        self, pages: Iterable[Sequence[tuple[Block, Node]]]
    ) -> set[Node]:
        """Return containers that start with a recurring boilerplate caption and do not contain the article."""
        containers = set()
        for block_nodes in pages:
            prev_node = self._root
            for block, node in block_nodes:
                container = (
                    node if node.children or node is self._root else node.ancestry[-2]
                )
                if container not in prev_node.ancestry and self._is_caption(
                    block, node
                ):
                    containers.add(container)
                prev_node = node
        candidates = (
            container
            for container in containers
            if container.varying_below <= _CONTENT_FRACTION * self._root.varying_below
        )
        return {
            container
            for container in candidates
            if not any(
                node.tag in ("h1", "article", "main") for node in container.slots()
            )
        }

    def _is_caption(self, block: Block, node: Node) -> bool:
        return self._recurs(block, node, _LAYOUT_RECURRENCE) and bool(
            _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
        )

    def _content_root(self) -> Node:
        """Return the deepest container with most of the variable text, searching within ``<main>`` if it has any."""
        node = next(
            (slot for slot in self._root.slots() if slot.tag == "main"), self._root
        )
        while node.children:
            largest_child = max(node.children, key=lambda child: child.varying_below)
            has_paragraphs = any(
                child.tag == "p" and child.varying_below for child in node.children
            )
            has_most_content = (
                largest_child.varying_below > _CONTENT_FRACTION * node.varying_below
            )
            if (
                has_paragraphs
                or largest_child.tag in PROSE_TAGS
                or not has_most_content
            ):
                break
            node = largest_child
        return node

    def _extract(
        self, tree: Element, block_nodes: Sequence[tuple[Block, Node]]
    ) -> ExtractionResult:
        boilerplate_chars = _count_chars(
            [
                block
                for block, node in block_nodes
                if not self._boxes.isdisjoint(node.ancestry)
            ]
        )
        block_nodes = [
            (block, node)
            for block, node in block_nodes
            if self._boxes.isdisjoint(node.ancestry)
        ]
        article_positions = _find_declared_article_blocks(tree)
        if article_positions:
            region = [
                (block, node)
                for block, node in block_nodes
                if block.order in article_positions
            ]
        else:
            region = [
                (block, node)
                for block, node in block_nodes
                if self._content in node.ancestry
            ]
            headlines = [
                (block, node)
                for block, node in block_nodes
                if node.tag == "h1" and node.varying_below
            ]
            # A page without the site's content slot has a different layout, so fall back to the whole page.
            region = (
                sorted({*region, *headlines}, key=lambda pair: pair[0].order)
                if region
                else block_nodes
            )
        region = [
            (block, node)
            for block, node in region
            if not _is_menu(node, bool(article_positions))
        ]

        template_lengths = {
            block.order: len(block.text)
            for block, node in block_nodes
            if self._is_template(block, node)
        }
        content_blocks = [
            block for block, _ in region if block.order not in template_lengths
        ]
        # If most of an article recurs, the pages are near-duplicates and its prose is not template text.
        if (
            not content_blocks
            or article_positions
            and 2 * _count_chars(content_blocks)
            < _count_chars([block for block, _ in region])
        ):
            content_blocks = [
                block
                for block, node in region
                if block.order not in template_lengths or node.label in PROSE_TAGS
            ]
        restored_chars = sum(
            template_lengths.get(block.order, 0) for block in content_blocks
        )
        return ExtractionResult(
            " ".join(block.text for block in content_blocks),
            boilerplate_chars + sum(template_lengths.values()) - restored_chars,
        )


def _narrow_to_headline(content: Node) -> Node:
    """Narrow ``content`` to the subtree containing both the headline and the largest slot, to exclude sidebars.

    Stop at the parent if adjacent prose, or a sibling with the same label, may continue the article.
    """
    slots = content.slots()
    headline = next((slot for slot in slots if slot.tag == "h1"), content)
    largest_slot = max(slots, key=lambda slot: slot.varying)
    for ancestor in headline.ancestry[len(content.ancestry) : -1]:
        same_label_count = sum(
            sibling.label == ancestor.label
            for sibling in content.children
            if sibling.varying_below
        )
        if (
            largest_slot is headline
            or ancestor not in largest_slot.ancestry
            or same_label_count > 1
            and ancestor.tag != "td"
        ):
            break
        if content.varying or any(
            child.tag in PROSE_TAGS and child.varying_below
            for child in content.children
        ):
            break
        content = ancestor
    return content


def _find_declared_article_blocks(tree: Element) -> set[int]:
    """Return the positions of blocks inside ``<article>`` elements, preferring articles with an ``<h1>``."""
    articles = [
        element.descendants()
        for element in tree.descendants()
        if element.tag == "article"
    ]
    articles_with_h1 = [
        article
        for article in articles
        if any(element.tag == "h1" for element in article)
    ]
    return {
        block.order
        for article in articles_with_h1 or articles
        for element in article
        for block in element.blocks
    }


def _is_menu(node: Node, in_article: bool) -> bool:
    if node.tag in HEADINGS or in_article and node.tag == "p":
        return False
    return node.link_chars > _MENU_LINK_DENSITY * node.chars


def _count_chars(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
