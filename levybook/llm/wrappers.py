"""Wrapper induction and article extraction for the pages of a site.

The wrapper is a tree of slots. Each page is aligned with it by simple tree matching (Yang, 1991), and unmatched
nodes become new slots (Zhai and Liu, 2005). Slots whose text repeats across pages are classified as template. The
varying slots are content, and the article is the branch where their text is concentrated.
"""

import pickle
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from tempfile import SpooledTemporaryFile
from typing import NamedTuple, TypeVar

from xxhash import xxh3_64_intdigest

from levybook.llm.dom import REPEATING_TAGS, Block, Node, parse, deserialize_node
from levybook.llm.tree_matching import Alignment, TreeMatcher, Outline

# A slot is classified as template if at least this share of its text repeats in the same slot on other pages.
CONSTANT_SHARE = 0.8
# A single block within varying text, such as a fixed closing line, must appear on this many pages to be template.
MIN_PAGES_FOR_BLOCKS = 5
# The minimum share of the content for a branch to be the article, without and with the headline respectively.
MAIN_SHARE, HEADED_SHARE = 0.6, 0.4
# Until the wrapper is complete, parsed pages are buffered in memory up to this size and then spill to disk.
MAX_BUFFERED_BYTES = 8 << 20

# The (digest, length) of a block's text.
TextDigest = tuple[int, int]
Key = TypeVar("Key")


class SlotRole(NamedTuple):
    """A slot's classification in the completed wrapper."""

    template: set[TextDigest]
    mean_chars: float
    lists_links: bool


class Page(NamedTuple):
    """A parsed page annotated with each node's role, which is all that article extraction needs."""

    tree: Node
    roles: dict[Node, SlotRole]


class Slot:
    """A wrapper node with statistics on the text observed in it across pages."""

    def __init__(self, label: str):
        self.label = label
        self.children: list[Slot] = []
        self.fillings: Counter[tuple[TextDigest, ...]] = Counter()
        self.chars = self.link_chars = 0

    def walk(self) -> Iterator["Slot"]:
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += slot.children

    def role(self, page_count: int) -> SlotRole:
        mean_chars = self.chars / max(self.fillings.total(), 1)
        return SlotRole(
            self.template_texts(page_count),
            mean_chars,
            lists_links=2 * self.link_chars > self.chars,
        )

    def template_texts(self, page_count: int) -> set[TextDigest]:
        slot_page_count = self.fillings.total()
        recurring = {
            digests: count for digests, count in self.fillings.items() if count > 1
        }
        recurring_chars = sum(
            count * chars
            for digests, count in recurring.items()
            for _, chars in digests
        )
        if (
            3 * slot_page_count >= page_count
            and recurring_chars >= CONSTANT_SHARE * self.chars
        ):
            return {text for digests in recurring for text in digests}
        counts = Counter(
            text for digests in self.fillings.elements() for text in set(digests)
        )
        min_count = max(CONSTANT_SHARE * slot_page_count, MIN_PAGES_FOR_BLOCKS)
        frequent = {text for text, count in counts.items() if count >= min_count}
        # If frequent blocks make up most of a varying slot, its pages are near-duplicates of one article.
        return (
            frequent
            if 2 * sum(counts[text] * text[1] for text in frequent) < self.chars
            else set()
        )


class Branch(NamedTuple):
    """A subtree with its template text removed.

    Its weight is the mean text length of its slots per page, so short articles are detected as reliably as long ones.
    """

    node: Node
    blocks: list[Block]
    children: list["Branch"]
    weight: float
    tags: set[str]

    def all_blocks(self) -> list[Block]:
        return self.blocks + [
            block for child in self.children for block in child.all_blocks()
        ]


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page from a single site."""
    return [read_article(page) for _, page in annotate_pages(enumerate(pages))]


def annotate_pages(
    pages: Iterable[tuple[Key, str]], buffer_bytes: int = MAX_BUFFERED_BYTES
) -> Iterator[tuple[Key, Page]]:
    """Induce one wrapper from all pages and yield (key, annotated page). The wrapper stores digests, not text."""
    wrapper = Slot("")
    slot_ids = {}
    seen_articles = set()
    with SpooledTemporaryFile(buffer_bytes) as buffer:
        for key, html in pages:
            tree, slots = parse_page(html), {}
            digest = article_digest(tree)
            _merge(
                wrapper,
                tree,
                match_trees(wrapper, tree),
                slots,
                is_counted=digest not in seen_articles,
            )
            seen_articles.add(digest)
            node_slot_ids = [
                slot_ids.setdefault(slots[node], len(slot_ids)) for node in tree.walk()
            ]
            pickle.dump((key, tree.packed(), node_slot_ids), buffer)
        roles = [slot.role(len(seen_articles)) for slot in slot_ids]
        end = buffer.tell()
        buffer.seek(0)
        while buffer.tell() < end:
            key, serialized, node_slot_ids = pickle.load(buffer)
            tree = deserialize_node(*serialized)
            yield key, Page(
                tree,
                {
                    node: roles[slot_id]
                    for node, slot_id in zip(tree.walk(), node_slot_ids)
                },
            )


def parse_page(html: str) -> Node:
    return _remove_boilerplate(parse(html))


def read_article(
    page: Page, host: str = "", extra_template: Container[tuple[int, int]] = ()
) -> str:
    """Extract the main text of a page, falling back to its markup alone if all of its text is template.

    `extra_template` lists additional template blocks as the host's (path, text) digests from `digest_page_lines`.
    """
    template = {
        node: {
            text
            for text in _digest_blocks(node)
            if text in page.roles[node].template or (path, text[0]) in extra_template
        }
        for node, path in _iter_node_paths(page.tree, host)
    }
    return _extract_text(page, template) or _extract_text(page, {})


def digest_page_lines(tree: Node, host: str) -> list[tuple[int, int, int, int]]:
    """Return (path digest, node text digest, block text digest, block length) for each distinct block."""
    lines = set()
    for node, path in _iter_node_paths(tree, host):
        node_digest = _digest(repr(digests := _digest_blocks(node)))
        lines.update((path, node_digest, *text) for text in digests)
    return sorted(lines)


def article_digest(tree: Node) -> int:
    """Hash the article's text to detect duplicates, which carry no information about the template."""
    scopes = [node for node in tree.walk() if node.tag == "article"] or [tree]
    return _digest(
        repr(
            sorted({_digest_blocks(node) for scope in scopes for node in scope.walk()})
        )
    )


def match_trees(wrapper: Slot, tree: Node) -> Alignment:
    """Return the child pairs in the maximum matching that preserves labels, parents and sibling order.

    Only texts in both trees affect the score. Dropping the rest gives most blocks of a long article the same outline.
    """
    matcher = TreeMatcher()
    by_node = {node: _digest_blocks(node) for node in tree.walk()}
    shared = frozenset(by_node.values()).intersection(
        digests for slot in wrapper.walk() for digests in slot.fillings
    )

    def outline_slot(slot: Slot) -> Outline:
        return matcher.outline(
            slot.label,
            shared.intersection(slot.fillings),
            list(map(outline_slot, slot.children)),
        )

    def outline_node(node: Node) -> Outline:
        return matcher.outline(
            node.label, shared & {by_node[node]}, list(map(outline_node, node.children))
        )

    return matcher.align(outline_slot(wrapper), outline_node(tree))


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass")) - (1 << 63)


def _digest_blocks(node: Node) -> tuple[TextDigest, ...]:
    return tuple([(_digest(block.text), len(block.text)) for block in node.blocks])


def _iter_node_paths(tree: Node, host: str) -> Iterator[tuple[Node, int]]:
    """Yield each node with a digest of the host and its label path, which is stable across wrappers."""
    stack = [(tree, _digest(host))]
    while stack:
        node, path = stack.pop()
        yield node, path
        stack += [(child, _digest(f"{path} {child.label}")) for child in node.children]


def _merge(
    slot: Slot,
    node: Node,
    alignment: Alignment,
    slots: dict[Node, Slot],
    is_counted: bool,
) -> None:
    """Merge a subtree into the wrapper, recording each node's slot and inserting new slots for unmatched nodes."""
    slots[node] = slot
    if node.blocks and (is_counted or not slot.fillings):
        slot.fillings[_digest_blocks(node)] += 1
        for block in node.blocks:
            slot.chars += len(block.text)
            slot.link_chars += block.link_chars
    matched = {j: (i, pairs) for i, j, pairs in alignment}
    merged, consumed = [], 0
    for j, child in enumerate(node.children):
        i, pairs = matched.get(j, (None, []))
        merged += (
            [Slot(child.label)]
            if i is None
            else slot.children[consumed : (consumed := i + 1)]
        )
        _merge(merged[-1], child, pairs, slots, is_counted)
    slot.children[:consumed] = merged


def _remove_boilerplate(tree: Node) -> Node:
    """Drop nodes whose markup identifies them as boilerplate, since ads and comments vary just like article text.

    Containers of the article are kept regardless of their name, such as a form that wraps the whole page.
    """

    def count_chars(node: Node) -> int:
        return sum(
            len(block.text) for descendant in node.walk() for block in descendant.blocks
        )

    def contains_article(node: Node) -> bool:
        tags = {descendant.tag for descendant in node.walk()}
        is_large = (
            node.tag not in ("header", "nav") and 2 * count_chars(node) > page_chars
        )
        return "main" in tags or "h1" in tags and ("article" in tags or is_large)

    page_chars = count_chars(tree)
    for parent in tree.walk():
        parent.children = [
            node
            for node in parent.children
            if not node.is_furniture or contains_article(node)
        ]
    return tree


def _extract_text(page: Page, template: dict[Node, set[TextDigest]]) -> str:
    article = _build_content_tree(page.tree, page.roles, template, in_article=False)
    while main_child := _find_main_child(article):
        article = main_child
    return "\n".join(block.text for block in sorted(article.all_blocks()))


def _build_content_tree(
    node: Node,
    roles: dict[Node, SlotRole],
    template: dict[Node, set[TextDigest]],
    in_article: bool,
) -> Branch:
    role = roles[node]
    template_texts = () if in_article and node.tag == "h1" else template.get(node, ())
    is_link_list = (
        role.lists_links and node.tag != "h1" and not (in_article and node.tag == "p")
    )
    blocks = [
        block
        for block, text in zip(node.blocks, _digest_blocks(node))
        if text not in template_texts
        and not (is_link_list and 2 * block.link_chars > len(block.text))
    ]
    in_article = in_article or node.tag in ("article", "main")
    children = [
        branch
        for child in node.children
        if (branch := _build_content_tree(child, roles, template, in_article)).weight
    ]
    weight = sum(child.weight for child in children) + (
        role.mean_chars if blocks else 0
    )
    return Branch(
        node,
        blocks,
        children,
        weight,
        {node.tag}.union(*(child.tags for child in children)),
    )


def _find_main_child(branch: Branch) -> Branch | None:
    """Return the child that contains the whole article, or None if there is none."""
    if branch.node.tag == "article" or not branch.children:
        return None
    best = max(
        branch.children,
        key=lambda child: (
            "main" in child.tags,
            {"article", "h1"} <= child.tags,
            child.weight,
        ),
    )
    has_headline = "h1" in best.tags
    share = best.weight / branch.weight
    if "main" in best.tags or "article" in best.tags and (has_headline or share > 0.5):
        return best

    def is_continuation(sibling: Branch) -> bool:
        has_same_label = (
            sibling.node.label == best.node.label
            and best.node.label not in ("div.", "td.", "tr.")
        )
        return (
            has_same_label
            or not has_headline
            and (sibling.node.tag in REPEATING_TAGS or "h1" in sibling.tags)
        )

    is_paragraph = not best.children and (
        best.node.tag in REPEATING_TAGS or len(best.blocks) == 1
    )
    is_partial = any(
        is_continuation(child) for child in branch.children if child is not best
    )
    if is_paragraph or is_partial or branch.blocks and not has_headline:
        return None
    return best if share >= (HEADED_SHARE if has_headline else MAIN_SHARE) else None
