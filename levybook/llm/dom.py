"""Parse possibly malformed HTML into a tree of block elements."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements that hold body text. Matching siblings merge into one node, so a list of any length fills one template slot.
REPEATING_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr th pre blockquote figcaption caption summary address".split()
)
CONTAINER_TAGS = set(
    "div section article main center table thead tbody tfoot td ul ol dl figure details hgroup".split()
)
# Elements, and words in a class, id or role, that mark content as boilerplate.
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog fieldset".split())
BOILERPLATE_WORDS = set("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead topbar banner footer
    contentinfo copyright sidebar complementary widget related recommended notice alert cookie cookies consent popup
    modal dialog ad ads advert adverts advertisement advertising sponsor sponsored promo newsletter subscribe signup
    login search share social comment comments reply replies respond
    """.split())
# Inline elements whose text is not prose.
NON_TEXT_TAGS = set("button select svg canvas video audio object label".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {"tr": {"td", "th", "tr"}} | {
    tag: tags for tags in ({"li"}, {"dt", "dd"}, {"td", "th"}) for tag in tags
}
BLOCK_TAGS = REPEATING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Text in more deeply nested elements is attached to the ancestor at this depth.
MAX_DEPTH = 100

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s="']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    place: int
    text: str
    link_chars: int


class Node:
    """A block element with its own text. Nodes align only if they have the same `label`: the tag and first class."""

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[Block] = []
        self._repeating: dict[tuple, Node] = {}

    def child(self, tag: str, label: str, is_boilerplate: bool) -> "Node":
        if (node := self._repeating.get((label, is_boilerplate))) is None:
            self.children.append(node := Node(tag, label, is_boilerplate))
            if tag in REPEATING_TAGS:
                self._repeating[label, is_boilerplate] = node
        return node

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def packed(self) -> tuple:
        """Serialize the completed tree to built-in types for storage."""
        return (
            self.tag,
            self.label,
            list(map(tuple, self.blocks)),
            [child.packed() for child in self.children],
        )


def deserialize_node(
    tag: str, label: str, blocks: list[tuple], children: list[tuple]
) -> Node:
    node = Node(tag, label)
    node.blocks, node.children = [Block(*block) for block in blocks], [
        deserialize_node(*child) for child in children
    ]
    return node


def parse(html: str) -> Node:
    root, position = Node("", ""), 0
    stack, open_tags = [("", root, False)], Counter()
    fragments: list[str] = []
    link_chars, in_link = 0, False

    def close_element() -> str:
        open_tags[stack[-1][0]] -= 1
        return stack.pop()[0]

    tokens = iter([*MARKUP_PATTERN.split(html), None, "", "br", ""])
    for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5):
        if text and not stack[-1][2]:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if fragments and (tag in BLOCK_TAGS or tag in ("br", "hr")):
            if text := " ".join("".join(fragments).split()):
                stack[-1][1].blocks.append(
                    Block(position := position + 1, text, min(link_chars, len(text)))
                )
            fragments, link_chars = [], 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if is_end_tag:
            in_link = in_link and tag not in BLOCK_TAGS
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            name, is_hidden, has_boilerplate_name = (
                _parse_attributes(attributes) if attributes else ("", False, False)
            )
            while tag in BLOCK_TAGS and (
                stack[-1][0] == "p" or stack[-1][0] in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element()
            _, node, skip_text = stack[-1]
            if tag in BLOCK_TAGS and len(stack) < MAX_DEPTH:
                is_article_header = open_tags["article"] and (
                    tag == "header" or name.endswith("header")
                )
                node = node.child(
                    tag,
                    f"{tag}.{name}",
                    (tag in BOILERPLATE_TAGS or has_boilerplate_name)
                    and not is_article_header,
                )
            if (
                tag in BLOCK_TAGS
                or (skip_text or is_hidden or tag in NON_TEXT_TAGS)
                and not attributes.endswith("/")
            ):
                stack.append(
                    (tag, node, skip_text or is_hidden or tag in NON_TEXT_TAGS)
                )
                open_tags[tag] += 1
    return root


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class, id or role without digits, and its hidden and boilerplate flags."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    has_hidden_style = HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    is_hidden = (
        has_hidden_style or "hidden" in values or values.get("aria-hidden") == "true"
    )
    is_boilerplate = any(
        word.lower() in BOILERPLATE_WORDS
        for name in names
        for word in NAME_WORD_PATTERN.findall(name)
    )
    return re.sub(r"\d+", "", names[0]) if names else "", is_hidden, is_boilerplate
