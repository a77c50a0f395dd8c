"""Parse HTML into a tree of block elements and text, tolerating malformed markup like a browser."""

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags hold body text; container tags only provide grouping or layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption summary address hr".split()
)
_CONTAINER_TAGS = frozenset(
    "body main article section div header footer nav aside form fieldset center details dialog "
    "menu hgroup table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label svg canvas audio video object".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_REST})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text node between blocks if ``tag`` is empty."""

    tag: str
    parent: "Node | None"
    text: str = ""
    link_chars: int = 0
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    hash: int = 0


def parse_outline(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Nesting depth is unlimited.

    An element's ``hash`` covers the tags and text of its subtree, and is 0 if the subtree has no
    text. Attributes are excluded because they vary even between pages that share a template.
    """
    parser = _OutlineParser()
    leading_text, *parts = _MARKUP.split(html)
    parser.add_text(leading_text.removeprefix("\N{BYTE ORDER MARK}"))
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_run()
    for node in reversed(parser.nodes):
        child_hashes = [child.hash for child in node.children if child.hash]
        if content := node.text or child_hashes and f"<{node.tag}>{child_hashes}":
            node.hash = xxh3_64_intdigest(content.encode()) >> 1
    return parser.nodes


class _OutlineParser:
    """Builds the node tree using a stack of open elements.

    Each stack entry holds the tag, its nearest block node and whether its text is suppressed.
    """

    def __init__(self):
        self.nodes = [Node("html", None)]
        self._open = [("", self.nodes[0], False)]
        self._open_count: dict[str, int] = {}
        self._run: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._run.append(unescape(text))
            if self._open_count.get("a"):
                self._link_chars += len(text.strip())

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._attach(
                    Node("", self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._run, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_run()
        if tag in _BLOCK_TAGS:
            if self._open_count.get("p"):
                self.close("p")
            while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open[-1][1].tag)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, block, is_suppressed = self._open[-1]
        is_boilerplate = is_suppressed or self._is_furniture(tag, attributes)
        if tag in _BLOCK_TAGS:
            block = self._attach(Node(tag, block, furniture=is_boilerplate))
        self._open.append((tag, block, is_boilerplate and tag not in _BLOCK_TAGS))
        self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline tag cannot close a block."""
        if tag in _BLOCK_TAGS:
            self.end_run()
        while self._open_count.get(tag) and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        is_inside = self._open_count.get
        keywords = (
            _names(attributes) if attributes and tag not in ("html", "body") else set()
        )
        if tag == "header" or "header" in keywords:
            return not (is_inside("article") or is_inside("main"))
        # Ids and classes describe the topic on headings and the syntax in code (e.g. "comment"),
        # so only "hidden" indicates boilerplate there.
        if tag in HEADING_TAGS or is_inside("pre") or is_inside("code"):
            keywords &= {"hidden"}
        return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(
            keywords
        )

    def _attach(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _names(attributes: str) -> set[str]:
    """Extract keywords from an element's class, id and role, adding "hidden" if it is hidden."""
    keywords = set()
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role"):
            keywords.update(map(str.lower, _NAME_WORD.findall(value)))
        elif (
            name == "hidden"
            or (name, value) == ("aria-hidden", "true")
            or (name == "style" and _HIDDEN_STYLE.search(value))
        ):
            keywords.add("hidden")
    return keywords
