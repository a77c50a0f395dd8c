"""Extract the article from a page's HTML outline, given its site's known templates."""

from collections import Counter
from collections.abc import Callable, Iterable

from xxhash import xxh3_64_intdigest

from minutebook.llm.html_outline import HEADING_TAGS, PROSE_TAGS, Node, parse_outline

_NON_CONTENT_TAGS = ("nav", "aside", "footer", "header")
_TABLE_TAGS = ("thead", "tbody", "tfoot", "tr", "td", "th")
_ROOT_TAGS = ("html", "body")
_MIN_ARTICLE_CHARS = 200


class Page:
    def __init__(self, html: str):
        self._nodes = parse_outline(html)
        self._root = self._nodes[0]
        # Ancestors of the title, such as a page-wide form, are not boilerplate, regardless of name.
        titles = [
            node for node in self._nodes if node.tag in ("h1", "main") and node.hash
        ]
        for node in _collect_with_ancestors(
            title for title in titles if not title.furniture
        ):
            node.furniture &= node.tag in _NON_CONTENT_TAGS and not _is_content_header(
                node
            )

    def subtree_hashes(self) -> set[int]:
        return {node.hash for node in self._nodes if node.tag and node.hash}

    def content_hash(self) -> int:
        """Hash the content so that duplicate pages match even if their menus and ads differ."""
        text_hashes = [
            node.hash for node in self._content() if len(node.text) > node.link_chars
        ]
        return xxh3_64_intdigest(str(text_hashes).encode()) >> 1

    def delete_templates(self, outer_hashes: set[int], inner_hashes: set[int]) -> int:
        """Mark template subtrees as boilerplate and return the number marked.

        Candidate article nodes are matched against ``inner_hashes``, the rest against ``outer_hashes``.
        """
        candidates = self._possibly_article() if outer_hashes else set()
        deleted = []

        def visit(node: Node) -> bool:
            if node.hash in (inner_hashes if node in candidates else outer_hashes):
                deleted.append(node)
                node.furniture = True
                return False
            return True

        _walk(self._root, visit)
        return len(deleted)

    def main_text(self) -> str:
        """Return the article text, one text node per line, excluding link-heavy blocks."""
        nodes = self._content()
        prose_chars, link_chars = Counter(), Counter()
        for node in reversed(nodes):
            if node.text and node.parent.tag not in HEADING_TAGS:
                prose_chars[node], link_chars[node] = (
                    len(node.text) - node.link_chars,
                    node.link_chars,
                )
            prose_chars[node.parent] += prose_chars[node]
            link_chars[node.parent] += link_chars[node]
        if not nodes:
            return ""
        container = _find_article_container(nodes, prose_chars)

        def should_keep(node: Node) -> bool:
            is_menu = node.tag in ("ul", "ol") and node.parent.tag in _ROOT_TAGS
            is_link_block = (is_menu or node.tag in ("div", "section")) and link_chars[
                node
            ] > 3 * prose_chars[node]
            return node is container or _is_content(node) and not is_link_block

        text_nodes = [node for node in _walk(container, should_keep) if node.text]
        if text_nodes and all(node.parent.tag != "h1" for node in text_nodes):
            preceding = [node for node in nodes[: nodes.index(container)] if node.text][
                -1:
            ]
            text_nodes = [
                node
                for node in preceding
                if node.parent.tag == "h1" and not node.link_chars
            ] + text_nodes
        return "\n".join(node.text for node in text_nodes)

    def _content(self) -> list[Node]:
        return _walk(self._root, _is_content)

    def _possibly_article(self) -> set[Node]:
        """Return paragraphs, paragraph-like blocks, and ancestors of a title or its lead text."""
        candidates = set()
        anchors = []
        article_region = set()
        after_title = False
        nodes = self._content()
        paragraph_parents = {node.parent for node in nodes if node.tag == "p"}
        for node in nodes:
            if node.tag == "h1" and node.parent.tag not in _ROOT_TAGS:
                article_region.add(node.parent)
            if node.tag == "article" or node.parent in article_region:
                article_region.add(node)
            if node.tag in ("article", "h1") or node.text and after_title:
                anchors.append(node)
            if node.text:
                after_title = node.parent.tag == "h1"
            is_paragraph_like = (
                node.parent not in paragraph_parents or node.tag in _TABLE_TAGS
            )
            if node.tag in PROSE_TAGS or node in article_region and is_paragraph_like:
                candidates.add(node)
        return candidates | _collect_with_ancestors(anchors)


def _find_article_container(nodes: list[Node], prose_chars: Counter) -> Node:
    """Return the best ``<article>``, or else the element containing the title or the most text."""
    titles = [node for node in nodes if node.tag == "h1"]
    title_ancestors = _collect_with_ancestors(titles)
    min_chars = min(_MIN_ARTICLE_CHARS, prose_chars[nodes[0]] / 4)
    articles = [
        n
        for n in nodes
        if n.tag == "article" and (n in title_ancestors or prose_chars[n] >= min_chars)
    ]
    if articles:
        return max(
            articles, key=lambda node: (node in title_ancestors, prose_chars[node])
        )

    candidates = [
        node
        for node in nodes
        if node in title_ancestors and prose_chars[node] >= max(min_chars, 1)
    ]
    candidate_parents = {node.parent for node in candidates}
    innermost = [node for node in candidates if node not in candidate_parents]
    main_nodes = (node for node in nodes if node.tag == "main")
    container = max(
        innermost or main_nodes, key=prose_chars.__getitem__, default=nodes[0]
    )
    while not any(
        child.tag in ("p", "section", "") and prose_chars[child]
        for child in container.children
    ):
        blocks = (
            child
            for child in container.children
            if child.tag and child.tag not in PROSE_TAGS
        )
        largest = max(blocks, key=prose_chars.__getitem__, default=None)
        if (
            not largest
            or 3 * prose_chars[largest] <= 2 * prose_chars[container]
            or _is_text_only(largest)
        ):
            break
        container = largest
    return container


def _is_content_header(node: Node) -> bool:
    """Return whether the node is the header of a content block rather than of the page."""
    if node.tag != "header" or node.parent.tag in _ROOT_TAGS:
        return False
    return any(sibling.tag == "p" for sibling in node.parent.children)


def _is_text_only(node: Node) -> bool:
    return len(node.children) == 1 and not node.children[0].tag


def _is_content(node: Node) -> bool:
    return node.hash != 0 and not node.furniture


def _walk(root: Node, predicate: Callable[[Node], bool]) -> list[Node]:
    """Return nodes in document order, pruning subtrees whose root fails ``predicate``."""
    visited, stack = [], [root]
    while stack:
        if predicate(node := stack.pop()):
            visited.append(node)
            stack += reversed(node.children)
    return visited


def _collect_with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited
