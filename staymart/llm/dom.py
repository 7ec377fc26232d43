"""Parse HTML pages into trees of block elements, with visible text nodes as leaves.

Parsing never fails. The parser closes elements whose end tags are optional in HTML, ignores
unmatched end tags, and reads truncated pages up to the end of the input.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Block-level tags, grouped by semantic role.
KINDS = {
    "text": "",
    "page": "html body",
    "article": "article",
    "main": "main",
    "box": "div section center details fieldset address hgroup nav header footer aside form dialog",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "insert": "blockquote pre figure figcaption",
}
# Keywords in tags, classes, ids and roles that hint at an element's purpose. Later entries win.
HINTS = {
    "none": "",
    "content": "article content entry main post prose story text",
    "header": "header head logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "sharing": "follow share sharing social",
    "form": "form login newsletter search signup subscribe",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment comments discussion disqus feedback reactions replies reply responses",
}
# Affixes often concatenated with a hint keyword, as in "topnav" or "commentlist".
_PREFIXES = "bottom left main page reader right site sub top user"
_SUFFIXES = "area bar block box container list section slot thread unit wrap wrapper"
KIND = {name: index for index, name in enumerate(KINDS)}
HINT = {name: index for index, name in enumerate(HINTS)}
_KIND_BY_TAG = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_HINT_BY_WORD = {
    word: HINT[name] for name, words in HINTS.items() for word in words.split()
}
_HINT_PATTERN = re.compile(
    f"(?:{_PREFIXES})?({' '.join(_HINT_BY_WORD)})(?:{_SUFFIXES})?".replace(" ", "|")
)
# Element kinds whose children are laid out as blocks rather than as inline text.
_CONTAINERS = frozenset(KIND[name] for name in ("page", "article", "main", "box"))

# Void elements (no end tag), and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Endings of a self-closing tag's attributes. Any other trailing slash is part of an unquoted value.
_SELF_CLOSING = frozenset(f"{prefix}/" for prefix in ("", *" \t\r\n'\""))
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("p", "h1", "h2", "h3"), {"h1", "h2", "h3", "h4", "h5", "h6"}),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)[\s/>].*?(?:</\1\b[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A name such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_STATE = re.compile(r"\b(?:has|no|with|without)[-_]\w+", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")


class Forest:
    """DOM nodes of a batch of pages in document order. Node `i`'s subtree spans `[i, end[i])`."""

    def __init__(self, pages: Iterable[str]):
        self.texts: list[str] = []
        self._nodes: list[list[int]] = []
        self._tags: dict[tuple[str, str], tuple[int, bool]] = {}
        for html in pages:
            self._parse(html)
        columns = np.array(self._nodes, np.int64).reshape(-1, 6).T.copy()
        self.parent, self.depth, self.kind, self.hint, self.link_chars, self.end = (
            columns
        )
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(self.depth))[:-1])

    def __len__(self) -> int:
        return len(self.texts)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in `mask`."""
        end_counts = np.bincount(self.end[mask], minlength=len(self) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, if its score is positive."""
        mask = np.zeros(len(self), bool)
        mask[np.lexsort((-scores, self.page))[self.roots]] = True
        return mask & (scores > 0)

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Join each page's text blocks selected by `mask`, in order, separated by blank lines."""
        blocks = [[] for _ in self.roots]
        for node in np.flatnonzero(mask & (self.kind == KIND["text"])).tolist():
            blocks[self.page[node]].append(self.texts[node])
        return ["\n\n".join(page) for page in blocks]

    def _parse(self, html: str) -> None:
        nodes, texts = self._nodes, self.texts
        # Open elements as (tag, is_node, is_hidden), and the indices of those that are nodes.
        element_stack, node_stack, open_tags = [], [], Counter()
        text_buffer, link_chars, hidden_depth = [], 0, 0

        def add_node(kind: int, hint: int = 0, text: str = "") -> None:
            parent = node_stack[-1] if node_stack else len(nodes)
            link_length = min(link_chars, len(text))
            nodes.append(
                [parent, len(node_stack), kind, hint, link_length, len(nodes) + 1]
            )
            texts.append(text)

        def flush_text() -> None:
            nonlocal link_chars
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                add_node(KIND["text"], text=text)
            text_buffer.clear()
            link_chars = 0

        def close_element(tag: str) -> None:
            nonlocal hidden_depth
            closed_tag = None
            while closed_tag != tag:
                closed_tag, is_node, is_hidden = element_stack.pop()
                open_tags[closed_tag] -= 1
                hidden_depth -= is_hidden
                if closed_tag in _KIND_BY_TAG:
                    block_tags.pop()
                if is_node:
                    flush_text()
                    nodes[node_stack.pop()][-1] = len(nodes)

        add_node(KIND["page"])
        node_stack.append(len(nodes) - 1)
        element_stack.append(("", True, False))
        block_tags = [""]
        tokens = [*_MARKUP.split(html), None, None, None, None]
        for text, _, slash, tag, attributes in zip(*[iter(tokens)] * 5):
            if text and not hidden_depth and (text_buffer or not text.isspace()):
                text_buffer.append(
                    unescape(_OVERLONG_REFERENCE.sub(r"\1", text))
                    if "&" in text
                    else text
                )
                link_chars += len(text) if open_tags["a"] else 0
            if not tag:
                continue
            tag = tag.lower()
            if tag in _VOID_TAGS:
                if tag == "hr":
                    flush_text()
                elif tag == "br" and text_buffer:
                    text_buffer.append(" ")
            elif slash:
                if open_tags[tag]:
                    close_element(tag)
                elif tag == "p":
                    flush_text()
            elif (kind := _KIND_BY_TAG.get(tag)) or attributes[
                -2:
            ] not in _SELF_CLOSING:
                if kind:
                    while block_tags[-1] == "p" or block_tags[
                        -1
                    ] in _IMPLIED_END_TAGS.get(tag, ()):
                        close_element(block_tags[-1])
                    block_tags.append(tag)
                # Treat an inline or custom element with a boilerplate hint as a box, but only
                # between blocks. Within inline text or code it is part of the sentence.
                is_standalone = (
                    not (kind or text_buffer)
                    and ("-" in tag or "class" in attributes or "id=" in attributes)
                    and _KIND_BY_TAG.get(block_tags[-1], KIND["page"]) in _CONTAINERS
                )
                hint, is_hidden = self._read_tag(
                    tag, attributes, bool(kind) or is_standalone
                )
                if is_standalone and hint > HINT["header"]:
                    kind = KIND["box"]
                hidden_depth += is_hidden
                if is_node := bool(kind) and not hidden_depth:
                    flush_text()
                    add_node(kind, hint)
                    node_stack.append(len(nodes) - 1)
                element_stack.append((tag, is_node, is_hidden))
                open_tags[tag] += 1
        close_element("")

    def _read_tag(self, tag: str, attributes: str, is_block: bool) -> tuple[int, bool]:
        """Return an element's hint and whether its content is hidden."""
        if not is_block and "hidden" not in attributes and "none" not in attributes:
            return 0, tag in _IGNORED_TAGS
        if (tag, attributes) not in self._tags:
            values = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(
                [tag, *(values.get(name, "") for name in ("class", "id", "role"))]
            )
            words = _NAME_WORD.findall(_LAYOUT_STATE.sub("", names))
            matches = filter(
                None, (_HINT_PATTERN.fullmatch(word.lower()) for word in words)
            )
            hint = max((_HINT_BY_WORD[match[1]] for match in matches), default=0)
            # An article's classes mostly list its tags and states, such as "comments-open".
            if tag == "main" or tag == "article" and len(names.split()) > 2:
                hint = HINT["content"]
            is_hidden = "hidden" in values or bool(
                _HIDING_STYLE.search(values.get("style", ""))
            )
            # Treat a hidden <body> as visible, since such pages reveal it with a script.
            self._tags[tag, attributes] = (
                hint,
                tag in _IGNORED_TAGS or is_hidden and tag != "body",
            )
        return self._tags[tag, attributes]
