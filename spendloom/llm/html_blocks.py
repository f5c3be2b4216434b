"""Parse a page into leaf blocks: the runs of text between block-level tags, each with its containing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from spendloom.llm.html_names import (
    CONTENT,
    FURNITURE,
    Lexicon,
    extract_names,
    role_from_share,
)

# Tags grouped by their layout and parsing rules in the HTML standard.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)

# Tags that contain a passage of text rather than a page region.
_PASSAGE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Semantic HTML tags that mark page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_TAGS = frozenset({"article", "main"})

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM element with its ``names``, their learned content ``share``, and state inherited from its ancestors.

    Inherited state includes the enclosing ``tags`` and the nearest element that has names (``named``), is
    boilerplate (``furniture``) or is a ``landmark``.
    """

    __slots__ = "tag kind parent depth tags unread names share named role furniture landmark block region".split()

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        lexicon: Lexicon,
    ):
        self.tag = tag
        self.kind = (tag, attributes.get("class"))
        self.parent = parent
        self.names = (
            extract_names(attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        self.share = lexicon.share(self.names) if self.names else None
        if parent is None:
            self.depth, self.tags, self.unread, self.block, self.region = (
                0,
                frozenset(),
                False,
                self,
                self,
            )
            self.named = self.role = self.furniture = self.landmark = None
            return
        role = _infer_role(tag, self.share, parent)
        self.depth = parent.depth + 1
        self.tags = (
            parent.tags | {tag} if tag in _BLOCK_TAGS or tag == "a" else parent.tags
        )
        self.unread = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self.named = self if self.names else parent.named
        self.role = role or parent.role
        self.furniture = self if role == FURNITURE else parent.furniture
        self.landmark = self if tag in _CONTENT_TAGS else parent.landmark
        self.block = self if tag in _BLOCK_TAGS else parent.block
        starts_region = role == FURNITURE or tag not in _PASSAGE_TAGS
        self.region = self if tag in _BLOCK_TAGS and starts_region else parent.region

    def meet(self, other: "Element") -> "Element":
        """Return the lowest common ancestor of this element and ``other``."""
        node = self
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth >= other.depth
                else (node, other.parent)
            )
        return node


def _infer_role(tag: str, share: float | None, parent: Element) -> str | None:
    """Infer an element's role, if any, from its tag and the content share of its names.

    An article's header contains its title, so its tag alone does not make it boilerplate.
    """
    if tag in _BOILERPLATE_TAGS and not (
        tag == "header"
        and ("article" in parent.tags or role_from_share(share) == CONTENT)
    ):
        return FURNITURE
    return role_from_share(share) or (CONTENT if tag in _CONTENT_TAGS else None)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


@dataclass(frozen=True, slots=True)
class Block:
    """A block's whitespace-normalised text, its innermost containing element, and its link density."""

    text: str
    element: Element
    linked: float


class _BlockParser(HTMLParser):
    """Parser that tracks the stack of open elements and closes those with implied or missing end tags."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self._lexicon = lexicon
        self.blocks: list[Block] = []
        self._open = Element("", {}, None, lexicon)
        self._open_tags = Counter()
        self._parts = []
        self._holder = None
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open.block.tag, ()):
                self._close(self._open.block.tag)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._open = Element(tag, dict(attrs), self._open, self._lexicon)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open.unread:
            return
        self._parts.append(data)
        if data.strip():
            self._holder = self._open.meet(self._holder or self._open)
            self._linked += len(data.strip()) * ("a" in self._open.tags)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._holder, min(self._linked / len(text), 1))
            )
        self._parts, self._holder, self._linked = [], None, 0

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag. An inline end tag with no match in its block is ignored."""
        is_inline = tag not in _BLOCK_TAGS and tag not in _SKIPPED_TAGS
        target = self._open
        while target.tag != tag:
            if is_inline and target is target.block:
                return
            target = target.parent
        while self._open is not target.parent:
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent


def parse_leaf_blocks(html: str, lexicon: Lexicon = Lexicon()) -> list[Block]:
    """Return the blocks with visible text, in document order. A truncated trailing tag or comment is dropped."""
    parser = _BlockParser(lexicon)
    # The newline flushes trailing text that the parser would buffer as a possible character reference.
    parser.feed(html + "\n")
    parser.end_block()
    return parser.blocks
