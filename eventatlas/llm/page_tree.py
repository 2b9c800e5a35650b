"""A lenient HTML parser that builds a tree of block containers, with text nodes as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"

# Containers nested deeper than this are flattened into their ancestor; their text is preserved.
MAX_DEPTH = 64

# HTML elements grouped by how the parser handles them. All others are inline.
_CONTAINER_TAGS = set(
    "article aside body center details dialog div dl fieldset figure footer form header main menu "
    "nav ol section table td ul".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_SUBHEADING_TAGS = {"h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_RE = re.compile(
    r"\b(?:ads?|advert\w*|alert|banner|bread ?crumbs?|comments?(?:box|list)?|complementary|consent"
    r"|contentinfo|cookies?(?:bar)?|(?:main|site|sub|top)?(?:footer|menu|nav)|masthead|modal|navbar"
    r"|navigation|news ?letter|notice|pagination|pop ?up|promo\w*|related|replies|share|sharing"
    r"|side ?bar|site ?header|social|sponsor\w*|subscribe|top ?bar)\b"
)
# Subheadings that indicate boilerplate, in English, German, French and Spanish.
_BOILERPLATE_CAPTION_RE = re.compile(
    r"[\W\d]*+(?:(?:readers?'? )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|related(?: articles| posts| stories)?|most (?:popular|read)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""(?:"[^"]*"|'[^']*'|[^"'])*?\s(?:hidden\b|style\s*=\s*["'][^"']*display:\s*none)""",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Node:
    """A container node with `children`, or a text node with consecutive text `blocks`."""

    tag: str
    name: str = ""
    parent: "Node | None" = None
    depth: int = 0
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0
    has_headline: bool = False
    opens_section: bool = False

    def add(self, tag: str, name: str = "") -> "Node":
        """Append a child and return it."""
        self.children.append(Node(tag, name, self, self.depth + 1))
        return self.children[-1]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def runs(self) -> Iterator["Node"]:
        """Yield the text nodes of this subtree in document order."""
        return (node for node in self.walk() if node.blocks)

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node's ancestors, innermost first."""
        node = self
        while node := node.parent:
            yield node

    @property
    def chars(self) -> int:
        """The total length of the text in this subtree."""
        return sum(len(block) for node in self.walk() for block in node.blocks)

    @property
    def is_landmark(self) -> bool:
        """Whether this node is a content landmark (`<article>` or `<main>`)."""
        return self.tag in ("article", "main")

    @property
    def caption(self) -> str:
        """This container's leading subheading, or an empty string if it has none."""
        first = self.children[:1]
        if first and first[0].tag in _SUBHEADING_TAGS:
            first = first[0].children[:1]
        return first[0].blocks[0] if first and first[0].opens_section else ""

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this node as boilerplate, such as a menu, ad or footer."""
        if self.tag == "header" and any(node.is_landmark for node in self.ancestors()):
            return False
        if self.tag in _BOILERPLATE_TAGS:
            return True
        is_reply = self.tag == "article" and any(
            node.tag == "article" for node in self.ancestors()
        )
        keyword_match = _BOILERPLATE_NAME_RE.search(
            self.name
        ) or _BOILERPLATE_CAPTION_RE.fullmatch(self.caption)
        # Names such as "with-sidebar" or "tag-social" also appear on the article's own wrappers.
        return bool(is_reply or keyword_match) and not any(
            leaf.has_headline
            for node in self.walk()
            if node.is_landmark
            for leaf in node.runs()
        )


class _OpenElement(NamedTuple):
    """An element that is still open. `block` is the stack index of the nearest block element."""

    tag: str
    box: Node
    block: int
    in_link: bool
    is_mute: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.stack = [_OpenElement("", Node("#page"), 0, False, False)]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def text(self, raw_text: str) -> None:
        if not self.stack[-1].is_mute:
            self.pieces.append(unescape(raw_text))
            self.link_chars += (
                len(self.pieces[-1].strip()) if self.stack[-1].in_link else 0
            )

    def end_block(self) -> None:
        if block := " ".join("".join(self.pieces).split()):
            parent = self.stack[-1].box
            leaf = (
                parent.children[-1]
                if parent.children and parent.children[-1].blocks
                else parent.add(TEXT_TAG)
            )
            if not leaf.blocks:
                leaf.opens_section = (
                    self.stack[self.stack[-1].block].tag in _SUBHEADING_TAGS
                )
            leaf.blocks.append(block)
            leaf.link_chars += min(self.link_chars, len(block))
            leaf.has_headline |= self.open_tags["h1"] > 0
        self.pieces, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if is_block:
            tags_to_close = ["p", *_IMPLICITLY_CLOSED_TAGS.get(tag, "").split()]
            while (innermost := self.stack[self.stack[-1].block].tag) in tags_to_close:
                self.end(innermost)

        _, container, block_index, in_link, is_ignored = self.stack[-1]
        name = ""
        if attributes and tag not in ("html", "body"):
            name = " ".join(
                _NAME_PART_RE.findall(" ".join(_NAME_ATTRIBUTE_RE.findall(attributes)))
            ).lower()
            is_ignored |= bool(_HIDDEN_ATTRIBUTE_RE.match(attributes))
        if is_block:
            block_index = len(self.stack)
            if (name or tag in _CONTAINER_TAGS) and container.depth < MAX_DEPTH:
                container = container.add(tag, name)
        elif tag in _IGNORED_TAGS or (
            _BOILERPLATE_NAME_RE.search(name) and not self.open_tags["pre"]
        ):
            is_ignored = True
        self.stack.append(
            _OpenElement(tag, container, block_index, in_link or tag == "a", is_ignored)
        )
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. Inline tags never close a block."""
        is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
        if is_block:
            self.end_block()
        if not self.open_tags[tag]:
            return
        if (
            is_block
            or tag == "a"
            or self.stack[-1].is_mute
            or self.stack[-1].tag == tag
        ):
            closed_tag = None
            while closed_tag != tag:
                if (
                    self.stack[-1].block == len(self.stack) - 1
                    and not self.stack[-1].is_mute
                ):
                    self.end_block()
                closed_tag = self.stack.pop().tag
                self.open_tags[closed_tag] -= 1


def parse_page(html: str) -> Node:
    """Parse any string into a page tree, tolerating unclosed, unmatched or truncated tags.

    Character references are decoded, and whitespace within a block collapses to one space. A line
    break ends a block. Scripts, styles, comments, form controls and hidden elements are dropped.
    """
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP_RE.finditer(html):
        if markup.start() > offset:
            builder.text(html[offset : markup.start()])
        offset = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[offset:])
    builder.end_block()
    return builder.stack[0].box
