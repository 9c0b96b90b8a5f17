"""Parse raw, possibly malformed HTML into text blocks annotated with their root-to-leaf tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Block-level elements from the HTML standard; all other tags are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol"
    " search section table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag closes implicitly, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_NEXT_TAG = re.compile(r"\s*+(?:<(\w++))?")
# Skip elements that never contain prose. Raw text elements extend to the end of the page if left unclosed.
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
    | frozenset(
        "audio button canvas iframe noscript object select svg template video".split()
    )
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class TagPath:
    """The elements that share the same sequence of tags and names (classes, ids and roles) from the root.

    Unnamed containers are distinguished by their first child tag; otherwise a page's columns would share one path.
    """

    tag: str
    names: str = ""
    parent: "TagPath | None" = None
    is_hidden: bool = False
    n_elements: int = 0


@dataclass(eq=False)
class Block:
    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page: its tag paths (parents before children) and its text blocks in document order."""

    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath("body", n_elements=1)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(raw_html: str) -> Page:
    """Parse HTML into a `Page`, decoding entities and collapsing whitespace, `&nbsp;` and `<br>` to single spaces."""
    parser = _PageParser()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(raw_html, position):
        parser.add_text(raw_html[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if is_end_tag:
            parser.end_element(tag)
        elif tag in _SKIPPED_TAG_END_PATTERNS:
            if tag in unclosed_tags or attributes.endswith("/"):
                continue
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(raw_html, position):
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(raw_html)
            else:
                unclosed_tags.add(tag)
        elif tag:
            parser.start_element(
                tag,
                attributes,
                first_child=_NEXT_TAG.match(raw_html, position)[1] or "",
            )
    parser.add_text(raw_html[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._open = [self.page.paths[0]]
        self._open_tags = Counter()
        self._known: dict[tuple, TagPath] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            self._parts.append(_decode_entities(raw_text))
            self._link_chars += len(self._parts[-1].strip()) if self._in_link else 0

    def start_element(self, tag: str, attributes: str, first_child: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            self._open.append(
                self._child(tag, *_parse_attributes(attributes), first_child)
            )
            self._open[-1].n_elements += 1
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()

    def end_element(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                tag = self._open[-1].tag
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            container = self._open[-1]
            path = (
                container if container.tag in PARAGRAPH_TAGS else self._child("#text")
            )
            self.page.blocks.append(Block(path, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _child(
        self, tag: str, names: str = "", is_hidden: bool = False, first_child: str = ""
    ) -> TagPath:
        key = (
            self._open[-1],
            tag,
            names,
            is_hidden,
            "" if names or tag in PARAGRAPH_TAGS else first_child,
        )
        if key not in self._known:
            self._known[key] = TagPath(tag, names, self._open[-1], is_hidden)
            self.page.paths.append(self._known[key])
        return self._known[key]


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role names (lowercased, without digits) and whether it is hidden."""
    if not attributes:
        return "", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = re.sub(r"[\d_]+|(?<=[a-z])(?=[A-Z])", "-", names).lower().strip()
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return names, is_hidden or bool(
        _INVISIBLE_STYLE.search(values.get("style", "").lower())
    )


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, first truncating long numeric references to stay within Python's integer parsing limit."""
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
