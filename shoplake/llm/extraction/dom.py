"""Parse HTML into leaf blocks: runs of visible text between block-level tags, with their enclosing elements.

The parser tolerates malformed HTML. Unclosed tags are closed roughly as a browser would close them, and
parsing time is linear in the page length regardless of nesting depth.
"""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Element categories, based on the HTML standard.
BLOCK_LEVEL_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
TEXT_ONLY_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr", "td", "th"], ["table"]),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """A DOM element.

    ``names`` holds its class, id, role and itemprop values. ``box`` is the element itself if it is block-level,
    otherwise its nearest block-level ancestor. ``is_anchor`` is true if its only name is an id, as on a link target.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.names = ""
        self.is_anchor = False
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in BLOCK_LEVEL_TAGS else self
        self.is_link = tag == "a" or bool(parent and parent.is_link)
        self.is_hidden = tag in NON_PROSE_TAGS or bool(parent and parent.is_hidden)
        if attributes and tag not in ("html", "body"):
            values = {
                name.lower(): value
                for name, value in ATTRIBUTE_PATTERN.findall(attributes)
            }
            self.names = " ".join(
                [
                    values[name]
                    for name in ("class", "id", "role", "itemprop")
                    if name in values
                ]
            )
            self.is_anchor = self.names == values.get("id")
            self.is_hidden |= "hidden" in values or bool(
                HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
            )


class Block(NamedTuple):
    """A run of text with whitespace collapsed, its containing element, and its link density."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed HTML page, with its ``elements`` and leaf ``blocks`` in document order."""

    def __init__(self, source: str):
        self.elements = [Element("", "", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._run = []
        position = 0
        while markup := MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                tag = tag.lower()
                is_self_closing = attributes == "/" or attributes.endswith(
                    (" /", '"/', "'/")
                )
                if tag in RAW_TEXT_END_PATTERNS and not is_self_closing:
                    position = RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
                else:
                    self._start(tag, attributes, is_self_closing)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            decoded = (
                html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._run.append((decoded, self._current))

    def _start(self, tag: str, attributes: str, is_self_closing: bool) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            if self._current.box.tag in TEXT_ONLY_TAGS:
                self._close(self._current.box)
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            for stack in (self._open[tag_to_close] for tag_to_close in tags_to_close):
                if stack and not any(
                    self._open[t] and self._open[t][-1].depth > stack[-1].depth
                    for t in scope_tags
                ):
                    self._close(stack[-1])
        if not is_self_closing and tag not in VOID:
            self._current = Element(tag, attributes, self._current)
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        box, stack = self._current.box, self._open[tag]
        if tag in BLOCK_LEVEL_TAGS:
            self._end_block()
        elif tag == "br":
            self._add_text(" ")
        # A misnested formatting end tag does not close block-level elements opened inside it.
        if stack and (
            tag in BLOCK_LEVEL_TAGS
            or tag == "a"
            or stack[-1].is_hidden
            or stack[-1].depth > box.depth
        ):
            self._close(stack[-1])

    def _close(self, element: Element) -> None:
        while self._current.depth >= element.depth:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _end_block(self) -> None:
        run, self._run = self._run, []
        if run and (text := " ".join("".join([part for part, _ in run]).split())):
            parts = [
                (size, element) for part, element in run if (size := len(part.strip()))
            ]
            first, last = parts[0][1], parts[-1][1]
            link_density = sum(
                [size for size, element in parts if element.is_link]
            ) / sum([size for size, _ in parts])
            self.blocks.append(
                Block(text, first if first is last else first.box, link_density)
            )
