"""Extract lines of text from HTML, regardless of formatting or malformed markup.

Block-level tags end a line. Markup and elements identified as boilerplate are removed, and each
line keeps a reference to its layout container. Runs in linear time in the length of the page.
"""

import html
import re
import string
from collections import Counter
from dataclasses import dataclass, field

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>
              .*?(?:</(?P=raw)\s*>|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_BOILERPLATE_TAGS = _name_set(
    "aside button canvas dialog footer menu nav object select svg template video"
)
_CONTAINER_TAGS = _name_set(
    "article aside body center dialog div footer form header main menu nav td"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _name_set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr html li ol p pre section summary table tbody tfoot th thead tr ul"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | {"p"}
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
# Keywords in a class, id or role that indicate boilerplate, a page header, or the main content.
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "foot footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget"
)
_HEADER_WORDS = _name_set("header masthead topbar")
_MAIN_CONTENT_WORDS = _name_set("article content entry main post story")
# Class names with these qualifiers describe an element's context or topic, e.g. "has-sidebar".
_QUALIFIERS = _name_set("category has no tag with without")
# Matches entire headings that introduce reader comments, related links or ads.
_BOILERPLATE_HEADING = re.compile(
    r"""[\d\s]*+
    (?: (?:reader\ |user\ )?comments? | replies | leave\ a\ (?:comment|reply)
      | kommentare | commentaires | comentarios
      | related\ (?:articles|posts|stories) | advertisement | sponsored
    )[\d\s():]*+""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its line range. ``furniture`` flags it as boilerplate.

    ``block`` and ``box`` are the nearest block-level element and layout container, possibly itself.
    """

    tag: str
    parent: "Element | None"
    first_line: int
    end_line: int = 0
    block: "Element | None" = None
    box: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    is_head: bool = False
    in_main: bool = False
    holds_title: bool = False

    def continues(self, other: "Element") -> bool:
        """Return whether this container is in ``other``, directly wraps it, or is a matching sibling."""
        is_nested = (
            other.first_line <= self.first_line and self.end_line <= other.end_line
        )
        is_matching_sibling = (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )
        return is_nested or is_matching_sibling or self is other.parent.box


@dataclass(slots=True)
class Line:
    """The text of a block. ``weight`` is its character count, excluding possible navigation links."""

    element: Element
    is_title: bool
    parts: list[str] = field(default_factory=list)
    weight: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def extract_page_lines(page: str) -> list[Line]:
    """Return the non-boilerplate lines of ``page`` in order, with character references decoded."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._current = Element("", None, 0)
        self._current.block = self._current
        self._elements: list[Element] = []
        self._open_tags = Counter()
        self._lines: list[Line] = []
        self._line: Line | None = None
        self._in_link = False
        self._inline_furniture: Element | None = None

    def add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        visible_chars = len(text.strip())
        if self._inline_furniture or not (visible_chars or self._line):
            return
        if self._line is None:
            self._line = Line(self._current, self._open_tags["h1"] > 0)
            self._lines.append(self._line)
        self._line.parts.append(text)
        if not self._in_link or self._in_declared_prose():
            self._line.weight += visible_chars

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._line = self._inline_furniture = None
            if tag != "br":
                self.close("p")
            if self._current.tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._pop()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = Element(
            tag, self._current, len(self._lines), in_main=self._current.in_main
        )
        element.block = element if tag in _BLOCK_TAGS else self._current.block
        # In a code block, a class such as "comment" is only syntax highlighting.
        if tag != "span" or not (self._open_tags["pre"] or self._open_tags["code"]):
            _classify_element(element, attributes)
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("h1", "main"):
            self._clear_wrappers(tag)
        if element.furniture and tag not in _BLOCK_TAGS:
            self._inline_furniture = self._inline_furniture or element
        self._current = element
        self._elements.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._line = None
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._current.tag not in _BLOCK_TAGS
        ):
            if self._pop() == tag:
                break

    def finish(self) -> list[Line]:
        while self._current.parent:
            self._pop()
        self._current.box, self._current.end_line = self._current, len(self._lines)
        self._mark_headed_furniture()
        for element in self._elements:
            element.furniture |= element.parent.furniture
            element.box = element.box or element.parent.box
        return [line for line in self._lines if not line.element.furniture]

    def _in_declared_prose(self) -> bool:
        if self._open_tags["article"]:
            return self._current.block.tag in _PROSE_TAGS
        return self._line.is_title and self._current.in_main

    def _mark_headed_furniture(self) -> None:
        """Flag sections as boilerplate based on their opening heading, e.g. "3 comments"."""
        for line_index, line in enumerate(self._lines):
            heading = line.element.block
            section = line.element.block.parent
            if heading.tag in _HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(
                line.text
            ):
                starts_section = (
                    section.tag in ("div", "section")
                    and section.first_line == line_index
                )
                section.furniture |= starts_section and not section.holds_title

    def _pop(self) -> str:
        element, self._current = self._current, self._current.parent
        self._open_tags[element.tag] -= 1
        self._in_link &= element.tag != "a"
        if element is self._inline_furniture:
            self._inline_furniture = None
        element.end_line = len(self._lines)
        # Treat a single-line container as a paragraph, and an entire article as one container.
        is_multiline = element.end_line - element.first_line > 1
        if (
            element.tag in _CONTAINER_TAGS
            and is_multiline
            and not self._open_tags["article"]
        ):
            element.box = element
        return element.tag

    def _clear_wrappers(self, tag: str) -> None:
        """Clear the boilerplate flag on ancestors of the title or main content, overriding keywords."""
        element = self._current
        while element and not element.holds_title:
            if tag == "h1" and (element.is_head or element.tag in _BOILERPLATE_TAGS):
                return
            element.furniture, element.holds_title = False, True
            element = element.parent


def _classify_element(element: Element, raw_attributes: str) -> None:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    element.classes, words = attributes.get("class", ""), set()
    # Ignore a heading's id, which is an anchor generated from its text.
    hint_attributes = (
        ("class", "role") if element.tag in _HEADING_TAGS else ("class", "id", "role")
    )
    for name in " ".join(attributes.get(key, "") for key in hint_attributes).split():
        parts = [
            part.lower().rstrip(string.digits) for part in _NAME_PART.findall(name)
        ]
        if _QUALIFIERS.isdisjoint(parts):
            words.update(parts)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_header = element.tag == "header" or words & _HEADER_WORDS
    element.is_head = bool(
        is_header and not element.in_main and not words & _MAIN_CONTENT_WORDS - {"main"}
    )
    has_boilerplate_hint = (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "form"
        or words & _BOILERPLATE_WORDS
    )
    is_page_root = element.tag in ("html", "body", "main")
    element.furniture = (
        bool(element.is_head or is_hidden or has_boilerplate_hint) and not is_page_root
    )
    element.in_main |= (
        element.tag in ("article", "main") or attributes.get("role") == "main"
    )
