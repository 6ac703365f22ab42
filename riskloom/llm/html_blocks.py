"""Segment an HTML page into text blocks annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by the next start tag of the same name, unless a list or table was opened in between.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_LIST_TAGS = frozenset("dl menu ol table ul".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Class names that describe the page's layout or topic rather than the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its text length and landmark information."""

    tag: str
    parent: "Element | None" = None
    unread: bool = False
    in_link: bool = False
    in_heading: bool = False
    marks: frozenset[str] = frozenset()
    landmark: str | None = None
    n_chars: int = 0
    holds_title: bool = False
    open_item: "Element | None" = None


@dataclass(frozen=True, slots=True)
class TextBlock:
    """Whitespace-normalized text between two block boundaries, and the element in which it starts."""

    text: str
    link_share: float
    element: Element


def parse_page(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's text blocks in order and its elements, parents first. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # HTMLParser fails on unknown marked sections (treated here as comments) and overlong numeric character references.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.current = Element("")
        self.blocks: list[TextBlock] = []
        self.elements = [self.current]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._start: Element | None = None
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._inside_unread_tag():
            self._end_block()
            self._close("p")
            if self.current.open_item and self.current.open_item.tag == tag:
                self._close(tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br" and not self.current.unread:
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._open[tag] += 1
            self.current = _build_element(
                tag, {name: value or "" for name, value in attrs}, self.current
            )
            self.elements.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._inside_unread_tag():
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.current.unread:
            return
        self._parts.append(data)
        if not data.isspace():
            self._start, self._after_break = self._start or self.current, False
            if self.current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.n_chars += element.n_chars
            element.parent.holds_title |= element.holds_title

    def _inside_unread_tag(self) -> bool:
        return self.current.unread and any(self._open[tag] for tag in _SKIPPED_TAGS)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(text, self._link_chars / len(text), self._start)
            )
            self._start.n_chars += len(text)
        self._parts, self._start, self._link_chars, self._after_break = (
            [],
            None,
            0,
            False,
        )


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(tag, parent, holds_title=tag in ("h1", "main"))
    element.unread = parent.unread or tag in _SKIPPED_TAGS
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.in_heading = tag in _HEADING_TAGS or (
        parent.in_heading and tag not in _BLOCK_TAGS
    )
    element.open_item = (
        element
        if tag in _ITEM_TAGS
        else None if tag in _LIST_TAGS else parent.open_item
    )
    role = attributes.get("role", "").lower()
    element.landmark = next(
        (name for name in (tag, role) if name in ("article", "main")), None
    )
    element.marks = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_ROLES & {role}
    if attributes and tag not in ("html", "body", "main"):
        element.unread |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            class_and_id = _MODIFIER_CLASS_PATTERN.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            element.marks |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(class_and_id))
            )
    return element
