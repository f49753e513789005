"""Split HTML into text blocks, each annotated with the page region it belongs to."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level tags, void tags (no content) and raw text tags (content is not parsed as markup).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")

# Tags whose text is not part of the visible page content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Tags whose text is not expected to resemble the page's prose: code, quotations and tables.
VERBATIM_TAGS = frozenset("blockquote pre table".split())

# Tags, roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Prefixes indicating that a class describes a layout or topic, as in `has-sidebar` or `tag-social`.
QUALIFIERS = frozenset("category has is layout no tag with without".split())

_HEADINGS = {f"h{rank}": rank for rank in range(1, 7)}
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
# Possessive quantifiers keep matching linear-time, even on malformed markup.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text segment between block-level tags."""

    text: str
    link_density: float
    level: int  # 2 inside an article, 1 inside the main content, otherwise 0
    aside: bool  # inside boilerplate such as a menu, footer, advert or comment
    heading: int  # heading level from 1 to 6, or 0 if not a heading
    parent: int  # parent id, shared by blocks whose elements are siblings
    verbatim: (
        bool  # inside code, a quotation or a table within the article or main content
    )


class _Element(NamedTuple):
    """An open element and its text context, including state inherited from its ancestors."""

    tag: str = ""
    level: int = 0
    furniture: str = ""
    heading: int = 0
    is_link: bool = False
    is_unseen: bool = False
    box: int = 0
    parent_box: int = 0
    is_verbatim: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank text blocks of a page in document order."""
    parser = _PageParser()
    position = 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attrs = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _RAW_TEXT_ENDS:
            parser.open(tag, raw_attrs, position)
        elif not raw_attrs.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Parser state: the stack of open elements, the current text buffer and completed blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        if not raw or element.is_unseen:
            return
        text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        self._after_break &= text.isspace()
        if element.is_link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str, position: int) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
            return
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and raw_attrs.endswith("/")
        ):
            self._open.append(
                _create_child_element(self._open[-1], tag, raw_attrs, position)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. An unmatched block tag only ends the block."""
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            # An article's header contains its headline as well as boilerplate bylines and dates.
            is_headline = (
                element.furniture == "header" and element.level and element.heading
            )
            is_boilerplate = bool(element.furniture) and not is_headline
            link_density = self._link_chars / len(text)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.level,
                    is_boilerplate,
                    element.heading,
                    element.parent_box,
                    element.is_verbatim,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _create_child_element(
    parent: _Element, tag: str, raw_attrs: str, position: int
) -> _Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attrs.get("role", "").lower()
    level = 2 if "article" in (tag, role) else int("main" in (tag, role))
    boilerplate = tag if tag in BOILERPLATE_TAGS else ""
    if attrs and not (boilerplate or level or tag in ("html", "body")):
        boilerplate = _find_boilerplate_word(
            f"{role} {attrs.get('class', '')} {attrs.get('id', '')}"
        )
    # Some sites wrap the whole page in a form, and main content never inherits boilerplate status.
    inherited = (
        "" if level == 1 or (level and parent.furniture == "form") else parent.furniture
    )
    is_block = tag in BLOCK_TAGS
    is_hidden = (
        tag in NON_TEXT_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        or bool(boilerplate and not is_block and not parent.heading)
    )
    return _Element(
        tag,
        max(level, parent.level),
        inherited or boilerplate,
        _HEADINGS.get(tag, 0 if is_block else parent.heading),
        parent.is_link or (tag == "a" and "href" in attrs),
        parent.is_unseen or is_hidden,
        position if is_block else parent.box,
        parent.box if is_block else parent.parent_box,
        not level and (parent.is_verbatim or tag in VERBATIM_TAGS),
    )


def _find_boilerplate_word(names: str) -> str:
    for name in names.split():
        for word in map(str.lower, _NAME_PARTS.findall(name)):
            if word in QUALIFIERS:
                break
            if word in BOILERPLATE_WORDS:
                return word
    return ""
