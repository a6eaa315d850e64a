"""Split HTML into blocks of visible text, annotated with structural features from the markup.

The parser runs in linear time and tolerates unclosed, misnested or truncated tags.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tags grouped by role in text extraction: prose, layout, boilerplate, non-text and void elements.
PROSE_TAGS = _parse_name_set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre caption figcaption"
)
_LAYOUT_TAGS = _parse_name_set(
    "html body main article section div center address figure details summary hgroup "
    "ul ol dl table thead tbody tfoot tr hr"
)
_BOILERPLATE_TAGS = _parse_name_set(
    "nav header footer aside form fieldset menu dialog button select"
)
_NON_TEXT_TAGS = _parse_name_set("template svg canvas object video audio datalist")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_CLOSED_BY_SIBLING = _parse_name_set("li dt dd td th")
# Elements that may look like boilerplate but wrap the entire article.
_WRAPPER_TAGS = _parse_name_set("form div section article")

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "nav navbar navigation menu menubar topbar breadcrumb breadcrumbs pagination pager toolbar "
    "header masthead banner footer contentinfo copyright sidebar complementary widget related "
    "cookie cookies consent notice alert dialog modal popup newsletter subscribe signup login "
    "search ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing "
    "social comment comments reply replies respond discussion"
)
# Class name prefixes that indicate a layout or topic rather than boilerplate, as in "has-sidebar".
_MODIFIERS = _parse_name_set("has with without no tag category")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORDS = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block-level tags.

    Attributes:
        tag, parent: The tag name of the block's element and the id of its parent element.
        article: The id of the enclosing article or main element, or 0.
        furniture: The id of the innermost enclosing boilerplate element (menu, advert, etc.), or 0.
        link_share: Link density, as the fraction of the text inside links or inline boilerplate.
    """

    text: str
    tag: str
    parent: int
    article: int
    furniture: int
    link_share: float


class _Scope(NamedTuple):
    """Parser state that applies to the text inside an element."""

    tag: str = "body"
    number: int = 0
    parent: int = 0
    article: int = 0
    furniture: int = 0
    is_linked: bool = False
    is_unseen: bool = False


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long numbers as Python limits int parsing length."""
    return unescape(
        _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def _normalise_whitespace(text: str) -> str:
    return " ".join(text.split())


def _has_boilerplate_name(attrs: dict[str, str]) -> bool:
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    for name in names.split():
        words = [
            word.lower().rstrip("0123456789") for word in _NAME_WORDS.findall(name)
        ]
        if not _BOILERPLATE_KEYWORDS.isdisjoint(words) and words[0] not in _MODIFIERS:
            return True
    return False


def _enter_scope(
    outer: _Scope, tag: str, attrs: dict[str, str], element_id: int
) -> _Scope:
    """Derive an element's scope from its tag, its attributes and the enclosing scope."""
    is_hidden = outer.is_unseen or tag in _NON_TEXT_TAGS
    has_boilerplate_name = False
    is_main = tag == "main"
    if attrs:
        style = attrs.get("style", "").replace(" ", "")
        is_hidden |= "hidden" in attrs or "display:none" in style
        has_boilerplate_name = tag not in (
            "html",
            "body",
            "h1",
        ) and _has_boilerplate_name(attrs)
        is_main |= attrs.get("role") == "main"
    if tag not in _BLOCK_TAGS:
        return _Scope(
            *outer[:5],
            outer.is_linked or has_boilerplate_name or "href" in attrs,
            is_hidden,
        )

    boilerplate_id = (
        element_id
        if has_boilerplate_name or tag in _BOILERPLATE_TAGS
        else outer.furniture
    )
    # A headline is often inside the article's own header, so do not treat it as boilerplate.
    if is_main or (tag == "h1" and outer.parent == outer.article != 0):
        boilerplate_id = 0
    article_id = element_id if is_main or tag == "article" else outer.article
    return _Scope(
        tag,
        element_id,
        outer.number,
        article_id,
        boilerplate_id,
        outer.is_linked,
        is_hidden,
    )


class Page:
    """A parsed HTML document with its `title`, `links` and text `blocks`.

    Attributes:
        sections: The block index range of each element containing multiple blocks, innermost first.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.links: list[str] = []
        self.blocks: list[Block] = []
        self.sections: list[range] = []
        self._wrappers: set[int] = set()
        self._scope = _Scope()
        self._stack: list[tuple[str, _Scope, int]] = []
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        parts = [None, None, None, None, *_MARKUP.split(html)]
        tokens = zip(*(parts[field::5] for field in range(5)))
        for token_idx, (raw_tag, raw_text, tag, raw_attrs, text) in enumerate(tokens):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), raw_attrs, token_idx)
            elif raw_tag and not self.title and raw_tag.lower() == "title":
                self.title = _normalise_whitespace(_unescape_html(raw_text))
            if text and not self._scope.is_unseen:
                self._pieces.append(_unescape_html(text))
                if self._scope.is_linked:
                    self._linked += len(self._pieces[-1].strip())
        self._close_block()
        while self._stack:
            self._end(self._stack[-1][0])
        self._unwrap_article()

    def _unwrap_article(self) -> None:
        """Unmark a boilerplate wrapper that has an h1 and more prose than the page's content."""
        headline_wrappers = self._wrappers & {
            block.furniture for block in self.blocks if block.tag == "h1"
        }
        text_lengths = Counter()
        for block in self.blocks if headline_wrappers else ():
            if block.tag == "p" or not block.furniture:
                text_lengths[block.furniture] += len(block.text)
        if wrapper_id := max(
            [0, *sorted(headline_wrappers)],
            key=lambda element_id: text_lengths[element_id],
        ):
            self.blocks = [
                block._replace(furniture=0) if block.furniture == wrapper_id else block
                for block in self.blocks
            ]

    def _close_block(self) -> None:
        if not self._pieces:
            return
        if text := _normalise_whitespace("".join(self._pieces)):
            tag, _, parent_id, article_id, boilerplate_id, *_ = self._scope
            link_density = min(self._linked / len(text), 1.0)
            self.blocks.append(
                Block(text, tag, parent_id, article_id, boilerplate_id, link_density)
            )
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str, element_id: int) -> None:
        if tag in _BLOCK_TAGS:
            self._close_block()
            current_tag = self._scope.tag
            if current_tag == "p" or (
                tag in _CLOSED_BY_SIBLING and current_tag in _CLOSED_BY_SIBLING
            ):
                self._end(current_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and raw_attrs.endswith("/")):
            return
        matches = _ATTRIBUTE.findall(raw_attrs) if raw_attrs else ()
        attrs = {
            name.lower(): double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in matches
        }
        if "href" in attrs:
            self.links.append(_unescape_html(attrs["href"]))
        self._stack.append((tag, self._scope, len(self.blocks)))
        self._open[tag] += 1
        self._scope = _enter_scope(self._scope, tag, attrs, element_id)
        if tag in _WRAPPER_TAGS:
            self._wrappers.add(element_id)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, outer, first_block = self._stack.pop()
            if closed_tag in _BLOCK_TAGS:
                self._close_block()
                if len(self.blocks) - first_block > 1:
                    self.sections.append(range(first_block, len(self.blocks)))
            self._open[closed_tag] -= 1
            self._scope = outer
