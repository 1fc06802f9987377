"""Strip the markup from an HTML page and extract its lines of text with their DOM context."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_CODE_TAGS = frozenset("code pre".split())
_TABLE_ROW_TAGS = frozenset("tfoot th thead tr".split())

# Keywords in a class, id or role that indicate boilerplate, a layout modifier, or article content, respectively.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article content entry post story".split())

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A parsed HTML element.

    `outer` is the nearest ancestor that acts as a paragraph container (possibly a table cell), and `depth` is the
    number of such ancestors. `articles` counts the article elements among this element and its ancestors. Elements are
    numbered in document order.
    """

    tag: str
    parent: "Element | None" = None
    style_name: str = ""
    furniture: bool = False
    hidden: bool = False
    article: bool = False
    articles: int = 0
    code: bool = False
    link: bool = False
    heading: str = ""
    number: int = 0
    descendants: int = 0
    chars: int = 0
    holds_title: bool = False
    outer: "Element | None" = field(init=False, default=None)
    depth: int = field(init=False, default=0)

    def __post_init__(self):
        if self.parent:
            in_layout_cell = self.parent.tag == "td" and (
                self.tag in _PARAGRAPH_TAGS or self.tag in _CONTAINER_TAGS
            )
            self.outer = self.parent if in_layout_cell else self.parent.container
            self.depth = self.outer.depth + 1

    @property
    def container(self) -> "Element":
        """This element if it is a paragraph container, otherwise its nearest container ancestor."""
        return self if self.outer is None or self.tag in _CONTAINER_TAGS else self.outer

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return 0 <= other.number - self.number <= self.descendants


@dataclass
class Line:
    """A block of text, with its link character count and the element in which it starts."""

    text: str
    link_chars: int
    element: Element


def extract_page_lines(page: str) -> list[Line]:
    """Return the visible, non-boilerplate text blocks in document order. Never raises on malformed markup."""
    parser = _PageParser()
    position = 0
    while match := _MARKUP.search(page, position):
        parser.text(page[position : match.start()])
        position = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if closing:
            parser.close(tag)
        elif tag in _NON_RENDERED_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
        elif tag:
            parser.open(tag, attributes)
    parser.text(page[position:])
    return parser.lines()


class _PageParser:
    def __init__(self):
        self._elements = [Element("html")]
        self._current = self._elements[0]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[list[tuple[str, Element]]] = [[]]

    def text(self, raw: str) -> None:
        if raw:
            self._blocks[-1].append((raw, self._current))
            self._current.chars += len(raw.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or tag == "hr":
            self.close("p")
        if tag == "br":
            self.text(" ")
        if tag == self._current.tag and tag in _SIBLING_CLOSED_TAGS:
            self.close(tag)
        if (
            tag not in _VOID_TAGS
            and tag not in ("html", "head")
            and not re.search(r"""(?:^|["'\s])/$""", attributes)
        ):
            self._current = _build_element(tag, attributes, self._current)
            self._current.number = len(self._elements)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if (tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS) and self._blocks[-1]:
            self._blocks.append([])
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def lines(self) -> list[Line]:
        self._spread_marks()
        lines = []
        for block in self._blocks:
            parts = [
                (html.unescape(raw), element)
                for raw, element in block
                if not (element.furniture or element.hidden)
            ]
            if text := " ".join("".join(part for part, _ in parts).split()):
                link_chars = sum(
                    len(part.strip()) for part, element in parts if element.link
                )
                lines.append(
                    Line(
                        text,
                        link_chars,
                        next(element for part, element in parts if part.strip()),
                    )
                )
        return lines

    def _spread_marks(self) -> None:
        """Propagate boilerplate flags to descendants, unless the element wraps the title and most of the page."""
        for element in reversed(self._elements[1:]):
            element.parent.descendants += 1 + element.descendants
            element.parent.chars += element.chars
            element.parent.holds_title |= element.holds_title
        title_chars = sum(
            element.chars for element in self._elements if element.tag == "h1"
        )
        non_title_chars = self._elements[0].chars - title_chars
        for element in self._elements[1:]:
            parent = element.parent
            has_main_content = (
                element.tag == "article"
                or element.chars - title_chars > non_title_chars / 2
            )
            wraps_page = (
                element.holds_title and has_main_content and element.tag != "header"
            )
            is_article_heading = element.tag in HEADING_TAGS and _is_article_header(
                parent.container
            )
            element.furniture = not is_article_heading and (
                parent.furniture or (element.furniture and not wraps_page)
            )


def _is_article_header(element: Element) -> bool:
    words = {element.tag, *split_name_words(element.style_name)}
    if "header" not in words or element.parent.furniture:
        return False
    return (
        element.article
        or element.parent.tag == "main"
        or not _ARTICLE_WORDS.isdisjoint(words)
    )


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _get_semantic_names(tag, attrs, parent) if attrs else []
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return Element(
        tag,
        parent,
        style_name=attrs.get("class", ""),
        furniture=tag in _BOILERPLATE_TAGS or any(map(_is_boilerplate_name, names)),
        hidden=parent.hidden or bool(hidden),
        article=parent.article
        or tag == "article"
        or attrs.get("itemprop") == "articleBody",
        articles=parent.articles + (tag == "article"),
        code=parent.code or tag in _CODE_TAGS,
        link=(parent.link and tag not in _CONTAINER_TAGS)
        or (tag == "a" and "href" in attrs),
        heading=tag if tag in HEADING_TAGS else parent.heading,
        holds_title=tag in ("h1", "main"),
    )


def _get_semantic_names(tag: str, attrs: dict[str, str], parent: Element) -> list[str]:
    """Return the attribute values that identify the element's role in the page.

    Names in syntax-highlighted code and article tables are ignored because they describe the code or table, not the
    page. Heading ids are ignored because they repeat the heading text.
    """
    if (
        tag in ("body", "main")
        or (tag == "span" and parent.code)
        or (tag in _TABLE_ROW_TAGS and parent.article)
    ):
        return []
    attr_names = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    label = attrs.get("aria-label", "").split()
    return " ".join(attrs.get(name, "") for name in attr_names).split() + (
        label if len(label) <= 2 else []
    )


def _is_boilerplate_name(name: str) -> bool:
    words = split_name_words(name)
    return not _BOILERPLATE_WORDS.isdisjoint(words) and _LAYOUT_WORDS.isdisjoint(
        words[:-1]
    )


def split_name_words(name: str) -> list[str]:
    """Split a class name or id into lowercase words, regardless of naming convention."""
    return [part.lower() for part in _NAME_PART.findall(name)]
