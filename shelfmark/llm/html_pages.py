"""Parse a possibly malformed HTML page into nested containers and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
_CONTAINERS = _name_set("body main article section div td center form")
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_LISTS = _name_set("ul ol dl table div section")
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | _LISTS
    | _name_set(
        "p li dt dd tr th thead tbody tfoot caption pre blockquote address figure figcaption details summary "
        "fieldset hgroup header footer nav aside menu dialog"
    )
)
_BREAKS = _name_set("br hr")
_VOID_TAGS = _BREAKS | _name_set(
    "area base col embed img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _name_set("script style title textarea noscript noframes iframe")
_BOILERPLATE_TAGS = _name_set(
    "nav aside footer menu dialog button select label svg template object video audio canvas"
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "dt": (_name_set("dt dd"), _name_set("dl")),
    "dd": (_name_set("dt dd"), _name_set("dl")),
    "tr": (_name_set("tr"), _name_set("table")),
    "td": (_name_set("td th"), _name_set("tr table")),
    "th": (_name_set("td th"), _name_set("tr table")),
    "a": (_name_set("a"), _BLOCKS),
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comentarios "
    "comment commentaires commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus foot footer gdpr kommentare login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo publicidad publicite recommended related replies reply respond responses share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending werbung widget"
)
_ARTICLE_WORDS = _name_set(
    "article articlebody body content entry main post story text"
)
# Classes such as "has-sidebar" that describe the page's state or topic rather than the element itself.
_STATE_CLASS = re.compile(
    r"(?:has|with|without|no|is|tag|category)[-_]|.*[-_](?:with|has|no)[-_]"
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _NON_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

_MAX_PATH_SEGMENTS = 5
# Limit the stack depth searched for unclosed elements to keep parsing linear.
_SEARCH_DEPTH = 64
_MENU_LINK_DENSITY = 0.7


@dataclass(eq=False)
class Element:
    """An HTML element. ``step`` is its path segment: the tag and first class, with digits removed.

    ``path`` holds the last few segments of its DOM path. ``numbers`` holds the digits from its classes,
    which can distinguish elements with the same path, such as grid columns. ``is_furniture`` marks
    boilerplate, and ``is_suspect`` marks boilerplate candidates.
    """

    tag: str
    step: str
    path: tuple[str, ...]
    parent: Element | None = None
    numbers: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    looks_like_article: bool = False
    in_article: bool = False
    has_title: bool = False
    has_main: bool = False
    chars: int = 0
    link_chars: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINERS

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADINGS

    @property
    def has_class(self) -> bool:
        return self.step != self.tag

    @property
    def path_text(self) -> str:
        return ">".join(self.path)

    @property
    def numbered_path(self) -> str:
        return f"{self.path_text} {self.numbers}".rstrip()


@dataclass
class Page:
    """A parsed page: ``elements`` in document order (parents first) and ``blocks`` as (owner element, text) pairs."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", "body", ("body",))]
    )
    blocks: list[tuple[Element, str]] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML leniently, approximating browser behavior. Malformed input is never rejected."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            parser.add_text(source[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            parser.close(tag)
        elif tag in _NON_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _END_TAGS[tag].search(source, position).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    """Tracks a stack of open tags and the innermost element owning each one's text. Plain inline tags add no element."""

    def __init__(self):
        self._page = Page()
        self._open: list[tuple[str, Element]] = [("body", self._page.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._page.elements[0]

    def add_text(self, text: str) -> None:
        owner = self._open[-1][1]
        if owner.tag not in _BLOCKS:
            return
        if "&" in text:
            text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self._pieces.append(text)
        self._holder = owner
        if self._open_tags["a"]:
            owner.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS or tag in _BREAKS:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCKS
            and tag != "a"
        ):
            return
        if tag in _BLOCKS and self._open_tags["p"]:
            self.close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        owner = self._open[-1][1]
        if tag in _BLOCKS or tag in _BOILERPLATE_TAGS or attributes:
            element = _build_element(tag, attributes, owner)
            if tag in _BLOCKS or element.is_furniture or element.is_suspect:
                self._page.elements.append(owner := element)
        self._open.append((tag, owner))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _BREAKS:
            self._end_block()
        if tag in _HEADINGS:
            self._close_nearest(_HEADINGS, _CONTAINERS)
        elif tag in _BLOCKS or tag in _BOILERPLATE_TAGS:
            while self._open_tags[tag] and self._pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._close_nearest(frozenset([tag]), _BLOCKS)

    def finish(self) -> Page:
        """Aggregate text lengths bottom-up and flag boilerplate, exempting candidates that are page wrappers."""
        self._end_block()
        page_chars = sum(len(text) for _, text in self._page.blocks)
        for element in reversed(self._page.elements[1:]):
            wraps_page = (
                element.has_main or element.has_title and 2 * element.chars > page_chars
            )
            is_menu = (
                element.tag in _LISTS
                and element.link_chars > _MENU_LINK_DENSITY * element.chars
            )
            element.is_furniture |= (
                element.is_suspect
                and not wraps_page
                or is_menu
                and not element.has_title
            )
            if not element.is_furniture:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.has_title |= element.has_title
                parent.has_main |= element.has_main
        for element in self._page.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        return self._page

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._page.blocks.append((self._holder, text))
                self._holder.chars += len(text)
            self._pieces.clear()

    def _close_nearest(
        self, tags: frozenset[str], boundary_tags: frozenset[str]
    ) -> None:
        for depth in range(1, min(len(self._open), _SEARCH_DEPTH)):
            tag = self._open[-depth][0]
            if tag in tags:
                for _ in range(depth):
                    self._pop()
            if tag in tags or tag in boundary_tags:
                return

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    segment = tag
    numbers = ""
    words = set()
    hidden = False
    if attribute_text:
        attrs = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        names = f"{attrs.get('class', '')} {'' if tag in _HEADINGS else attrs.get('id', '')}".split()
        names = [name for name in names if not _STATE_CLASS.match(_to_kebab_case(name))]
        if names:
            segment = f"{tag}.{re.sub(r'[\d>]+', '', names[0].lower())}"
            numbers = " ".join(re.findall(r"\d+", attrs.get("class") or names[0]))
        for name in filter(None, [*names, attrs.get("role"), attrs.get("itemprop")]):
            words.update(re.findall("[a-z]+", f"{name.lower()} {_to_kebab_case(name)}"))
        hidden = "hidden" in attrs or attrs.get("aria-hidden", "").lower() == "true"
        hidden = hidden or bool(_INVISIBLE.search(attrs.get("style", "").lower()))
    looks_like_article = tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(
        words
    )
    # An article's header contains its title; treat any other header as a site header.
    is_site_header = (tag == "header" or "header" in words) and not (
        parent.in_article or looks_like_article
    )
    return Element(
        tag,
        segment,
        (*parent.path[1 - _MAX_PATH_SEGMENTS :], segment),
        parent,
        # Ignore digits in classes like "text-1" and "text-2", which only enumerate sections of one article.
        numbers="" if looks_like_article else numbers,
        is_furniture=hidden or tag in _BOILERPLATE_TAGS,
        is_suspect=is_site_header
        or tag == "form"
        or not _BOILERPLATE_WORDS.isdisjoint(words),
        looks_like_article=looks_like_article,
        in_article=parent.in_article or tag in ("article", "main"),
        has_title=tag == "h1",
        has_main=tag == "main",
    )


def _to_kebab_case(name: str) -> str:
    """Convert a name to kebab case, e.g. ``userComments`` to ``user-comments``."""
    return "-".join(_NAME_WORD.findall(name)).lower()
