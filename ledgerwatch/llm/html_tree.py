"""Parse HTML into a tree of block elements and text, removing elements marked as boilerplate."""

import re
from collections import Counter
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Content elements, as opposed to layout elements.
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd pre blockquote figure figcaption caption".split()
)

_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select noscript template svg object video audio canvas".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "div section article main form fieldset table thead tbody tfoot tr td th center address details summary".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split()
)
# Class and id keywords that indicate non-article content.
_COMMENT_NAMES = frozenset("comment comments replies reply disqus".split())
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead topbar footer sidebar aside widget related
    recommended share sharing social cookie cookies consent gdpr notice popup modal newsletter subscribe signup
    """.split())
# The open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# As in browsers, elements beyond this depth are flattened. Their text is preserved.
_MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as has-sidebar or tag-social describes an element's context or topic.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block:
    """The text between two block boundaries, numbered in document order."""

    __slots__ = ("order", "text", "link_chars")

    def __init__(self, order: int, text: str, link_chars: int):
        self.order = order
        self.text = text
        self.link_chars = min(link_chars, len(text))


class Element:
    """A block element whose ``label`` combines its tag with the words in its class and id.

    ``furniture`` flags definite boilerplate: a boilerplate tag or role, hidden content or reader comments.
    ``suspect`` flags forms and elements with a boilerplate class or id, which sometimes wrap a whole page.
    """

    __slots__ = ("tag", "label", "furniture", "suspect", "children", "blocks")

    def __init__(self, tag: str, attribute_text: str = ""):
        self.tag = self.label = tag
        self.furniture = tag in _BOILERPLATE_TAGS
        self.suspect = tag == "form"
        self.children: list[Element] = []
        self.blocks: list[Block] = []
        if attribute_text:
            self._read(
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
                }
            )

    def _read(self, attributes: dict[str, str]) -> None:
        role = attributes.get("role", "").lower()
        if attributes.get("itemprop") == "articleBody" or role in ("article", "main"):
            self.tag = "main" if role == "main" else "article"
        # Ignore heading ids, which are anchors generated from the heading text.
        names = f"{attributes.get('class', '')} {'' if self.tag in HEADINGS else attributes.get('id', '')}".split()
        filtered_names = " ".join(
            name for name in names if not name.startswith(_MODIFIER_PREFIXES)
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(filtered_names)}
        self.label = ".".join([self.tag, *sorted(words)])
        self.suspect |= not _BOILERPLATE_NAMES.isdisjoint(words)
        self.furniture |= (
            role in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or not _COMMENT_NAMES.isdisjoint(words)
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )

    def descendants(self) -> list["Element"]:
        """Return this element and all its descendants in breadth-first order."""
        elements = [self]
        for element in elements:
            elements.extend(element.children)
        return elements

    def size(self) -> int:
        """Count the text characters in this element and its descendants."""
        return sum(
            len(block.text)
            for element in self.descendants()
            for block in element.blocks
        )


def parse_page(html: str) -> Element:
    """Parse a page into an element tree and remove its boilerplate. Tolerates malformed markup."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for slash, tag, attribute_text, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attribute_text)
        if text:
            builder.add_text(text)
    builder.end_block()
    _drop_boilerplate(
        builder.root,
        None if builder.has_plain_article else builder.root.size(),
        in_article=False,
    )
    return builder.root


class _TreeBuilder:
    """Builds the element tree from tags and text, inferring the end tags that are optional in HTML."""

    def __init__(self):
        self.root = Element("body")
        self.has_plain_article = False
        # Stack of open elements: (source tag, element, whether it or an ancestor may be boilerplate).
        self._open: list[tuple[str, Element, bool]] = [("", self.root, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._blocks = 0

    def add_text(self, text: str) -> None:
        self._pending.append(
            unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self._link_chars += len(text)

    def start(self, tag: str, attribute_text: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and attribute_text.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._pending.append(" ")
            return
        self._in_link |= tag == "a"
        if (
            tag not in _BLOCK_TAGS
            and not self._open_tags[tag]
            and (not attribute_text or self._open[-1][1].furniture)
        ):
            return
        element = Element(tag, attribute_text)
        maybe_boilerplate = element.furniture or element.suspect
        if (
            tag not in _BLOCK_TAGS
            and not self._open_tags[tag]
            and (not maybe_boilerplate or self._open_tags["pre"])
        ):
            return
        self.end_block()
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self._close()
        _, parent, in_boilerplate = self._open[-1]
        if len(self._open) < _MAX_DEPTH or maybe_boilerplate and not in_boilerplate:
            parent.children.append(element)
        else:
            element = parent
        self.has_plain_article |= element.tag in ("article", "main") and not (
            maybe_boilerplate or in_boilerplate
        )
        self._open.append((tag, element, maybe_boilerplate or in_boilerplate))
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in HEADINGS and self._open[-1][0] in HEADINGS:
            tag = self._open[-1][0]
        if self._open_tags[tag]:
            self.end_block()
            self._in_link = False
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()
        elif tag == "br":
            self._pending.append(" ")

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._open[-1][1].blocks.append(
                    Block(self._blocks, text, self._link_chars)
                )
                self._blocks += 1
            self._pending, self._link_chars = [], 0

    def _is_ended_by(self, tag: str) -> bool:
        current_tag = self._open[-1][0]
        if current_tag == "p":
            return tag not in _BOILERPLATE_TAGS or tag in (
                "nav",
                "header",
                "footer",
                "aside",
            )
        return current_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _close(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag


def _drop_boilerplate(
    element: Element, page_size: int | None, in_article: bool
) -> None:
    """Recursively remove boilerplate and empty elements in place.

    Suspected boilerplate is kept if it contains most of the page's text and a headline or article.
    A headline inside the article's own header is also kept. ``page_size`` is None if the page has
    an article outside any possible boilerplate.
    """

    def is_page_wrapper(candidate: Element) -> bool:
        if page_size is None or 2 * candidate.size() <= page_size:
            return False
        return any(
            descendant.tag in ("h1", "article", "main")
            for descendant in candidate.descendants()
        )

    retained_children = []
    for child in element.children:
        if not child.furniture and (not child.suspect or is_page_wrapper(child)):
            _drop_boilerplate(
                child, page_size, in_article or child.tag in ("article", "main")
            )
            if child.children or child.blocks:
                retained_children.append(child)
        elif in_article and "header" in child.label.split("."):
            retained_children += [
                descendant
                for descendant in child.descendants()
                if descendant.tag == "h1"
            ]
    element.children = retained_children
