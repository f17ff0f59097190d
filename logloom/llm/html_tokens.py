"""Tokenize HTML into a sequence of tags and text runs, each annotated with its context."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Token zones: in an article, elsewhere in the main element, in boilerplate (FURNITURE), or PLAIN.
# PLAIN tokens become REMOTE outside h1 headings and the element with the most paragraph text.
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
PLAIN = "plain"
REMOTE = "remote"

# Token kinds other than tag names. Links in a paragraph or h1 are text; others may be navigation.
WORD, LINK_WORD, TEXT_LINK = "#word", "#link word", "a in text"

# Inline elements, void elements (no end tag), and elements whose content is never rendered.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "canvas iframe noscript object script style svg template title".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "h1": {"h1"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select textarea".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related search share sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
# Modifiers anywhere in a class name, such as "has-sidebar", only describe a layout or topic.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTMLParser raises on marked sections and on numeric character references too long to convert.
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag, or the text between two tags. ``name`` is the nearest class name or id."""

    zone: str
    kind: str
    name: str
    count: int
    block: int
    text: str


@dataclass
class _Element:
    tag: str
    zone: str
    name: str
    in_link: bool
    unseen: bool
    tokens: range = range(0)
    paragraph_words: float = 0


def tokenize(html: str) -> list[Token]:
    """Return the page's visible tokens. Malformed markup is parsed on a best-effort basis."""
    tokenizer = _HtmlTokenizer()
    tokenizer.feed(
        _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", _MARKED_SECTION.sub("<!", html))
    )
    return tokenizer.finish()


def extract_block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the trimmed text of each non-empty block, with whitespace collapsed."""
    parts_by_block = {}
    for token in tokens:
        if token.text:
            parts_by_block.setdefault(token.block, []).append(token.text)
    texts = {
        block: " ".join("".join(parts).split())
        for block, parts in parts_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


class _HtmlTokenizer(HTMLParser):
    def __init__(self):
        super().__init__()
        self._tokens = []
        self._open = [_Element("", PLAIN, "", False, False)]
        self._open_blocks = self._open.copy()
        self._open_counts = {"": 1}
        self._closed_blocks = []
        self._block = 0

    def finish(self) -> list[Token]:
        self.close()
        self._close("")
        densest_span = max(
            self._closed_blocks, key=lambda element: element.paragraph_words
        ).tokens
        heading_indices = {
            i
            for block in self._closed_blocks
            if block.tag == "h1"
            for i in block.tokens
        }
        for i, token in enumerate(self._tokens):
            if (
                token.zone == PLAIN
                and i not in densest_span
                and i not in heading_indices
            ):
                self._tokens[i] = token._replace(zone=REMOTE)
        return self._tokens

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and tag not in ("br", "button")
        ):
            self._close("p")
        while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close(self._open[-1].tag)
        element = _create_child_element(
            self._open[-1], tag, {name: value or "" for name, value in attrs}
        )
        element.tokens = range(len(self._tokens), len(self._tokens))
        self._add_tag(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_blocks += [] if tag in INLINE_TAGS else [element]
            self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.unseen:
            kind = LINK_WORD if parent.in_link else WORD
            word_count = len(data.split())
            self._tokens.append(
                Token(parent.zone, kind, parent.name, word_count, self._block, data)
            )
            if kind == WORD and parent.zone != FURNITURE:
                # Add the word count to the block's parent, and at half weight to its grandparent.
                for ancestor, weight in zip(
                    self._open_blocks[-2:-4:-1] or self._open[:1], (1, 0.5)
                ):
                    ancestor.paragraph_words += weight * word_count

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        while self._open_counts.get(tag):
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            self._add_tag(element)
            element.tokens = range(element.tokens.start, len(self._tokens))
            if element.tag not in INLINE_TAGS:
                self._closed_blocks.append(self._open_blocks.pop())
            if element.tag == tag:
                return

    def _add_tag(self, element: _Element) -> None:
        if not element.unseen:
            self._block += element.tag not in INLINE_TAGS
            kind = (
                TEXT_LINK if element.tag == "a" and not element.in_link else element.tag
            )
            self._tokens.append(
                Token(element.zone, kind, element.name, 1, self._block, "")
            )


def _create_child_element(
    parent: _Element, tag: str, attrs: dict[str, str]
) -> _Element:
    names = []
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS
    if attrs and tag not in ("html", "body"):
        attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        names = [
            name.lower()
            for name in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        ]
        is_hidden = (
            is_hidden
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )

    is_header = tag == "header" or "header" in names
    if tag == "main" or attrs.get("role") == "main":
        zone = MAIN
    elif (
        parent.zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or _BOILERPLATE_NAMES.intersection(names)
    ):
        zone = FURNITURE
    elif tag == "article" or attrs.get("itemprop") == "articleBody":
        zone = ARTICLE
    else:
        zone = FURNITURE if is_header and parent.zone == PLAIN else parent.zone
    name = names[0][:32] if names else parent.name
    in_link = parent.in_link or (tag == "a" and parent.tag not in ("h1", "p"))
    return _Element(tag, zone, name, in_link, is_hidden)
