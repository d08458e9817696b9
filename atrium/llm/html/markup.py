"""Parse possibly malformed HTML into a tree of block elements and text nodes.

Inline tags are flattened into the surrounding text. Each block keeps the words in its id, classes and role, with
digits stripped, so that the same template position looks identical on every page. Only content that is not
visible as text is dropped.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from enum import Enum
from typing import NamedTuple

TEXT_TAG = "#text"
# Prefix for marks that hold a paragraph's text hash. It cannot collide with an id, class or role word.
TEXT_MARK = "#"

# Standard HTML element names, grouped by behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas dialog head object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
# These belong to their parent, so their id, class and role never flag them as boilerplate.
_STRUCTURAL_TAGS = HEADING_TAGS | frozenset(
    "main caption dd dt li pre tbody td tfoot th thead tr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Words in ids, classes and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies search share sidebar social sponsor sponsored subscribe toolbar "
    "topbar widget "
    "anzeige kommentar kommentare werbung commentaire commentaires publicite comentario comentarios publicidad".split()
)
# Words that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container inner item left list main outer page panel reader right section site slot "
    "top user wrap wrapper".split()
)
# Class names with these prefixes describe a state or topic of the page, not the element itself.
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_TOKEN_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?  # a tag and its attributes
          | !--.*?(?:-->|\Z)                                                          # a comment
          | [!?/][^>]*+>?                                                             # a declaration
        )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class BoilerplateHint(Enum):
    """How strongly the markup indicates that a block is boilerplate.

    ``STRONG`` means its tag or a whole id, class or role name matches. ``WEAK`` means only part of a name does.
    """

    NONE = 0
    WEAK = 1
    STRONG = 2


class Token(NamedTuple):
    """A flattened block used for alignment.

    ``marks`` help distinguish blocks with the same tag, and ``constant`` is the hash of a text node.
    """

    tag: str
    marks: Sequence[str]
    n_children: int
    constant: int | None
    chars: int
    link_chars: int


@dataclass(slots=True, eq=False)
class Block:
    """A block element, or a text node (tagged :data:`TEXT_TAG`) holding the text between two block tags."""

    tag: str
    words: tuple[str, ...] = ()
    hint: BoilerplateHint = BoilerplateHint.NONE
    text: str = ""
    link_chars: int = 0
    children: list[Block] = field(default_factory=list)

    @property
    def is_header(self) -> bool:
        """Whether the markup identifies this block as a site or article header."""
        return self.hint is not BoilerplateHint.NONE and "header" in (
            self.tag,
            *self.words,
        )

    def walk(self, predicate: Callable[[Block], bool] | None = None) -> Iterator[Block]:
        """Yield this block and its descendants in document order, pruning descendants that fail ``predicate``."""
        stack = [self]
        while stack:
            yield (block := stack.pop())
            stack += filter(predicate, reversed(block.children))

    def token(self) -> Token:
        """Convert this block to a token. Its marks are its words plus, for a paragraph, the hash of its text."""
        if self.tag == TEXT_TAG:
            return Token(
                TEXT_TAG,
                (),
                0,
                zlib.crc32(self.text.encode()),
                len(self.text),
                self.link_chars,
            )
        text_nodes = (
            self.children if self.tag == "p" and len(self.children) == 1 else ()
        )
        marks = (
            *self.words,
            *(f"{TEXT_MARK}{zlib.crc32(node.text.encode())}" for node in text_nodes),
        )
        return Token(self.tag, marks, len(self.children), None, 0, 0)


def _build_block(tag: str, raw_attrs: str) -> Block | None:
    """Build the block for a start tag, or return None if the element is hidden or non-textual."""
    attrs = (
        {
            name: "".join(value_groups)
            for name, *value_groups in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        return None
    tag_hint = (
        BoilerplateHint.STRONG if tag in _BOILERPLATE_TAGS else BoilerplateHint.NONE
    )
    block = Block("main" if attrs.get("role") == "main" else tag, hint=tag_hint)
    if attrs and tag not in _INLINE_TAGS:
        names = f"{attrs.get('id', '')} {attrs.get('class', '')} {attrs.get('role', '')}".split()
        word_sets = [
            set(re.findall("[a-z]+", name))
            for name in names
            if not name.startswith(_STATE_PREFIXES)
        ]
        block.words = tuple(sorted(set().union(*word_sets)))
        hint_word_sets = [
            words - _LAYOUT_WORDS
            for words in word_sets
            if not words.isdisjoint(_BOILERPLATE_WORDS)
        ]
        if (
            hint_word_sets
            and block.hint is BoilerplateHint.NONE
            and block.tag not in _STRUCTURAL_TAGS
        ):
            block.hint = (
                BoilerplateHint.STRONG
                if any(words <= _BOILERPLATE_WORDS for words in hint_word_sets)
                else BoilerplateHint.WEAK
            )
    return block


class _TreeBuilder:
    """Incremental tree builder that ignores unmatched end tags and infers missing ones."""

    def __init__(self) -> None:
        self.root = Block("body")
        self._open: list[tuple[str, Block]] = [("", self.root)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def text(self, raw_text: str) -> None:
        if self._open[-1][0] == "head" and not raw_text.isspace():
            self._pop()
        self._pieces.append(html.unescape(raw_text))
        self._link_chars += len(self._pieces[-1].strip()) * self._in_link

    def flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._open[-1][1].children.append(
                Block(TEXT_TAG, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def start(self, tag: str, raw_attrs: str) -> None:
        if self._open[-1][0] == "head" and tag not in _HEAD_TAGS:
            self.end("head")
        self._in_link |= tag == "a" and "href" in raw_attrs.lower()
        if tag in _VOID_TAGS or tag in ("html", "body"):
            self._pieces.append("" if tag in _INLINE_TAGS else " ")
            return
        block = _build_block(tag, raw_attrs)
        if tag in _INLINE_TAGS and block:
            return
        self.flush()
        while tag not in _INLINE_TAGS and (
            (open_tag := self._open[-1][0]) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if raw_attrs.endswith(('"/', "'/", " /")) or raw_attrs == "/":
            return
        if block:
            self._open[-1][1].children.append(block)
        self._open.append((tag, block or Block(tag)))
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS or self._open[-1][0] == tag:
            self.flush()
            while self._open_counts[tag] and self._pop() != tag:
                pass
        self._in_link &= tag != "a" and tag in _INLINE_TAGS


def parse(page: str) -> Block:
    """Parse an HTML page and return its root block."""
    builder, position = _TreeBuilder(), 0
    while match := _TOKEN_PATTERN.search(page, position):
        if match.start() > position:
            builder.text(page[position : match.start()])
        closing_slash, name, raw_attrs = match.groups()
        position, tag = match.end(), name and name.lower()
        if tag in _RAW_TEXT_TAGS and not closing_slash:
            end_match = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(
                page, position
            )
            position = end_match.end() if end_match else len(page)
        elif closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attrs)
    builder.text(page[position:] or " ")
    builder.flush()
    return builder.root


def tokens_of(page: str) -> list[Token]:
    """Parse an HTML page and return one token per block, in pre-order."""
    return [block.token() for block in parse(page).walk()]
