"""Extract a page's article by aligning the page with its host's wrapper.

The article is the part of the wrapper whose slots contain the most prose across all pages, so it is found even on
a page where it is one word long. Within it, blocks that are constant, mostly links, or a trailing comment thread
are dropped. Ads and sidebars can vary as much as articles do, so they are detected from boilerplate hints in the
markup. Hints are used only for this, and are ignored for a block that the wrapper shows to contain the article.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from atrium.llm.html import wrappers
from atrium.llm.html.markup import HEADING_TAGS, TEXT_TAG, Block, BoilerplateHint
from atrium.llm.html.wrappers import Term

# Body text elements. They can be part of an article but never its container.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    "p",
    "ul",
    "ol",
    "dl",
    "pre",
    "blockquote",
    "figure",
}
# Content inside these can repeat across pages without being boilerplate, e.g. a table header.
_ATOMIC_TAGS = _PROSE_TAGS | {"table"}
_DOMINANT_RATIO = 0.6
_NEAR_TOTAL_RATIO = 0.9
# The page being extracted is counted twice, so this corresponds to three pages.
_CONSTANT_MIN_COUNT = 4
# Duplicate pages make even the article constant, so constant text keeps a small weight.
_CONSTANT_WEIGHT = 0.02
# Maximum average length of a comment's byline (author name and date).
_SIGNATURE_CHARS = 40


class HostWrapper:
    """A serialized wrapper, parsed once and reused across pages."""

    def __init__(self, text: str):
        self._listed = json.loads(text)
        self.marks = {mark for label, *_ in self._listed for mark in label.split()[1:]}

    def copy(self) -> Term:
        """Return a fresh copy of the wrapper to align with one page."""
        return wrappers.build(self._listed)


@dataclass(slots=True)
class _CharCounts:
    """Counts of the characters matched by a term and its descendants."""

    slots: int = 0
    constants: int = 0
    links: int = 0
    varies: bool = False


class _PageAlignment:
    """One page aligned with a wrapper."""

    def __init__(self, page: Block, wrapper: HostWrapper | None):
        self._page, blocks = page, list(page.walk())
        shared_marks = (
            wrapper.marks
            if wrapper
            else {word for block in blocks for word in block.words}
        )
        page_wrapper = wrappers.build_page_wrapper(
            [block.token() for block in blocks], shared_marks, remember=True
        )
        terms = list(
            (
                wrappers.generalise(wrapper.copy(), page_wrapper)
                if wrapper
                else page_wrapper
            ).walk()
        )
        self._terms = {blocks[index]: term for term in terms for index in term.places}
        self._chars: dict[Term, _CharCounts] = {}
        for term in reversed(terms):
            self._chars[term] = self._total(term)
        # Track the tags and amount of prose in each block's subtree, excluding boilerplate.
        self._tags: dict[Block, set[str]] = {}
        self._furniture: set[Block] = set()
        self._own_prose: dict[Block, float] = {}
        for block in reversed(blocks):
            self._survey(block)

    def _total(self, term: Term) -> _CharCounts:
        if term.label == TEXT_TAG:
            varies = term.constant is None or term.matches < _CONSTANT_MIN_COUNT
            non_link_chars = term.chars - term.link_chars
            return _CharCounts(
                non_link_chars * varies,
                non_link_chars * (not varies),
                term.link_chars,
                varies,
            )
        total = _CharCounts()
        for child_counts in map(self._chars.get, term.children):
            total.slots += child_counts.slots
            total.constants += child_counts.constants
            total.links += child_counts.links
            total.varies |= child_counts.varies
        return total

    def _prose(self, block: Block) -> float:
        counts = self._chars[self._terms[block]]
        return counts.slots + _CONSTANT_WEIGHT * counts.constants

    def _survey(self, block: Block) -> None:
        tags, excluded_prose = {block.tag}, {}
        for child in block.children:
            is_boilerplate = child in self._furniture
            tags |= set() if is_boilerplate else self._tags[child]
            excluded_prose[self._terms[child]] = self._prose(child) - (
                0 if is_boilerplate else self._own_prose[child]
            )
        self._tags[block], self._own_prose[block] = tags, max(
            self._prose(block) - sum(excluded_prose.values()), 0
        )
        if block.hint is not BoilerplateHint.NONE and not self._overrules_hint(block):
            self._furniture.add(block)

    def _overrules_hint(self, block: Block) -> bool:
        tags = self._tags[block]
        prose_ratio = self._prose(block) / (self._prose(self._page) or 1)
        if (
            "main" in tags
            or tags >= {"article", "h1"}
            or (tags >= {"h1", "p"} and prose_ratio >= 1 - _DOMINANT_RATIO)
        ):
            return True
        if block.hint is BoilerplateHint.WEAK and any(
            child.tag in ("p", "pre") for child in block.children
        ):
            return not self._is_template(block)
        return prose_ratio >= _NEAR_TOTAL_RATIO and not self._has_paragraph_beside(
            block
        )

    def _has_paragraph_beside(self, block: Block) -> bool:
        """Return whether the page has a non-template paragraph outside this block and all other hinted blocks."""
        unhinted_blocks = self._page.walk(
            lambda other: other is not block and other.hint is BoilerplateHint.NONE
        )
        return any(
            other.tag == "p" and not self._is_template(other)
            for other in unhinted_blocks
        )

    def _weight(self, block: Block) -> float:
        """Return the mean amount of prose at this block's position in the template."""
        return self._own_prose[block] / self._terms[block].matches

    def _is_template(self, block: Block) -> bool:
        counts = self._chars[self._terms[block]]
        return not counts.varies or counts.links > counts.slots + counts.constants

    def _parts(self, block: Block) -> list[Block]:
        return [
            child
            for child in block.children
            if child not in self._furniture and self._weight(child)
        ]

    def _outermost(self, block: Block, tag: str) -> list[Block]:
        containers = block.walk(
            lambda other: other not in self._furniture and other.tag != tag
        )
        matches = (
            child
            for container in containers
            for child in container.children
            if child.tag == tag
        )
        return (
            [child for child in matches if child not in self._furniture]
            if tag in self._tags[block]
            else []
        )

    def _heaviest(self, blocks: list[Block]) -> list[Block]:
        """Return the blocks aligned with the same term as the highest-weight block."""
        best_term = self._terms[max(blocks, key=self._weight)]
        return [block for block in blocks if self._terms[block] is best_term]

    def _narrow(self, block: Block) -> Block:
        """Descend while a single child contains both the title and paragraphs, or else most of the prose."""
        while children := self._parts(block):
            titled_children = [
                child
                for child in children
                if "h1" in self._tags[child] and not self._is_template(child)
            ]
            if len(titled_children) == 1 and "p" in self._tags[titled_children[0]]:
                candidates = titled_children
            elif not titled_children and any(map(self._is_own_header, block.children)):
                break
            elif len(children) > 1 and (
                titled_children
                or any(self._is_running_text(child) for child in children)
            ):
                candidates = (
                    titled_children
                    if self._heaviest(children) == titled_children
                    else []
                )
            else:
                candidates = self._heaviest(children)
                if self._weight(candidates[0]) < _DOMINANT_RATIO * sum(
                    map(self._weight, children)
                ):
                    break
            if (
                len(candidates) != 1
                or candidates[0].tag in _PROSE_TAGS
                or candidates[0].is_header
            ):
                break
            block = candidates[0]
        return block

    def _is_running_text(self, block: Block) -> bool:
        return block.tag in _PROSE_TAGS and not self._is_notice(block, self._page)

    def _is_own_header(self, block: Block) -> bool:
        """Return whether the block is a header whose title varies across pages."""
        titles = (
            (node for node in block.walk() if node.tag == "h1")
            if block.is_header
            else ()
        )
        return any(
            self._terms[child].constant is None
            for title in titles
            for child in title.children
            if child.text
        )

    def _is_notice(self, block: Block, region: Block) -> bool:
        """Return whether the block is a constant paragraph in a region that otherwise varies.

        Near-duplicate pages have far more constant text, so almost entirely constant regions do not qualify.
        """
        term = self._terms[block]
        region_counts = self._chars[self._terms[region]]
        return (
            block.tag == "p"
            and not self._chars[term].varies
            and region_counts.slots > (1 - _NEAR_TOTAL_RATIO) * region_counts.constants
        )

    def _is_thread(self, block: Block) -> bool:
        """Return whether the block is a repeated, comment-like record: a short byline followed by text."""
        parts = [part for part in self._parts(block) if part.tag not in HEADING_TAGS]
        if (
            self._terms[block].repeated
            and block.tag not in _ATOMIC_TAGS
            and self._tags[block].isdisjoint(HEADING_TAGS)
        ):
            has_byline = (
                len(parts) > 1 and self._terms[parts[0]] is not self._terms[parts[1]]
            )
            return has_byline and self._weight(parts[0]) <= min(
                _SIGNATURE_CHARS, self._weight(block) / 2
            )
        return False

    def _regions(self) -> list[Block]:
        """Return the blocks that contain the article."""
        main = max(
            self._outermost(self._page, "main"), key=self._weight, default=self._page
        )
        articles = self._outermost(main, "article")
        titled_articles = [
            article
            for article in articles
            if any(node.tag == "h1" for node in article.walk())
        ]
        if titled_articles or (
            articles
            and sum(map(self._weight, articles))
            >= (1 - _DOMINANT_RATIO) * self._weight(main)
        ):
            return self._heaviest(titled_articles or articles)
        return [self._narrow(main)]

    def _trailing_thread(self, region: Block) -> list[Block]:
        """Return the region's last part in a list if it is a comment thread after article paragraphs, else ``[]``."""
        *body, last = [
            part for part in self._parts(region) if not self._is_template(part)
        ] or [region]
        records = [
            part
            for part in self._parts(last)
            if part.tag not in HEADING_TAGS and not self._is_template(part)
        ]
        follows_text = last.tag != "table" and any(
            "p" in self._tags[part] for part in body
        )
        return (
            [last]
            if follows_text and records and all(map(self._is_thread, records))
            else []
        )

    def _lines(self, region: Block) -> Iterator[str]:
        comment_blocks = self._trailing_thread(region)
        stack = [(region, not self._is_template(region))]
        while stack:
            block, filter_template = stack.pop()
            if block.tag == TEXT_TAG:
                yield block.text
            for child in reversed(block.children):
                if child in self._furniture and not child.is_header:
                    should_drop = True
                elif child in self._furniture and region is self._page:
                    should_drop = not self._is_own_header(child)
                elif child.tag in HEADING_TAGS or (
                    child.tag in _PROSE_TAGS and not child.words
                ):
                    should_drop = filter_template and self._is_notice(child, region)
                else:
                    should_drop = child in comment_blocks or (
                        filter_template and self._is_template(child)
                    )
                if not should_drop:
                    stack.append(
                        (child, filter_template and child.tag not in _ATOMIC_TAGS)
                    )

    def article(self) -> str:
        """Return the text of the article's blocks, joined by spaces."""
        return " ".join(
            line for region in self._regions() for line in self._lines(region)
        )


def extract_article(page: Block, wrapper: HostWrapper | None) -> str:
    """Extract the article text from a parsed page. If ``wrapper`` is None, infer one from the page alone."""
    return _PageAlignment(page, wrapper).article()
