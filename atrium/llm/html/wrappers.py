"""Wrapper induction: infer a union-free regular expression for a host's pages (Crescenzi et al., 2001).

The first page is the initial wrapper, and each subsequent page is aligned with it. A text mismatch becomes
a slot. A tag mismatch is resolved as a repeated group if possible, and otherwise the unmatched terms become
optional. Two wrappers align in the same way, so each task infers a partial wrapper and these are merged later.

Pages may nest deeper than Python's recursion limit. The alignment steps are therefore trampolined generators,
which yield the pair of terms to generalise instead of making a recursive call.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Container, Generator, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import TypeVar

from atrium.llm.html.markup import TEXT_TAG, Token

GROUP_LABEL = "#group"

_MAX_GROUP_LENGTH = 3
# Without a class these tags have no specific meaning, so two in a row are not necessarily a list.
_GENERIC_TAGS = frozenset({"div", "section", "table", "tr", "td"})


@dataclass(slots=True, eq=False)
class Term:
    """A wrapper node (element, text or group), with counts aggregated over the blocks it has matched.

    An element's label is its tag and marks, joined by spaces. ``constant`` is the text hash if the text has never
    varied, and None for a slot. ``places`` holds the indices of the matched tokens in the page being extracted.
    """

    label: str
    children: list[Term]
    constant: int | None = None
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    optional: bool = False
    repeated: bool = False
    places: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.label == TEXT_TAG:
            body = "{slot}" if self.constant is None else "{constant}"
        elif self.label != GROUP_LABEL:
            body = f"<{self.label}>{body}</>"
        quantifier = {(True, True): "*", (True, False): "?", (False, True): "+"}.get(
            (self.optional, self.repeated)
        )
        return f"({body}){quantifier}" if quantifier else body

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)


Result = TypeVar("Result")
Steps = Generator[tuple[Term, Term], None, Result]


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to a flat JSON list of its terms in pre-order."""

    def to_record(term: Term) -> list:
        stats = [
            term.constant,
            term.matches,
            term.chars,
            term.link_chars,
            int(term.optional),
            int(term.repeated),
        ]
        return [term.label, len(term.children), *stats]

    return json.dumps(list(map(to_record, wrapper.walk())), separators=(",", ":"))


def build(records: Sequence[Sequence]) -> Term:
    """Build a new wrapper from the parsed JSON output of :func:`dumps`."""
    stack = []
    for label, n_children, *stats in reversed(records):
        stack.append(Term(label, [stack.pop() for _ in range(n_children)], *stats))
    return stack[0]


def loads(text: str) -> Term:
    """Deserialize a wrapper written by :func:`dumps`."""
    return build(json.loads(text))


def build_page_wrapper(
    tokens: Sequence[Token],
    shared: Container[str] | None = None,
    n_copies: int = 1,
    remember: bool = False,
) -> Term:
    """Build the wrapper for a single page that occurs ``n_copies`` times.

    Labels keep only the marks in ``shared`` (those common to the host's pages), or all marks by default.
    If ``remember`` is set, terms record their token indices, which are preserved through later alignments.
    """
    stack = []
    for index in reversed(range(len(tokens))):
        tag, marks, n_children, constant, chars, link_chars = tokens[index]
        children = [stack.pop() for _ in range(n_children)]
        if n_children > 1:
            children = _run_merge_steps(
                _collapse_tandem_repeats(
                    children,
                    lambda term: (
                        id(term) if term.label in _GENERIC_TAGS else _label_key(term)
                    ),
                )
            )
        label = (
            " ".join(
                [tag, *(mark for mark in marks if shared is None or mark in shared)]
            )
            if marks
            else tag
        )
        counts = n_copies, n_copies * chars, n_copies * link_chars
        stack.append(
            Term(label, children, constant, *counts, places=[index] if remember else [])
        )
    return stack[0]


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge ``other`` into ``wrapper`` in place so that it matches the pages of both. Do not reuse ``other``."""
    _run_merge_steps(_merge_pairwise([wrapper], [other]))
    return wrapper


def _run_merge_steps(steps: Steps[Result]) -> Result:
    call_stack = [steps]
    while True:
        try:
            target, source = next(call_stack[-1])
        except StopIteration as stop:
            call_stack.pop()
            if not call_stack:
                return stop.value
            continue
        if target.constant != source.constant:
            target.constant = None
        target.matches += source.matches
        target.chars += source.chars
        target.link_chars += source.link_chars
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.places += source.places
        if target.children or source.children:
            call_stack.append(_align(target, source))


def _merge_pairwise(left: list[Term], right: list[Term]) -> Steps[None]:
    yield from zip(left, right)


def _label_key(term: Term) -> Hashable:
    return (
        tuple(map(_label_key, term.children))
        if term.label == GROUP_LABEL
        else term.label
    )


def _constant_text_key(term: Term) -> Hashable:
    """Return the text hashes in a term's subtree, or None if it contains a slot."""
    constants = []
    for text_term in (node for node in term.walk() if node.label == TEXT_TAG):
        if text_term.constant is None:
            return None
        constants.append(text_term.constant)
    return tuple(constants)


def _collapse_tandem_repeats(
    terms: list[Term], key: Callable[[Term], Hashable]
) -> Steps[list[Term]]:
    """Collapse consecutive occurrences of a term or short group of terms into one repeated term."""
    for period in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * period:
            break
        keys = [key(term) for term in terms]
        collapsed = []
        start = 0
        while start < len(terms):
            end = start + period
            while keys[end : end + period] == keys[start : start + period]:
                yield from zip(terms[start : start + period], terms[end : end + period])
                end += period
            if end == start + period:
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed.append(
                    terms[start]
                    if period == 1
                    else Term(GROUP_LABEL, terms[start : start + period])
                )
                collapsed[-1].repeated = True
                start = end
        terms = collapsed
    return terms


def _wrap_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Wrap each run of ``terms`` that matches a group in ``other_terms`` in a group term of its own."""
    for group_key in dict.fromkeys(
        _label_key(term) for term in other_terms if term.label == GROUP_LABEL
    ):
        for start in reversed(range(len(terms))):
            if (
                tuple(map(_label_key, terms[start : start + len(group_key)]))
                == group_key
            ):
                terms[start : start + len(group_key)] = [
                    Term(GROUP_LABEL, terms[start : start + len(group_key)])
                ]
    return terms


def _align(wrapper: Term, other: Term) -> Steps[None]:
    left, right = wrapper.children, other.children
    if list(map(_label_key, left)) == list(map(_label_key, right)):
        yield from zip(left, right)
        return

    landmarks = set.intersection(
        *(
            {_constant_text_key(t) for t in side if t.label in _GENERIC_TAGS}
            for side in (left, right)
        )
    )

    def alignment_key(term: Term) -> Hashable:
        """Distinguish generic blocks by constant text common to both sides, falling back to their child labels."""
        if term.label not in _GENERIC_TAGS:
            return _label_key(term)
        text_key = _constant_text_key(term)
        return term.label, (
            text_key
            if text_key and text_key in landmarks
            else frozenset(map(_label_key, term.children))
        )

    left = yield from _collapse_tandem_repeats(left, alignment_key)
    right = yield from _collapse_tandem_repeats(right, alignment_key)
    wrapper.children = yield from _align_terms(
        _wrap_matching_groups(left, right),
        _wrap_matching_groups(right, left),
        [alignment_key, _label_key],
    )


def _align_terms(
    left: list[Term], right: list[Term], key_funcs: list[Callable[[Term], Hashable]]
) -> Steps[list[Term]]:
    """Align terms by the first key function, retry unmatched spans with the next, and mark the rest optional."""
    if not (left and right and key_funcs):
        for term in left + right:
            term.optional = True
        return left + right
    merged: list[Term] = []
    matcher = SequenceMatcher(
        None,
        list(map(key_funcs[0], left)),
        list(map(key_funcs[0], right)),
        autojunk=False,
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_span = left[left_start:left_end]
        right_span = right[right_start:right_end]
        if opcode == "equal":
            yield from zip(left_span, right_span)
            merged += left_span
        else:
            merged += yield from _align_terms(left_span, right_span, key_funcs[1:])
    return merged
