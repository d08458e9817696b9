"""Regex patterns that generate candidate PII spans.

Strict matches are accepted once they pass validation. Loose patterns are tuned for recall only: they
overlap and also match dates, order numbers and checksums, so a model filters their candidates.
Quantifiers are possessive or bounded and match starts are anchored, so matching takes linear time on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from atrium.llm.columns import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return bind_once(
            (F.ascii(digit) - ord("0")) * (1 + index % 2),
            lambda value: value % 10 + (value > 9).cast("int"),
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum of an IBAN, which is 1 for a valid one."""
    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^A-Z0-9]", ""), "^(.{4})(.*)", "$2$1"
    )
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )


def is_ipv4(value: Column) -> Column:
    """Check whether every dot-separated part is a number from 0 to 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def is_card(value: Column) -> Column:
    """Check whether a string has 14 to 19 digits that pass the Luhn check."""
    return bind_once(
        extract_digits(value),
        lambda digits: F.length(digits).between(14, 19) & (luhn_remainder(digits) == 0),
    )


def is_phone(value: Column) -> Column:
    """Check whether a string has 10 to 15 digits."""
    return F.length(extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class SpanGenerator:
    """Generates candidate spans from the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    ``hint`` is a cheaper prefilter regex that must match any text in which ``pattern`` matches.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] | None = None


STRICT_GENERATORS = (
    SpanGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=is_ipv4),
    SpanGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", check=is_card),
    SpanGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", check=is_phone),
)

_AT_PATTERN = r"(?:\x20?[\[(](?i:at)[\])]\x20?|\x20(?i:at|@)\x20)"
_DOT_PATTERN = r"(?:\x20?[\[(](?i:dot)[\])]\x20?|\x20(?i:dot)\x20|\.)"
_AT_HINT_PATTERN = r"[@\[(]|\x20(?i:dot\x20|at\x20[\w-]++\.[\w-])"

LOOSE_GENERATORS = (
    SpanGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++){{1,3}}",
        _AT_HINT_PATTERN,
    ),
    SpanGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])", ":"
    ),
    SpanGenerator(
        "card",
        r"(?<!\d)\d{4}(?:(?:[\x20.-]?\d{4}){3}|[\x20.-]?\d{6}[\x20.-]?\d{4,5})(?!\d)",
    ),
    SpanGenerator(
        "phone",
        r"(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{3}\)|(?<!\w)\d{3})[\x20.-]?\d{3}[\x20.-]\d{4}(?!\d)",
    ),
    SpanGenerator(
        "phone", r"(?=[\d(+])(?<![\w.+-])\(?\+?\d[\d\x20()./-]{5,20}\d(?!\w|\.\d)"
    ),
    SpanGenerator("national_id", r"(?<![\w-])\d{3}[\x20-]?\d{2}[\x20-]?\d{4}(?![\w-])"),
    SpanGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?\d{1,3})?(?!\w)"
    ),
    SpanGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"),
)


def _find_matches(text: Column, generator: SpanGenerator) -> Column:
    """Return one generator's spans. Offsets are prefix sums of match and gap lengths; the gaps also supply context."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.lit(generator.kind).alias("kind"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        match_spans = bind_once(
            F.split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_spans).otherwise(F.array())

    spans = bind_once(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches
    )
    return (
        F.filter(spans, lambda span: generator.check(span.value))
        if generator.check
        else spans
    )


def find_candidate_spans(text: Column, generators: Sequence[SpanGenerator]) -> Column:
    """Return an array of ``(start, end, kind, value, before, after)``, with end-exclusive offsets in code points."""
    spans_by_hint: dict[str, list[Column]] = {}
    for generator in generators:
        spans_by_hint.setdefault(generator.hint, []).append(
            _find_matches(text, generator)
        )
    prefiltered = (
        F.when(text.rlike(hint), F.concat(*spans)).otherwise(F.array())
        for hint, spans in spans_by_hint.items()
    )
    return F.concat(*prefiltered)
