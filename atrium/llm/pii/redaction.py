"""Detect and redact PII in each text, row by row and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.columns import bind_once, prefix_scan
from atrium.llm.pii.examples import generate_annotated_examples
from atrium.llm.pii.generators import (
    PII_KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_candidate_spans,
)
from atrium.llm.pii.model import SpanModel


def train_default_model(spark: SparkSession) -> SpanModel:
    """Train a span model on synthetic sentences."""
    return SpanModel.fit(generate_annotated_examples(spark))


def _reach(spans: Column) -> Column:
    """For spans sorted by start, return the running maximum end before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def _drop_covered_spans(ordered: Column) -> Column:
    """Drop model-selected spans that are fully covered by preceding spans."""
    return bind_once(
        _reach(ordered),
        lambda max_ends: F.filter(
            ordered, lambda span, index: span.strict | (span.end > max_ends[index])
        ),
    )


def _sort_spans(spans: Column, *keys) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key(span).alias(f"key{index}") for index, key in enumerate(keys)),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_keys)).span


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return an array of ``(start, end, kind, strict)`` sorted by start and kind, with end-exclusive code point offsets.

    Includes every strict match, plus each model-selected candidate not already covered by preceding spans.
    """

    def project_spans(spans: Column, strict: bool) -> Column:
        fields = ("start", "end", "kind")
        return F.transform(
            spans,
            lambda s: F.struct(
                *(s[f].alias(f) for f in fields), F.lit(strict).alias("strict")
            ),
        )

    model_spans = F.filter(
        find_candidate_spans(text, LOOSE_GENERATORS), lambda span: model.selects(span)
    )
    all_spans = F.concat(
        project_spans(find_candidate_spans(text, STRICT_GENERATORS), True),
        project_spans(model_spans, False),
    )
    sorted_spans = _sort_spans(
        all_spans,
        lambda span: span.start,
        lambda span: -span.end,
        lambda span: ~span.strict,
    )
    kinds = F.lit(list(PII_KINDS))
    return _sort_spans(
        bind_once(sorted_spans, _drop_covered_spans),
        lambda span: span.start,
        lambda span: F.array_position(kinds, span.kind),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder such as ``[EMAIL]``, using its first span's kind."""

    def rebuild_text(ordered: Column, chars: Column, max_ends: Column) -> Column:
        def build_segment(prev_end: Column, index: Column) -> Column:
            span = F.get(ordered, index)
            gap_length = F.coalesce(span.start, F.size(chars)) - prev_end
            gap = F.array_join(
                F.slice(chars, (prev_end + 1).cast("int"), gap_length.cast("int")), ""
            )
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(gap_length >= 0, F.concat_ws("", gap, placeholder))

        return F.array_join(F.transform(max_ends, build_segment), "")

    def apply_redactions(ordered: Column) -> Column:
        redacted = bind_once(
            F.split(text, ""),
            lambda chars: rebuild_text(ordered, chars, _reach(ordered)),
        )
        return F.when(F.size(ordered) > 0, redacted).otherwise(text)

    return bind_once(spans, apply_redactions)


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row; see :func:`detect_pii_spans`.

    Null or empty text has no spans. Rows are processed independently, so null and duplicate IDs pass through
    and empty input gives empty output. Other columns are ignored. Runs in O(n log n) in the text length,
    regardless of the span count. If ``model`` is omitted, one is trained first; recurring jobs should load
    a saved model instead.
    """
    spans = detect_pii_spans(
        F.col("text"), model or train_default_model(docs.sparkSession)
    )
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Redact PII in the ``text`` column of ``docs``. Null texts and other columns are unchanged."""
    text = F.col("text")
    return docs.withColumn(
        "text",
        replace_spans(
            text,
            detect_pii_spans(text, model or train_default_model(docs.sparkSession)),
        ),
    )
