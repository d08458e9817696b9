"""Collapse consecutive repetitions in a document, such as a phrase repeated by a generator or template, to one copy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm import spans
from atrium.llm.arrays import (
    Words,
    build_list_array,
    lengths_to_offsets,
    run_start_mask,
    iter_text_chunks,
    utf8_bytes,
)
from atrium.llm.columns import text_or_empty
from atrium.llm.periodic.search import find_runs

_CHUNK_BYTES = 2**19
_SCHEMA = """doc_id LONG, text STRING, runs ARRAY<STRUCT<start: LONG, length: LONG, period: LONG>>,
             n_words LONG, n_removed LONG"""


def _find_runs_by_text(words: Words, min_length: int) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start offset within that text, length and period."""
    encoded = words.values.dictionary_encode()
    # Terminate each text with a unique sentinel so that no run can cross a text boundary.
    sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
    symbols = np.insert(encoded.indices.to_numpy(), np.cumsum(words.counts), sentinels)
    starts, ends, periods = find_runs(symbols, min_length, words.counts.max() // 2)
    text_starts = lengths_to_offsets(words.counts + 1)
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    return text_indices, starts - text_starts[text_indices], ends - starts, periods


def _drop_words(texts: pa.Array, drop_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their preceding whitespace. The first word of a text must not be masked."""
    if not drop_mask.any():
        return texts.cast(pa.string())
    data, offsets = utf8_bytes(texts)
    _, word_ends, _ = spans.mask_to_ranges(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    bounds = word_ends[
        np.flatnonzero(run_start_mask(np.append(drop_mask, False)))[1:] - 1
    ]
    return spans.drop_masked_bytes(
        data, offsets, spans.ranges_to_mask(bounds[::2], bounds[1::2], len(data))
    ).view(pa.string())


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = Words.of(chunk["text"])
        text_indices, starts, lengths, periods = _find_runs_by_text(words, min_length)
        word_offsets = lengths_to_offsets(words.counts)
        run_offsets = word_offsets[text_indices] + starts
        drop_mask = spans.ranges_to_mask(
            run_offsets + periods, run_offsets + lengths, word_offsets[-1]
        )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": _drop_words(chunk["text"], drop_mask),
                "runs": build_list_array(
                    np.bincount(text_indices, minlength=len(chunk)), runs
                ),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(drop_mask)[word_offsets]),
            }
        )


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Find all runs in each document and keep only the first period of each.

    A run is a maximal periodic word sequence spanning at least ``min_length`` words and two periods. Its
    period is the smallest lag at which its words repeat. Runs may overlap and nest; a word is removed if it
    falls after the first period of any run. Returns one row per input row with ``doc_id``, the remaining
    ``text`` with its original whitespace, ``runs`` (in words, sorted by start and period), ``n_words``
    before removal and ``n_removed``.

    No shuffle is needed. Each text is searched in full, using memory proportional to its length. Null text
    is treated as empty and null IDs are preserved. Rows are processed independently, so duplicate rows give
    identical results and empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
    return texts.mapInArrow(
        lambda batches: _collapse_batches(batches, min_length), _SCHEMA
    )
