"""Tests for suffix arrays and byte-level deduplication against brute-force references. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atrium.llm import definitions, queries
from atrium.llm.arrays import lengths_to_offsets
from atrium.llm.suffixes import dedup
from atrium.llm.suffixes.dedup import remove_duplicate_bytes
from atrium.llm.suffixes.grouping import build_suffix_arrays
from atrium.llm.suffixes.segments import MAX_WINDOWS, Segments
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return the expected ``(doc_id, kept, spans, n_bytes, n_removed)`` for each row."""
    ranked = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for doc_id, rank, data in sorted(ranked, key=lambda row: row[1]):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if min_rank_by_window.setdefault(data[start : start + width], rank) < rank:
                removed[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            (
                doc_id,
                retained,
                list(zip(boundaries[::2], boundaries[1::2])),
                len(data),
                len(data) - len(retained),
            )
        )
    return sort_rows(results)


def collect_dedup_results(docs, *dedup_args) -> list[tuple]:
    rows = remove_duplicate_bytes(docs, *dedup_args).collect()
    return sort_rows(
        (doc_id, bytes(retained), list(map(tuple, spans)), *counts)
        for doc_id, retained, spans, *counts in rows
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 255]), max_size=60).map(bytes)
        | st.binary(max_size=20),
        max_size=6,
    )
)
@settings(max_examples=300, deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    lengths = np.array([len(text) for text in texts], np.int64)
    expected = [
        offset + start
        for offset, text in zip(lengths_to_offsets(lengths), texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@pytest.mark.parametrize(("window", "gram"), [(50, 24), (50, 50), (9, 3), (1, 1)])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, gram
):
    texts = [
        generate_text(1, 9000).encode(),
        b"",
        b"short",
        b"=" * 900,
        generate_text(1, 9000).encode()[777:],
    ]
    segments = Segments.of(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
        window,
        gram,
    )
    positions, anchors = [], {}
    for text_idx, segment_start, n_windows, anchor in zip(
        segments.texts, segments.starts, segments.windows, segments.anchors
    ):
        for start in range(segment_start, segment_start + n_windows):
            positions.append((text_idx, start))
            assert (
                anchors.setdefault(texts[text_idx][start : start + window], anchor)
                == anchor
            )
    assert positions == [
        (text_idx, start)
        for text_idx, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert segments.windows.max() <= MAX_WINDOWS


@pytest.mark.parametrize(
    ("sizes", "broadcast_limit"), [((50,), "10m"), ((13, 40, 2), "-1")]
)
def test_dedup_matches_brute_force_on_duplicates_edits_and_edge_cases(
    spark, sql_settings, sizes, broadcast_limit
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    originals = [generate_text(seed, 25) for seed in range(5)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *(replace_random_words(text, 1, 2) for text in originals),
        originals[0],
        "=" * 300,
        "=" * 51,
    ]
    random.Random(2).shuffle(texts)
    shared_text = generate_text(9, 20)
    rows = [
        *enumerate(texts),
        (None, originals[1]),
        (-1, f"a {shared_text}"),
        (-1, f"b {shared_text}"),
        (-1, f"b {shared_text}"),
    ]
    docs = create_documents_df(
        spark, rows, clashing=["rank", "tag", "owner", "spans", "suspects"]
    )
    assert collect_dedup_results(docs, *sizes) == brute_force_dedup(rows, sizes[0])


def test_keeps_matches_below_min_length_and_compares_against_original_input(spark):
    text = generate_text(4, 60).replace("é", "e")
    rows = [
        (1, text[:60]),
        (2, text[11:120]),
        (3, text[30:80]),
        (4, text[:130]),
        (5, text[80:130]),
    ]
    results = collect_dedup_results(create_documents_df(spark, rows).coalesce(1))
    assert [spans for _, _, spans, _, _ in results] == [
        [],
        [],
        [(0, 50)],
        [(0, 120)],
        [(0, 50)],
    ]


def test_shared_boilerplate_does_not_skew_suffix_array_groups(spark, monkeypatch):
    boilerplate = generate_text(0, 6)
    original_first_pieces = dedup._first_pieces
    max_group_sizes = []
    rows = [
        (n, f"{generate_text(n, 4)} {boilerplate} {generate_text(-n, 5)}")
        for n in range(1, 1500)
    ]

    def record_max_group_size(*args):
        pieces, n_bytes = original_first_pieces(*args)
        max_group_sizes.append(
            pieces.groupBy("meeting").count().agg(F.max("count")).first()[0]
        )
        return pieces, n_bytes

    monkeypatch.setattr(dedup, "_first_pieces", record_max_group_size)
    assert collect_dedup_results(create_documents_df(spark, rows)) == brute_force_dedup(
        rows, 50
    )
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 32


def test_very_long_texts_are_compared_without_truncation(spark):
    text = generate_text(7, 120_000)
    rows = [(1, text), (2, f"{generate_text(8, 50)}{text[-200_000:]}")]
    assert collect_dedup_results(create_documents_df(spark, rows)) == brute_force_dedup(
        rows, 50
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(create_documents_df(spark, [])) == []


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(definitions.SUFFIX_ARRAY_DEDUP_SQL, small_dir, ("documents",))
    assert_same_table(queries.suffix_array_dedup(spark, small_dir).toArrow(), expected)
