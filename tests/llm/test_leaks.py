"""Test that the q-gram filter finds every match that a brute-force edit-distance search finds."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from atrium.llm import queries
from atrium.llm.leaks import decontaminate, matching
from atrium.llm.leaks.matching import QGramIndex, MatchTolerance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    generate_text,
)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(pattern, text):
    code_points = np.array([ord(character) for character in text])
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def brute_force_match(item, text, tolerance):
    """Return the minimum edit distance over the item's windows, or None if over tolerance or the item is too short."""
    item, text = normalize_text(item), normalize_text(text)
    width = min(len(item), tolerance.window)
    starts = range(len(item) - width + 1)
    edits = min(
        min_edit_distance(item[start : start + width], text) for start in starts
    )
    return (
        edits
        if len(item) >= tolerance.min_chars
        and edits <= tolerance.edits_for(np.array(width))
        else None
    )


def add_typos(text, rng, rate):
    """Apply random character deletions, substitutions and insertions at the given rate."""
    return "".join(
        rng.choice(["", "q", "q" + letter]) if rng.random() < rate else letter
        for letter in text
    )


def benchmark(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(window=60, max_edits=10, q=4, min_chars=30)],
)
def test_qgram_filter_and_banded_edit_distance_match_brute_force(
    monkeypatch, tolerance
):
    monkeypatch.setattr(matching, "_CHARACTERS_AT_ONCE", 300)
    monkeypatch.setattr(matching, "_HITS_AT_ONCE", 500)
    rng = random.Random(3)
    items = [generate_text(100 + size, size) for size in (2, 5, 8, 11, 14)]
    noisy_items = (
        add_typos(items[k % 5], rng, rng.uniform(0, 0.3)) for k in range(120)
    )
    texts = [
        f"{generate_text(k, k % 3)} {item} {generate_text(k + 500, k % 2)}"
        for k, item in enumerate(noisy_items)
    ]
    actual = {}
    for text_idx, item_idx, _, _, edits in (
        QGramIndex(items, tolerance).search(texts).T.tolist()
    ):
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    expected = {
        (t, i): brute_force_match(item, text, tolerance)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert actual == {
        pair: edits for pair, edits in expected.items() if edits is not None
    }
    assert 15 < len(actual) < 100


@pytest.mark.parametrize("typos", range(6))
def test_finds_single_window_excerpt_at_any_offset(typos):
    # The item is synthetic. Typos use a letter it does not contain, so each one counts as an edit.
    rng = random.Random(typos)
    item = "".join(rng.choices("abcdefghijklmnop", k=150))
    excerpts = [list(item[start : start + 64]) for start in range(len(item) - 63)]
    for excerpt in excerpts:
        for pos in rng.sample(range(64), typos):
            excerpt[pos] = "z"
    texts = [f"zzzzzz{''.join(excerpt)}zzzzzzz" for excerpt in excerpts]
    rows, _, _, _, edits = QGramIndex([item], MatchTolerance()).search(texts).tolist()
    assert list(zip(rows, edits)) == [
        (row, typos) for row in range(len(texts)) if typos <= 4
    ]


def test_spans_use_code_point_offsets_regardless_of_block_size(spark, monkeypatch):
    items = [(key, generate_text(key, 25).rstrip(".,")) for key in range(6)]
    rows = [
        (1, f"😀 é!! {items[4][1].upper()}... end"),
        (2, items[1][1][:40]),
        (3, items[1][1][40:80]),
    ]
    docs_df = (
        create_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    benchmark_df = benchmark(spark, items)
    for block_chars, scan_chars in ((400, 10**6), (10**6, 400), (10**6, 10**6)):
        monkeypatch.setattr(decontaminate, "SCAN_CHARS", scan_chars)
        leaks_df = decontaminate.find_leaks(
            docs_df, benchmark_df, block_chars=block_chars
        )
        spans_df = leaks_df.select("key.doc_id", "item_id", "start", "end", "edits")
        assert sort_rows(spans_df) == [(1, 4, 6, 6 + len(items[4][1]), 0)]


def test_multi_block_benchmark_scans_documents_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    items = [(key, generate_text(key, 25)) for key in range(6)]

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = create_documents_df(spark, items).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    assert (
        decontaminate.find_leaks(
            docs_df, benchmark(spark, items), block_chars=200
        ).count()
        == 6
    )
    assert read_count.value == 6


def test_short_items_require_exact_match_and_shortest_are_reported_without_flagging(
    spark,
):
    # The question is synthetic.
    question = "如果三只猫每天吃两条鱼那么一周一共要吃多少条"
    rows = [(1, f"问：{question}？"), (2, question[:-1]), (3, "Oh yes. YES!")]
    result_df = decontaminate.flag_contamination(
        create_documents_df(spark, rows), benchmark(spark, [(7, question), (8, "Yes")])
    )
    assert sorted(result_df.collect()) == [
        (1, True, [(2, 24, 7, 0)], []),
        (2, False, [], []),
        (3, False, [], [(3, 6, 8, 0)]),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(7, 30)
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, generate_text(8, 30)),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (50, generate_text(9)),
        (None, generate_text(10)),
        (60, "a" * 300_000),
    ]
    contaminated = [
        (50, item),
        (50, item),
        (None, generate_text(8, 30)),
        (51, f"{generate_text(11, 60_000)} {item[30:120]}"),
    ]
    docs_df = create_documents_df(
        spark, clean + contaminated, ["key", "leaks", "item_id"]
    )
    assert sort_rows(
        decontaminate.drop_contaminated(docs_df, benchmark_df)
    ) == sort_rows((*row, "extra", "extra", "extra") for row in clean)
    expected_flags = [
        *((key, False) for key, _ in clean),
        *((key, True) for key, _ in contaminated),
    ]
    assert sort_rows(
        decontaminate.flag_contamination(docs_df, benchmark_df).drop(
            "leaks", "chance_matches"
        )
    ) == sort_rows(expected_flags)
    assert (
        decontaminate.drop_contaminated(docs_df, benchmark_df.limit(0)).count()
        == docs_df.count()
    )
    assert decontaminate.flag_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        normalize_text(text)
        for text in pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    exact_match_ids = {
        key for key, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
        if row.contaminated
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(
            brute_force_match(item, texts[key], MatchTolerance()) is not None
            for item in items
        )
        for key in flagged_ids - exact_match_ids
    )
