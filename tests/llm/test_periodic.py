"""Test periodic run detection against a brute-force scan of every lag. All test texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atrium.llm.periodic.collapse import collapse_runs
from atrium.llm.periodic.search import find_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    generate_text,
    split_words,
)


def brute_force_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every run, sorted by start and period."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[:-lag] == symbols[lag:], prepend=False, append=False)
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + lag
        long_enough = ends - starts >= max(min_length, 2 * lag)
        for span in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            periods.setdefault(span, lag)
    return sorted(
        ((start, end - start, lag) for (start, end), lag in periods.items()),
        key=lambda run: run[::2],
    )


def brute_force_kept_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    """Return the words that remain after removing all but the first period of each run."""
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def search_runs(symbols: list[int], min_length: int = 12) -> list[tuple[int, int, int]]:
    runs = find_runs(np.array(symbols, np.int32), min_length, len(symbols) // 2)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


# Each step is (symbols to append, period, number of symbols to copy from one period back).
STEP_STRATEGY = st.tuples(
    st.lists(st.integers(0, 2), max_size=9), st.integers(1, 200), st.integers(0, 250)
)


@given(st.lists(STEP_STRATEGY, max_size=6))
@settings(max_examples=300, deadline=None)
def test_finds_all_nested_and_overlapping_runs(steps):
    symbols = [0]
    for new_symbols, period, copy_length in steps:
        symbols += new_symbols
        period = min(period, len(symbols))
        for _ in range(copy_length):
            symbols.append(symbols[-period])
    assert search_runs(symbols) == brute_force_runs(symbols)


@pytest.mark.parametrize("period", [15, 16, 17, 31, 32, 33, 63, 64, 255, 256, 1023])
def test_run_requires_two_full_periods_at_any_offset(period):
    for offset in range(0, period, 1 + period // 40):
        symbols = [*range(period, period + offset), *range(period), *range(period)]
        assert search_runs(symbols) == [(offset, 2 * period, period)]
        assert search_runs([*symbols[:-1], 9999]) == []


@pytest.mark.parametrize(
    "rule", [{0: [0, 1], 1: [0]}, {0: [0, 1], 1: [1, 0]}, {0: [0, 0, 1], 1: [1]}]
)
@pytest.mark.parametrize("min_length", [2, 12, 100])
def test_runs_in_self_similar_sequences_match_brute_force(rule, min_length):
    symbols = [0]
    while len(symbols) < 2000:
        symbols = [replacement for symbol in symbols for replacement in rule[symbol]]
    assert search_runs(symbols, min_length) == brute_force_runs(symbols, min_length)


def test_collapses_runs_to_first_period(spark):
    rng = random.Random(3)
    repetitive_texts = [
        f"{generate_text(n, rng.randint(0, 30))} {(generate_text(-n, 1 + 7 * n) + '  ') * rng.randint(1, 5)}"
        for n in range(40)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, "ha " * 11, "ha " * 12]),
        (None, "ho " * 20),
        *[(3, "a b " * 9)] * 2,
    ]
    result_rows = collapse_runs(
        create_documents_df(spark, rows, clashing=["runs", "n_words", "start"])
    ).collect()
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text))
        kept_words = brute_force_kept_words(words, runs)
        expected.append(
            (doc_id, kept_words, runs, len(words), len(words) - len(kept_words))
        )
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            list(map(tuple, row.runs)),
            row.n_words,
            row.n_removed,
        )
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_whitespace_is_preserved_and_runs_do_not_span_documents(spark):
    rows = [
        (1, "Title\n\n" + "buy\tnow " * 7 + "buy\tnow\nThe end.\n"),
        *((n, "la " * 8) for n in (2, 3, 4)),
    ]
    result_df = collapse_runs(create_documents_df(spark, rows).coalesce(1)).select(
        "doc_id", "text"
    )
    assert sort_rows(result_df) == [(1, "Title\n\nbuy\tnow\nThe end.\n"), *rows[1:]]


def test_searches_long_texts_without_truncation(spark):
    repeated_text = " ".join(f"w{n}" for n in range(150_001))
    result_df = collapse_runs(
        create_documents_df(
            spark,
            [(1, f"once {repeated_text} {repeated_text} twice"), (2, "go " * 300_000)],
        )
    )
    assert sort_rows(result_df.selectExpr("doc_id", "inline(runs)")) == [
        (1, 1, 300_002, 150_001),
        (2, 0, 300_000, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collapse_runs(create_documents_df(spark, [])).collect() == []
