"""Tests for substring deduplication against a brute-force pass over all windows."""

import hashlib
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from atrium.llm import definitions, queries
from atrium.llm.arrays import Words
from atrium.llm.substrings import dedup, subtrees
from atrium.llm.substrings.dedup import remove_duplicate_substrings
from atrium.llm.substrings.prefixes import compute_group_boundaries
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force_dedup(rows, width=13):
    """Yield the document ID, word count, removed word count and retained words for each row."""
    ranked = [
        (2**63 if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, words in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(words) - width + 1):
            min_rank_by_window.setdefault(tuple(words[start : start + width]), rank)
    for rank, doc_id, words in ranked:
        duplicate_starts = [
            i
            for i in range(len(words) - width + 1)
            if min_rank_by_window[tuple(words[i : i + width])] < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def collect_results(result):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result.collect()
    )


@pytest.mark.parametrize(
    "width, group_size, fan_out",
    [(13, 1_500_000, 512), (13, 3_000, 4), (20, 20_000, 2)],
)
def test_dedup_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, width, group_size, fan_out
):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 900),
        "la " * 9_000,
        "la " * 40,
    ]
    texts += [
        f"{generate_text(seed, seed % 30)}\n{replace_random_words(passage, seed, seed % 3)} {generate_text(-seed, 5)}"
        for seed in range(150)
    ]
    doc_ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    rows = [
        *zip(doc_ids, texts),
        (doc_ids[-1], texts[-1]),
        (doc_ids[-1], generate_text(999)),
        (None, passage),
        (None, generate_text(998)),
    ]
    docs = create_documents_df(spark, rows, ["rank", "spans", "n_words"])
    assert collect_results(
        remove_duplicate_substrings(docs, width, group_size, fan_out)
    ) == sort_rows(brute_force_dedup(rows, width))


def test_windows_differing_by_one_word_are_not_duplicates(spark):
    rows = [(doc_id, f"a b c d e f word{doc_id} h i j k l m") for doc_id in range(200)]
    assert (
        remove_duplicate_substrings(create_documents_df(spark, rows))
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c d e"), (2, " x\ta b  c d\ny\n\nz c d e"), (3, "p q r p q r")]
    result = remove_duplicate_substrings(
        create_documents_df(spark, rows), min_words=3
    ).selectExpr("text", "spans.start", "spans.end")
    assert sort_rows(result) == [
        (" x\ty\n\nz ", [1, 7], [5, 10]),
        ("a b c d e", [], []),
        ("p q r p q r", [], []),
    ]
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_frequent_word_gets_longer_prefixes_to_respect_group_size(spark):
    text = " the the ".join(split_words(generate_text(5, 6_000)))
    boundaries = compute_group_boundaries(
        create_documents_df(spark, [(1, text)]), 13, group_size=400
    )
    leaves = subtrees.build_leaves(
        Words.of(pa.array([text])), np.array([1]), np.array([0]), 13
    )
    assert (
        np.bincount(
            np.searchsorted(boundaries, np.unique(leaves[subtrees.PATH]), side="right")
        ).max()
        <= 400
    )
    assert np.array_equal(subtrees.unpack(subtrees.pack(leaves)), leaves)


def test_query_digests_match_brute_force_and_reference_sql(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    expected = brute_force_dedup(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    digests = (
        (*fields, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *fields, retained_words in expected
    )
    result = queries.substring_dedup(spark, medium_dir)
    assert sort_rows(result) == sort_rows(digests)
    assert_same_table(
        result.toArrow(),
        run_sql(definitions.SUBSTRING_DEDUP_SQL, medium_dir, ("documents",)),
    )


def test_shuffle_distributes_large_partition_evenly_across_tasks(monkeypatch):
    monkeypatch.setattr(
        dedup.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    shuffle = dedup._LeafShuffle(
        13, 1_600, SimpleNamespace(value=np.arange(100, 1_600, 100))
    )
    leaf_batches = [(False, np.tile(np.arange(1_600), (4, 1)))] * 16
    shuffle_output = pa.Table.from_batches(shuffle.send(iter(leaf_batches), span=8))
    leaf_counts = [
        subtrees.unpack(packed).shape[1]
        for packed in shuffle_output["leaves"].to_pylist()
    ]
    assert (
        np.bincount(shuffle_output["task"].to_numpy(), leaf_counts).tolist()
        == [1_600] * 16
    )
