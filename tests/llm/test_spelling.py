"""Tests for spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from atrium.llm.spelling.neighbourhoods import AlphabetReduction
from atrium.llm.spelling.variants import count_words, group_variants, extract_words
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, create_documents_df


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    """Return the expected ``(word, form, root, n, n_near, form_n)`` for each word."""
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def vocabulary(spark, counts: dict[str, int]):
    return spark.createDataFrame(
        pa.table({"word": list(counts), "n": list(counts.values())})
    )


@pytest.mark.parametrize(
    ("reduction", "broadcast_limit"),
    [
        (AlphabetReduction(), "10m"),
        (AlphabetReduction(1, 100), "-1"),
        (AlphabetReduction(7, 1), "10m"),
    ],
)
def test_variants_match_brute_force_for_any_alphabet_reduction(
    spark, sql_settings, reduction, broadcast_limit
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(5)
    words = (
        "".join(rng.choices("abé😀ｚ", [6, 6, 1, 1, 1], k=rng.randint(0, 10)))
        for _ in range(1200)
    )
    counts = {word: rng.choice([1, 5, 24, 25, 125, 700]) for word in words}
    assert sort_rows(
        group_variants(vocabulary(spark, counts), reduction=reduction)
    ) == brute_force_variants(counts)


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"x" * (6 + step): 5**step for step in range(12)}
    assert {
        row.root for row in group_variants(vocabulary(spark, counts)).collect()
    } == {"x" * 17}


def test_words_with_same_reduced_form_are_split_across_buckets():
    words = ["".join(letters) for letters in itertools.product("abc", repeat=9)]
    batch = pa.record_batch({"id": range(len(words)), "word": words})
    keys = pa.Table.from_batches(AlphabetReduction(symbols=1).entries([batch]))["key"]
    assert max(keys.value_counts().field("counts").to_pylist()) == 3**3


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("acgt", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "Colour, COLOUR-colour1colour " * 7,
        "colours_" * 4,
        "ÉCLAIR éclair " * 5,
        "short " * 9,
    ]
    rows = [
        *enumerate(texts),
        (None, "colours"),
        *[(7, f"{long_word} {long_word[:999]}{long_word[1000:]}")] * 5,
    ]
    docs = create_documents_df(spark, rows, clashing=["word", "run", "n", "id"])
    expected_counts = {"colour": 28, "colours": 5, "Éclair": 5, "éclair": 5}
    result = group_variants(count_words(extract_words(docs)))
    assert sort_rows(result.filter("length(word) < 99")) == brute_force_variants(
        expected_counts
    )
    assert (
        sort_rows(result.filter("length(word) > 99").select("form", "n", "n_near"))
        == [(None, 5, 1)] * 2
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_counts = count_words(extract_words(create_documents_df(spark, [])))
    assert group_variants(empty_counts).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        group_variants(empty_counts, ratio=1)
