"""Test near-duplicate components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from atrium.llm import definitions, queries
from atrium.llm.minhash.dedup import drop_near_duplicates, find_near_duplicates
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.minhash.splitting import split_large_blocks
from atrium.llm.minhash.tiles import Tiling
from atrium.operators.joins import SizedTable
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_clusters(rows, threshold):
    shingle_sets = {key: shingles(text, threshold.words) for key, text in rows}
    component = {key: key for key in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and component[a] != component[b]
            and 100 * min_size >= threshold.percent * max_size
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold.percent * (min_size + max_size - overlap):
                min_root, max_root = sorted((component[a], component[b]))
                component = {
                    key: min_root if root == max_root else root
                    for key, root in component.items()
                }
    return sort_rows(
        (key, len(shingle_sets[key]), component[key], key == component[key])
        for key, _ in rows
    )


def generate_templated_texts(count, n_choices, length):
    """Generate ``(doc_id, text)`` rows from a template with ten slots, each taking one of ``n_choices`` values."""
    rng = random.Random(0)
    words = split_words(generate_text(7, length))
    step = length // 10
    filled_templates = (
        (
            f"slot{pos}-{rng.randrange(n_choices)}" if pos % step == 7 else word
            for pos, word in enumerate(words)
        )
        for _ in range(count)
    )
    return list(enumerate(map(" ".join, filled_templates)))


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the number of rows assigned to tiles by each ``Tiling.cells`` call."""
    counts, original_cells = [], Tiling.cells

    def record_row_count(tiling, members):
        assignments_df = original_cells(tiling, members)
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(Tiling, "cells", record_row_count)
    return counts


@pytest.mark.parametrize(
    ("likeness", "length"),
    [(JaccardThreshold(3, 85), 200), (JaccardThreshold(5, 80), 240)],
)
def test_block_splitting_preserves_matches_between_templated_texts(
    spark, compiled, tiled_rows, likeness, length
):
    rows = generate_templated_texts(900, 14, length)
    expected = brute_force_clusters(rows, likeness)
    assert (
        sort_rows(
            find_near_duplicates(
                create_documents_df(spark, rows), likeness, tile_load=6_000
            )
        )
        == expected
    )
    assert 450 < sum(is_kept for *_, is_kept in expected) < 850
    assert tiled_rows[0] < 25 * len(rows)


def test_tiled_row_count_scales_linearly_for_templated_texts(
    spark, compiled, tiled_rows
):
    for count in (4_000, 8_000):
        find_near_duplicates(
            create_documents_df(spark, generate_templated_texts(count, 50, 200)),
            JaccardThreshold(3, 85),
        )
    assert 0 < tiled_rows[1] < 2.2 * tiled_rows[0] < 16 * 4_000


def test_block_splitting_colocates_matching_subsets_and_sets_of_unequal_size(spark):
    rng = random.Random(1)
    threshold = JaccardThreshold(percent=80)
    tiling = Tiling(load=1_000, tasks=2)
    extras = (
        rng.sample(range(10, 150), rng.randint(2, 4) if node % 50 else node % 3)
        for node in range(400)
    )
    sets = [
        {
            *range(20),
            *(10 * extra + step for extra in sample for step in range(2 + extra % 2)),
        }
        for sample in extras
    ]
    rows = [
        (node, len(shingle_set), sorted(shingle_set))
        for node, shingle_set in enumerate(sets)
    ]
    shingle_table = SizedTable.of(
        spark.createDataFrame(rows, "node LONG, n_shingles LONG, shingles ARRAY<LONG>")
    )
    members_df = shingle_table.table.selectExpr(
        "0L AS crowd", "node AS component", "node", "n_shingles"
    )

    split_df = split_large_blocks(members_df, shingle_table, threshold, tiling)
    assignments = tiling.cells(split_df).collect()
    cells_by_node = [set() for _ in sets]
    for cell, _, node in assignments:
        cells_by_node[node].add(cell)
    pairs = combinations(range(len(sets)), 2)
    matching_pairs = [
        (a, b)
        for a, b in pairs
        if threshold.links(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
    ]
    assert len(matching_pairs) > 100 and all(
        cells_by_node[a] & cells_by_node[b] for a, b in matching_pairs
    )
    assert len(assignments) == sum(
        layout.n_rows for layout in tiling.layouts(split_df).collect()
    )
    assert len(assignments) < tiling.layouts(members_df).first().n_rows / 4


def test_near_threshold_clusters_chains_and_ties_match_brute_force(spark, sql_settings):
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    base_text = generate_text(0, 240)
    chain_words = split_words(generate_text(1, 400))
    texts = [replace_random_words(base_text, seed, 3 + seed % 4) for seed in range(260)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(100, 180)
    ]
    unique_words = [f"w{number}" for number in range(22)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:19]),
        " ".join(unique_words[4:]),
        *[generate_text(3)] * 150,
        generate_text(3).title(),
    ]
    rows = [((key * 7919) % 1009 - 500, text) for key, text in enumerate(texts)]
    threshold = JaccardThreshold(words=3, percent=85)
    expected = brute_force_clusters(rows, threshold)
    assert (
        sort_rows(
            find_near_duplicates(
                create_documents_df(spark, rows), threshold, tile_load=20_000
            )
        )
        == expected
    )
    assert 85 < len({component for _, _, component, _ in expected}) < 250


def test_deduplicates_edge_case_rows(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    long_text = generate_text(4, 50_000)
    expected = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (20, None),
        (21, ""),
        (None, "one"),
        (None, generate_text(5)),
        (22, generate_text(6)),
    ]
    duplicates = [
        (3, "one"),
        (30, " ONE\n"),
        (31, replace_random_words(long_text, 1, 300)),
        (22, "One"),
    ]
    docs_df = create_documents_df(
        spark, expected + duplicates, ["key", "copy", "component"]
    )
    assert sort_rows(drop_near_duplicates(docs_df)) == sort_rows(
        (*row, "extra", "extra", "extra") for row in expected
    )


def test_reports_every_null_empty_and_duplicate_row(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A  b"), (None, "a b")]
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        *[(3, 1, 3, True)] * 2,
        (4, 1, 3, False),
        (None, 1, None, True),
    ]
    assert sort_rows(
        find_near_duplicates(create_documents_df(spark, rows, ["node", "kept"]))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_components_match_brute_force_and_reference_sql(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result_df = queries.near_duplicate_components(spark, medium_dir)
    assert sort_rows(result_df) == brute_force_clusters(rows, JaccardThreshold(3, 85))
    assert_same_table(
        result_df.toArrow(),
        run_sql(definitions.NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir, ("documents",)),
    )
