"""Tests for quality rule counts, shrinkage of host failure rates and classifier generalisation."""

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from atrium.llm import definitions, queries
from atrium.llm.isotonic import fit_isotonic_regression
from atrium.llm.quality import classifier, rules
from atrium.llm.quality.statistics import compute_text_statistics
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    generate_text,
    uses_python_worker,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_bytes = max(len("".join(words).encode()), 1)
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>^~=_\\{}[]@",
    ]
    ratios = [
        *(sum(map(text.count, characters)) / n_bytes for characters in char_classes),
        (len(words) - len(set(words))) / n_words,
        sum(word == next_word for word, next_word in pairwise(words)) / n_words,
        (len(trigrams) - len(set(trigrams))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    return [
        *map(math.log1p, [len(words), n_bytes / n_words, len(words) / n_lines]),
        *map(math.sqrt, ratios),
    ]


def brute_force_isotonic(scores, y_true):
    """Return the distinct scores and their fitted values, using the max-min formula for isotonic regression."""
    unique_scores = np.unique(scores)

    def min_interval_mean(low, score):
        return min(
            y_true[(scores >= low) & (scores <= high)].mean()
            for high in unique_scores[unique_scores >= score]
        )

    return unique_scores, [
        max(
            min_interval_mean(low, score)
            for low in unique_scores[unique_scores <= score]
        )
        for score in unique_scores
    ]


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    words = split_words(generate_text(seed))
    repetitive_text = " ".join(word for word in words[:5] for _ in range(20))
    return [" | ".join(words), "!! ".join(words).upper(), repetitive_text][seed % 3]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, quality INT")


def test_rule_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \n#|<",
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}",
    ]
    rows = [
        *enumerate([*texts, generate_text(3, 40_000) * 2]),
        (3, "one"),
        (None, generate_text(4)),
    ]
    docs = create_documents_df(spark, rows, ["host", "n_words", "kept"]).withColumn(
        "source", F.lit(None).cast("string")
    )
    result = rules.apply_rules(docs)
    assert sort_rows(result.select(COUNT_COLUMNS)) == sort_rows(
        brute_force_counts(*row) for row in rows
    )
    assert result.filter("kept = base_failed").isEmpty()
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_rules_query_matches_reference_without_python_workers(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    result = queries.host_quality_rules(spark, small_dir)
    assert sort_rows(result.select(COUNT_COLUMNS)) == sort_rows(
        brute_force_counts(row["doc_id"], row["text"]) for row in rows
    )
    assert result.filter("kept = base_failed").isEmpty()
    assert_same_table(
        result.toArrow(),
        run_sql(definitions.HOST_QUALITY_RULES_SQL, small_dir, ("documents",)),
    )
    assert not uses_python_worker(result)
    assert not uses_python_worker(
        rules.compute_document_counts(queries.read_table(spark, small_dir, "documents"))
    )


def test_blocks_large_low_quality_host_but_not_small_host_with_higher_failure_rate(
    spark,
):
    host_counts = {f"fine{i}": (i % 4, 30) for i in range(20)} | {
        "farm": (125, 200),
        "tiny": (2, 3),
    }
    pages = [
        (host, junk(3 * k) if k < n_failed else generate_text(k))
        for host, (n_failed, n_docs) in host_counts.items()
        for k in range(n_docs)
    ]
    docs = spark.createDataFrame(
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id INT, source STRING, text STRING",
    )
    host_results = {
        row.host: row
        for row in rules.evaluate_hosts(rules.compute_document_counts(docs)).collect()
    }
    assert {
        host: (row.n_symbolic, row.n_docs) for host, row in host_results.items()
    } == host_counts
    assert [host for host, row in host_results.items() if row.host_blocked] == ["farm"]
    assert sort_rows(
        rules.apply_rules(docs).filter("NOT kept").groupBy("host").count()
    ) == [("farm", 200)]


def test_beta_prior_recovers_true_parameters_and_shrinks_to_posterior_means(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts)))
    hosts = spark.createDataFrame(
        pa.table({"n_docs": doc_counts, "n_failed": failure_counts})
    )
    prior = rules.BetaPrior.fit(hosts)
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.25, abs=0.005),
        pytest.approx(12, rel=0.1),
    )

    rates = (np.arange(4_000) + 0.5) / 4_000
    density = rates ** (prior.mean * prior.strength - 1) * (1 - rates) ** (
        (1 - prior.mean) * prior.strength - 1
    )
    for n_docs, n_failed, shrunk_rate in (
        hosts.distinct()
        .select("*", prior.shrink(hosts.n_failed, hosts.n_docs))
        .collect()
    ):
        posterior = density * rates**n_failed * (1 - rates) ** (n_docs - n_failed)
        assert shrunk_rate == pytest.approx(
            np.average(rates, weights=posterior), abs=1e-6
        )


def test_text_statistics_match_brute_force():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *map(junk, range(3)),
        generate_text(1),
        "x 1\n\nx 1\n \nX é; [1]? a a a a",
    ]
    assert np.allclose(
        compute_text_statistics(pa.array(texts)),
        [brute_force_statistics(text) for text in texts],
    )


def test_scores_match_leave_one_out_calibration(spark):
    texts = [
        junk(doc_id) if doc_id % 4 == 0 else generate_text(doc_id)
        for doc_id in range(80)
    ]
    # Flip every seventh label so that isotonic calibration has adjacent violators to pool.
    y_true = np.array(
        [(doc_id % 4 > 0) != (doc_id % 7 == 0) for doc_id in range(60)], int
    )
    statistics = np.array([brute_force_statistics(text) for text in texts])
    settings = classifier.KernelRidgeSettings(48)
    features = classifier.FourierFeatures.draw(
        statistics[:60].std(axis=0).clip(0.05), settings
    )(statistics)

    def compute_ridge_scores(train_idx):
        gram = features[train_idx].T @ features[train_idx] + settings.penalty * np.eye(
            settings.n_features
        )
        return y_true.mean() + features @ np.linalg.solve(
            gram, features[train_idx].T @ (y_true[train_idx] - y_true.mean())
        )

    loo_scores = np.array(
        [
            compute_ridge_scores(np.delete(np.arange(60), doc_id))[doc_id]
            for doc_id in range(60)
        ]
    )
    expected = np.interp(
        compute_ridge_scores(np.arange(60)),
        *brute_force_isotonic(loo_scores.round(3), y_true),
    )
    docs = create_documents_df(spark, list(enumerate(texts)))
    train_labels = labels(spark, list(enumerate(y_true.tolist())))
    scores = dict(classifier.score_quality(docs, train_labels, settings).collect())
    assert (
        np.allclose([scores[doc_id] for doc_id in range(80)], expected, atol=1e-6)
        and np.ptp(expected) > 0.4
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = classifier.FourierFeatures.draw(
        np.ones(3), classifier.KernelRidgeSettings(n_features=20_000, bandwidth=2)
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators(spark):
    scored = spark.sql(
        "SELECT * FROM VALUES (-9d, 0), (0.2d, 1), (0.4d, 0), (0.6d, 0), (0.8d, 1) AS t(score, label)"
    )
    steps = [
        (step.low, step.high, step.probability)
        for step in fit_isotonic_regression(scored, 0, 1, bins=10)
    ]
    assert np.allclose(steps, [(0, 0, 0), (0.2, 0.6, 1 / 3), (0.8, 0.8, 1)])


def test_model_matches_ridge_solution_and_filters_unlabelled_low_quality_documents(
    spark,
):
    rows = [
        (doc_id, junk(doc_id) if doc_id % 4 == 0 else generate_text(doc_id))
        for doc_id in range(240)
    ]
    docs = create_documents_df(spark, rows, ["score"])
    train_labels = labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    )
    statistics = classifier.compute_document_statistics(docs)
    model = classifier.fit_quality_model(statistics, train_labels)
    features = model.features(
        np.array([row.statistics for row in statistics.orderBy("doc_id").take(160)])
    )
    target = np.array([doc_id % 4 > 0 for doc_id in range(160)]) - 0.75
    assert np.allclose(
        model.weights,
        np.linalg.solve(features.T @ features + 0.1 * np.eye(384), features.T @ target),
    )
    assert sort_rows(classifier.filter_by_quality(docs, train_labels)) == sort_rows(
        (*row, "extra") for row in rows if row[0] % 4
    )


@pytest.mark.parametrize(
    "known, expected", [([], 0.5), ([(1, 1), (1, 1), (2, None), (None, 0)], 1.0)]
)
def test_scores_are_defined_for_edge_case_rows_and_labels(spark, known, expected):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    scores = classifier.score_quality(
        create_documents_df(spark, rows, ["statistics", "label"]), labels(spark, known)
    )
    assert sort_rows(scores) == sort_rows((doc_id, expected) for doc_id, _ in rows)
    assert (
        classifier.score_quality(
            create_documents_df(spark, []), labels(spark, known)
        ).count()
        == 0
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = queries.read_table(spark, medium_dir, "labels")
    scores = queries.quality_scores(spark, medium_dir)
    by_class = (
        scores.filter("held_out")
        .join(true_labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg("predicted"))
    )
    positive_rates = dict(by_class.collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.15

    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    true_labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert sort_rows(queries.quality_scores(spark, str(tmp_path))) == sort_rows(scores)
