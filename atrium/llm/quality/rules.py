"""Document-level quality rules and host-level blocking.

A host is blocked entirely when most of its documents fail the rules. Its failure rate is first shrunk
towards the mean across hosts using an empirical Bayes beta prior, so that a few bad pages do not block a
small host. Only built-in Spark SQL functions are used, and only counts are shuffled, never text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.columns import NOT_WHITE_SPACE, WHITE_SPACE, bind_once
from atrium.operators.joins import lookup
from atrium.sources.scratch import stage

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents and hosts; shares are percentages.

    A document with too few words or too many repeated words is rejected. The symbol and duplicate-line
    rules only affect the host's failure rate, since individual good documents can also fail them.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_share: int = 30
    max_symbol_share: int = 10
    max_dup_line_share: int = 30
    max_host_failure_share: int = 50


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, given by its ``mean`` and ``strength`` (a pseudo-count of documents)."""

    mean: float
    strength: float

    @classmethod
    def fit(
        cls,
        host_stats: DataFrame,
        min_strength: float = 2.0,
        max_strength: float = 1000.0,
    ) -> BetaPrior:
        """Fit a beta-binomial by the method of moments. Hosts are weighted equally so large ones do not dominate."""
        moments = [
            "avg(n_failed / n_docs)",
            "var_pop(n_failed / n_docs)",
            "avg(1 / n_docs)",
        ]
        mean, variance, sampling_noise = host_stats.selectExpr(*moments).first()
        if mean is None or not 0 < mean < 1 or sampling_noise >= 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        return cls(
            mean,
            (
                min(max_strength, max(min_strength, 1 / correlation - 1))
                if correlation > 0
                else max_strength
            ),
        )

    def shrink(self, n_failed: Column, n_total: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (n_failed + self.mean * self.strength) / (n_total + self.strength)


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by windows with the given sorted start offsets."""
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _duplicate_positions(windows: Column) -> Column:
    """Return the sorted indices of the elements that occur more than once in an array."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item.value.isin(
                F.get(sorted_windows, i - 1).value, F.get(sorted_windows, i + 1).value
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = F.transform(
        windows,
        lambda value, start: F.struct(value.alias("value"), start.alias("start")),
    )
    return bind_once(F.sort_array(indexed_windows), find_duplicate_starts)


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once in the array.

    N-grams are compared by a 64-bit hash, and are only sorted for texts that contain a duplicate.
    """

    def count_from_windows(windows: Column) -> Column:
        n_covered = bind_once(
            _duplicate_positions(windows),
            lambda starts: _count_covered_positions(starts, width),
        )
        return F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), 0
        ).otherwise(n_covered)

    def count_from_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (width - 1))
        return bind_once(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(hashes, start, width))
            ),
            count_from_windows,
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(
        F.size(words) > width, bind_once(hashes, count_from_hashes)
    ).otherwise(0)


def text_counts(text: Column, repeat_window: int = 8) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are not counted."""

    def build_counts(parts: Column) -> Column:
        values = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": count_repeated_words(parts.words, repeat_window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    words = F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    return {
        "short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_share * F.col("n_words"),
        "symbolic": 100 * F.col("n_symbols")
        > rules.max_symbol_share * F.col("word_chars"),
        "line_repeating": 100 * F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
    }


def compute_document_counts(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the :func:`text_counts` of each row. Null text is treated as empty."""
    host = F.col(host) if isinstance(host, str) else host
    counts = text_counts(F.coalesce("text", F.lit("")), rules.repeat_window)
    return docs.select(
        "doc_id", host.cast("string").alias("host"), F.inline(F.array(counts))
    )


def evaluate_hosts(
    doc_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, total and per-rule failures, smoothed failure rate and ``host_blocked``."""
    conditions = _failure_conditions(rules)
    rule_aggs = [
        F.count_if(condition).alias(f"n_{rule}")
        for rule, condition in conditions.items()
    ]
    total_aggs = [
        F.count("*").alias("n_docs"),
        F.count_if(F.greatest(*conditions.values())).alias("n_failed"),
    ]
    host_stats = stage(
        doc_counts.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(*total_aggs, *rule_aggs)
    )
    rate = BetaPrior.fit(host_stats).shrink(F.col("n_failed"), F.col("n_docs"))
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": 100 * rate > rules.max_host_failure_share,
        }
    )


def apply_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's counts, ``base_failed``, host status, and ``kept`` (both document and host pass).

    ``host`` is a column, or an expression such as ``try_parse_url(url, 'HOST')``. Rows with a null host
    are evaluated on the document rules alone, and null or empty text fails as too short. Null ids pass
    through, duplicate rows are counted separately, other columns are ignored, and a rate equal to its
    threshold passes. Texts are never truncated, and empty input returns no rows.
    """
    doc_counts = stage(compute_document_counts(docs, host, rules))
    conditions = _failure_conditions(rules)
    host_status = evaluate_hosts(doc_counts, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    base_failed = conditions["short"] | conditions["repetitive"]
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return lookup(doc_counts, host_status, "host").select(
        *doc_counts.columns,
        base_failed.alias("base_failed"),
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~base_failed & ~is_blocked).alias("kept"),
    )
