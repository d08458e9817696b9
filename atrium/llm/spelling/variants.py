"""Finds corpus words at edit distance 1 and maps each rare spelling to its canonical form."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.columns import shuffle_cleanup
from atrium.llm.sieve import prefiltered_inner_join
from atrium.llm.spelling.neighbourhoods import KEYS_SCHEMA, AlphabetReduction
from atrium.operators.joins import SizedTable, lookup
from atrium.session import get_parallelism
from atrium.sources.scratch import stage

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = "A-Za-zÀ-ÿ"


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``letters``, lowercasing A-Z. Null text yields no rows."""
    tokens = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(f"[{letters}]+"), 0)).alias("run"),
    )
    # translate() is much slower than lower(), but lower() would also change non-ASCII letters.
    word = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    return tokens.select("doc_id", word.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    words = occurrences.select(F.make_valid_utf8("word").alias("word"))
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown of the length check, so it runs per word rather than per occurrence.
    return word_counts.filter(
        F.least(
            F.col("n") - min_count, F.coalesce(F.length("word") - min_length, F.lit(-1))
        )
        >= 0
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, reduction: AlphabetReduction = AlphabetReduction()
) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for all ordered vocabulary pairs at edit distance 1.

    An edit inserts, deletes or substitutes one code point. Neighbours that match no word are filtered out
    map-side, so shuffle volume scales with the number of candidates rather than the neighbourhood size.
    """
    partitioned = vocabulary.select("word", "n").repartition(
        get_parallelism(vocabulary.sparkSession), "word"
    )
    words = SizedTable.of(
        partitioned.sortWithinPartitions("word").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    index_entries = words.table.mapInArrow(
        lambda batches: reduction.entries(batches), KEYS_SCHEMA
    ).toDF("other_id", "key")
    neighbours = words.table.mapInArrow(
        lambda batches: reduction.neighbours(batches), KEYS_SCHEMA
    )
    candidates = (
        prefiltered_inner_join(neighbours, index_entries, "key")
        .filter("id != other_id")
        .select("id", "other_id")
        .distinct()
    )
    other_words = words.renamed({"id": "other_id", "word": "other", "n": "other_n"})
    word_pairs = lookup(
        lookup(candidates, words, "id", "inner"), other_words, "other_id", "inner"
    )
    return word_pairs.filter(F.levenshtein("word", "other", threshold=1) == 1).select(
        "word", "n", "other", "other_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's chain of forms to its root by pointer jumping, doubling the distance each iteration."""
    pointers = SizedTable.of(
        forms.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not pointers.table.filter("moved").isEmpty():
        next_pointers = pointers.renamed({"root": "next", "word": "root"})
        joined = lookup(pointers.table.drop("moved"), next_pointers, "root")
        pointers = SizedTable.of(
            joined.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
            )
        )
    return pointers.table.drop("moved")


def group_variants(
    vocabulary: DataFrame,
    ratio: float = 5,
    reduction: AlphabetReduction = AlphabetReduction(),
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` from :func:`count_words`.

    ``n_near`` is the number of words at edit distance 1. ``form`` is the most frequent of them, with ties broken
    by code point order, if it is at least ``ratio`` times as frequent as the word; otherwise it is null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Words may have any length. Null words and texts are ignored, duplicate rows are counted separately, empty
    input returns no rows, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("The ratio must be above 1, or forms could lead in a circle")
    spark = vocabulary.sparkSession
    with shuffle_cleanup(spark):
        words = stage(vocabulary.select("word", "n"))
    pairs_by_word = find_one_edit_pairs(words, reduction).groupBy("word")
    best_neighbours = pairs_by_word.agg(
        F.count("*").alias("n_near"), F.expr("min((-other_n AS rank, other)) AS best")
    )
    meets_ratio = -F.col("best.rank") >= F.col("n") * ratio
    selected_forms = words.join(best_neighbours, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_ratio, F.col("best.other")).alias("form"),
        F.when(meets_ratio, -F.col("best.rank")).alias("form_n"),
    )
    with shuffle_cleanup(spark):
        forms = stage(selected_forms)
    forms_with_roots = lookup(forms, _roots(forms), "word")
    return forms_with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
