"""Queries that run each text operator on a directory of tables and return one verifiable row per document."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.columns import WHITE_SPACE
from atrium.llm.html.extraction import extract_main_text
from atrium.llm.leaks.decontaminate import flag_contamination
from atrium.llm.minhash.dedup import find_near_duplicates
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.pii.generators import STRICT_GENERATORS
from atrium.llm.pii.redaction import find_pii
from atrium.llm.quality.classifier import score_quality
from atrium.llm.quality.rules import apply_rules
from atrium.llm.substrings.dedup import remove_duplicate_substrings
from atrium.llm.suffixes.dedup import remove_duplicate_bytes
from atrium.llm.tokens import bpe
from atrium.llm.tokens.pretokens import get_tokenizer_path
from atrium.llm.tokens.store import read_token_store, write_token_store
from atrium.session import prepare
from atrium.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return prepare(spark).read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the deterministic one-third holdout set, which must not be trained on."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document; return counts and a digest of each remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace("text", f"{WHITE_SPACE}{{2,}}|[\\x09-\\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte sequences found in an earlier document; return counts and a digest of each remaining text."""
    return remove_duplicate_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, and whether both the document and its source pass."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_results = apply_rules(read_table(spark, data_dir, "documents"), host="source")
    return rule_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "host_failure_rate"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII matches, and all its spans as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = (generator.kind for generator in STRICT_GENERATORS)
    return find_pii(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.strict AND span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('filter(spans, span -> span.strict)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    logging.getLogger(__name__).info("Writing the token store to %s", path)
    docs = read_table(spark, data_dir, "documents")
    write_token_store(
        docs, path, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, listing the matches as comma-separated ``item:start:end``."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    spans_expr = "array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end)), ',')"
    n_leaks, n_chance_matches = (
        f"bigint(size({name})) AS n_{name}" for name in ("leaks", "chance_matches")
    )
    return flagged.selectExpr(
        "doc_id", "contaminated", n_leaks, f"{spans_expr} AS leaks", n_chance_matches
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles and a Jaccard threshold of 85%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardThreshold(words=3, percent=85)
    )
