"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage is written as Parquet to the shared checkpoint directory and read back by the next, so a lost
executor causes at most a retry within one stage, and an interrupted run can resume after its last completed stage.
The data directory contains ``documents``, ``labels`` and ``benchmark``. Each stage's operator documents its
edge cases. Extra columns pass through all stages but the last, and empty input produces empty output.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.leaks.decontaminate import drop_contaminated
from atrium.llm.minhash.dedup import drop_near_duplicates
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.pii.redaction import redact
from atrium.llm.quality.classifier import filter_by_quality
from atrium.llm.queries import RANK_FILE, read_table, read_training_labels
from atrium.llm.tokens import bpe
from atrium.llm.tokens.pretokens import get_tokenizer_path
from atrium.sources import files
from atrium.sources.scratch import new_scratch_path, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null text is scored as an empty string."""
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, JaccardThreshold(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote a benchmark item; those with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present; rows with null text are unchanged."""
    redacted_df = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and SHA-256 of the decoded bytes; null text has no tokens."""
    ranks = bpe.read_ranks(get_tokenizer_path(RANK_FILE))
    return bpe.round_trip(docs, ranks).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input file names and each table's size."""
    tables = ("documents", "labels", "benchmark")
    file_names = [
        sorted(read_table(spark, sf_dir, table).inputFiles()) for table in tables
    ]
    sizes = [files.sizes(spark, f"{sf_dir}/{table}.parquet") for table in tables]
    return hashlib.sha256(json.dumps([file_names, sizes]).encode()).hexdigest()


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to its own subdirectory of ``output_dir``.

    On completion, a stage records its output table, row count and input fingerprint in ``finished.json``.
    A rerun with the same ``output_dir`` reuses completed stages, and raises ``ValueError`` if the input differs.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    input_fingerprint = _fingerprint_inputs(spark, sf_dir)
    for name, apply_stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        manifest_path = f"{stage_dir}/finished.json"
        if not files.exists(spark, manifest_path):
            attempt_id = f"attempt-{uuid.uuid4().hex}"
            output_df = stage(
                apply_stage(spark, docs, sf_dir), f"{stage_dir}/{attempt_id}"
            )
            files.write_json(
                spark,
                manifest_path,
                {
                    "table": attempt_id,
                    "rows": output_df.count(),
                    "input": input_fingerprint,
                },
            )
        manifest = files.read_json(spark, manifest_path)
        if manifest["input"] != input_fingerprint:
            raise ValueError(
                f"{stage_dir} was made from other input; choose a new output folder"
            )
        logging.getLogger(__name__).info(
            "%s left %d rows in %s", name, manifest["rows"], stage_dir
        )
        docs = spark.read.parquet(f"{stage_dir}/{manifest['table']}")
    return docs
