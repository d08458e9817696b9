"""Test that each pipeline stage handles the documents injected for it and passes edge-case rows through."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from atrium.sources.scratch import stage
from tests.llm.corpora import (
    sort_rows,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def test_injected_documents_are_handled_by_expected_stage(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    source_texts = [
        row["text"]
        for row in table.to_pylist()
        if row["doc_id"] in high_quality_ids and 1500 < len(row["text"]) < 4000
    ]
    new_texts = [
        "\n".join(" ".join(line.split()[::-1]) for line in text.split("\n"))
        for text in source_texts[:4]
    ]
    benchmark_item = pq.read_table(f"{small_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic documents, including duplicates, low-quality text and an email address.
    injected_docs = {
        1000: new_texts[0],
        1001: "!! ".join(new_texts[0].upper().split()),
        1002: new_texts[0],
        1003: new_texts[0].replace(
            new_texts[0][:40], replace_random_words(new_texts[0][:40], 1, 1), 1
        ),
        1004: f"{new_texts[1]} {benchmark_item}",
        1005: f"{new_texts[2]} nobody@example.org",
        1006: None,
        None: new_texts[3],
    }
    rows = [
        {"doc_id": key, "text": text}
        for key, text in [*injected_docs.items(), (1000, new_texts[0])]
    ]
    docs_df = spark.createDataFrame(
        pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
    )

    remaining_ids = set(injected_docs) - {1006}
    dropped_by_stage = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, small_dir))
        assert docs_df.columns == table.column_names
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{1001}, {1002, 1003}, {1004}, set()]

    texts = {row.doc_id: row.text or "" for row in docs_df.collect()}
    assert docs_df.count() == len(texts)
    assert texts[1005].endswith(" [EMAIL]")
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, small_dir)
    decoded_hashes = {row.doc_id: row.decoded_sha256 for row in encoded_df.collect()}
    assert decoded_hashes == {
        key: hashlib.sha256(text.encode()).hexdigest() for key, text in texts.items()
    }


def test_stages_handle_null_text_long_text_and_column_name_collisions(spark, small_dir):
    conflicting_columns = ["key", "score", "features", "copy", "spans", "ids"]
    docs_df = create_documents_df(
        spark, [(5000, None), (5001, generate_text(1, 60_000))], conflicting_columns
    )
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        result_rows = sort_rows(apply_stage(spark, docs_df, small_dir))
        assert (
            set(result_rows) <= set(sort_rows(docs_df))
            if name == "quality_classifier"
            else result_rows == sort_rows(docs_df)
        )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, small_dir)
    assert sort_rows(encoded_df.selectExpr("doc_id", "n_tokens > 60000")) == [
        (5000, False),
        (5001, True),
    ]


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "decoded_sha256"],
        0,
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        def apply_stage(_spark, docs_df, _sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, apply_stage

    first_stage = make_filter_stage("first", "doc_id < 10")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "assert_true(doc_id < 5) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id > 7")],
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    ) == [8, 9]
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
