"""Test strict PII spans against a brute-force search and check the additional spans detected by the model.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from atrium.llm import queries
from atrium.llm.pii import redaction
from atrium.llm.pii.examples import generate_annotated_examples
from atrium.llm.pii.generators import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_candidate_spans,
)
from atrium.llm.pii.model import SpanModel, TreeEnsemble
from atrium.sources.scratch import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    generate_text,
    uses_python_worker,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text):
    rules = REFERENCE_RULES.items()
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def model(spark):
    return redaction.train_default_model(spark)


def test_strict_spans_match_brute_force_on_random_and_edge_case_texts(spark, model):
    rng = random.Random(0)
    fragments = ["a@b.c", "_x@y.z", "@", ".", " ", "-", "😀", "10.0.0", "256", "007"]
    fragments += ["+1 (555) 555-0100", "4111 1111 1111 1111"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(500)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "a@b.c")]
    result_df = redaction.find_pii(
        create_documents_df(spark, rows, ["spans", "span", "kind"]), model
    )
    strict_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.strict])
        for row in result_df.collect()
    ]
    assert sort_rows(strict_spans) == sort_rows(
        (key, brute_force_spans(text)) for key, text in rows
    )
    assert not uses_python_worker(result_df)
    assert redaction.redact(create_documents_df(spark, []), model).count() == 0


def test_hint_prefilter_preserves_all_candidate_spans(spark):
    at_variants = ["@", " @ ", " at ", " AT ", "[at]", " (At) "]
    dot_variants = [".", " dot ", " DOT ", "[dot]", " (dot) "]
    texts = [
        f"jane{at}{name}{dot}com"
        for at in at_variants
        for dot in dot_variants
        for name in ("example", "My-site_2")
    ]
    handwritten_df = create_documents_df(
        spark, list(enumerate([*texts, "abcd::ef"]))
    ).select("text")
    sentences_df = checkpoint(
        handwritten_df.union(generate_annotated_examples(spark, 500).select("text"))
    )
    for generator in (*STRICT_GENERATORS, *LOOSE_GENERATORS):
        with_hint, without_hint = (
            find_candidate_spans(F.col("text"), [variant])
            for variant in (generator, replace(generator, hint=""))
        )
        rows = sentences_df.select(
            "text", with_hint.alias("hinted"), without_hint.alias("plain")
        ).collect()
        assert any(row.plain for row in rows)
        assert [row.text for row in rows if row.hinted != row.plain] == []


def test_redacts_email_with_spelled_out_at_regardless_of_trailing_text(spark, model):
    texts = [
        "write to jane at example.com",
        "write to jane at example.com (soon)",
        "we meet at 10.30",
    ]
    redacted_df = redaction.redact(
        create_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "write to [EMAIL]",
        "write to [EMAIL] (soon)",
        texts[2],
    ]


def test_redaction_by_format_and_context(spark, model):
    expected_redactions = {
        "é😀 ann@example.org, 192.0.2.1.": "é😀 [EMAIL], [IP].",
        "Ring (415) 555-0134 today": "Ring [PHONE] today",
        "my phone: 4155550134": "my phone: [PHONE]",
        "+1 (843) 555-0172 198.51.100.218 end": "[PHONE] [IP] end",
        "4111111111111111 5500005555555559 x": "[CARD] [CARD] x",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
        "reach jane [at] example [dot] com": "reach [EMAIL]",
        "SSN 000-12-3456 and GB82 WEST 1234 5698 7654 32": "SSN [NATIONAL_ID] and [IBAN]",
        "x@192.0.2.1 a@b.c": "[EMAIL] [EMAIL]",
        "a@b.c " * 20_000: "[EMAIL] " * 20_000,
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "a" * 200_000,
        "1 " * 50_000,
        "It costs 1 250 000 usd",
    ]
    clean_texts += ["order 4155550134 of 2021-03-14, at 10:30:15"]
    clean_texts += [
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
        "Apache License, Version 2.0.",
    ]
    cases = [*expected_redactions.items(), *zip(clean_texts, clean_texts)]
    docs_df = create_documents_df(
        spark, [(key, text) for key, (text, _) in enumerate(cases)], clashing=["span"]
    )
    redacted_df = redaction.redact(docs_df, model)
    assert redacted_df.columns == ["doc_id", "text", "span"]
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_precision_and_recall_on_unseen_sentences(spark, model):
    holdout_df = generate_annotated_examples(spark, 1500, first=10**6)
    rows = holdout_df.select(
        "spans", redaction.detect_pii_spans(F.col("text"), model)
    ).collect()
    true_spans = {(key, *span) for key, (spans, _) in enumerate(rows) for span in spans}
    detected_spans = {
        (key, *span[:3]) for key, (_, spans) in enumerate(rows) for span in spans
    }
    model_spans = {
        (key, *span[:3])
        for key, (_, spans) in enumerate(rows)
        for span in spans
        if not span.strict
    }
    assert len(true_spans & detected_spans) > 0.95 * len(true_spans)
    assert len(true_spans & model_spans) > 0.95 * len(model_spans)


# Handwritten test sentences, independent of the example templates. Angle brackets mark the PII.
HAND_WRITTEN = """Read more at nytimes.com
We met at example.com yesterday
The full report is available at example.org and in print.
She worked at Example.com for nine years.
Tickets go on sale at tickets.example.net on Friday.
Questions? Contact us at example.com/help
They arrived at noon.Then it began to rain.
Look at the dot product of the two vectors.
Prices start at 19.99 a month.
The train leaves at 08:15:00 from platform 4.
The war lasted from 1939-1945.
Its population was 1 204 566 at the last census.
Your order 5551234567 has shipped.
See ISBN 978-3-16-148410-0 for details.
Pi is roughly 3.14159265.
We upgraded to version 10.2.1044.311 last night.
The regression came in with commit 9fceb02d0ae598e95dc970b74767f19372d61af8.
The meeting was moved to 2024-11-05.
Send your CV to <maria.lopez [at] example [dot] org> by May.
My address is <tom(at)example.net> if you need it.
You can reach <kim at example dot com> any time.
Please email <dana at example.org> with corrections.
For bookings ring <(212) 555-0147> after six.
Her cell is <646-555-0199>, but she rarely answers.
Telefon: <030 5550 1234>
The patient's SSN is <000-45-6789>.
Please wire the deposit to <DE89 3704 0044 0532 0130 00> this week.
The intruder connected from <2001:db8:85a3::8a2e:370:7334> twice.
export API_KEY=<q8Zr4LmN0pXs7TbV2cYd9HwK>
He paid with <4111.1111.1111.1111> at the desk.""".split("\n")


def test_detects_pii_in_handwritten_sentences_without_false_positives(spark, model):
    texts = [(key, re.sub("[<>]", "", line)) for key, line in enumerate(HAND_WRITTEN)]
    rows = redaction.find_pii(create_documents_df(spark, texts), model).collect()
    detected_values = {
        texts[row.doc_id][1][span.start : span.end]
        for row in rows
        for span in row.spans
    }
    assert detected_values == set(re.findall("<(.*?)>", "\n".join(HAND_WRITTEN)))


def test_tree_ensemble_margins_match_mllib_and_saved_model_round_trips(
    spark, model, tmp_path
):
    features_expr = "array(double(id % 7), sin(id), double(id % 2)) AS numbers"
    train_df = spark.range(400).selectExpr(
        features_expr, "int(id % 7 * sin(id) > id % 3) AS label"
    )
    train_df = train_df.withColumn("features", array_to_vector("numbers"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=4).fit(train_df)
    margin_col = TreeEnsemble.of(gbt_model, spark).margin(F.col("numbers"))
    actual, expected = zip(
        *gbt_model.transform(train_df)
        .select(margin_col, vector_to_array("rawPrediction")[1])
        .collect()
    )
    assert actual == pytest.approx(expected)
    model.save(spark, f"{tmp_path}/model.json")
    assert SpanModel.load(spark, f"{tmp_path}/model.json") == model


def test_query_counts_pii_spans_and_finds_none_in_plain_prose(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = brute_force_spans(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", texts[row.doc_id]) or row.spans == ""
