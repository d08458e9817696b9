"""Tests that recursive-query BPE matches tiktoken and that the token store round-trips tokenizer output."""

import hashlib
import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atrium.llm import queries
from atrium.llm.tokens import bpe, rans
from atrium.llm.tokens.pretokens import SPLIT_PATTERN, TextEncoder, get_tokenizer_path
from atrium.llm.tokens.splicing import WINDOW_SIZE, SlidingWindowEncoder
from atrium.llm.tokens.store import read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_documents_df,
    generate_text,
)

LONG_WORDS = [
    "a" * 20_001,
    generate_text(1, 900).replace(" ", ""),
    " " * 500 + "x",
    "=" * 65,
    "z" * 64,
]
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *LONG_WORDS, generate_text(2, 30_000)]),
    (3, "one"),
    (3, "another"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t'sd1.!é  \u0085  　\x1cÀ語", max_size=25), min_size=1, max_size=4
    )
)
def test_byte_level_splitting_preserves_regex_matches(texts):
    encoder = TextEncoder(
        lambda words: pa.array([[len(word)] for word in words], pa.list_(pa.int32())),
        capacity=3,
    )
    expected = [
        [len(word) for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array(texts)[1:]).to_pylist() == expected[1:]


def test_bpe_matches_tiktoken_and_round_trips_on_edge_cases(spark, ranks, library):
    result = bpe.decode(
        bpe.encode(create_documents_df(spark, ROWS, ["ids", "decoded"]), ranks), ranks
    )
    assert sort_rows(result) == sort_rows(
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in ROWS
    )


def test_bpe_merges_leftmost_pair_on_ties(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"ab": 257}
    encoded = bpe.encode(create_documents_df(spark, [(1, "aaab"), (2, "aaaaa")]), ranks)
    assert sort_rows(encoded) == [(1, [256, 257]), (2, [256, 256, 97])]


def generate_long_words(size):
    """Generate random words from several alphabets, plus repeating runs misaligned with the window boundaries."""
    rng = random.Random(size)
    alphabets = (
        "ab",
        "ACGT",
        "abcdefghijklmnopqrstuvwxyz",
        "的一是不了人我在有他这中大来上国",
        "=-*#.",
    )
    random_words = ["".join(rng.choices(alphabet, k=size)) for alphabet in alphabets]
    return [
        *random_words,
        "b" + "a" * size,
        "!" + "-" * size,
        "?" + "=" * size,
        "x" + "ha" * (size // 2),
    ]


def test_bpe_matches_tiktoken_for_any_word_length(spark, ranks, library):
    rows = list(
        enumerate(
            word
            for size in (63, 64, 65, 104, 105, 3_000)
            for word in generate_long_words(size)
        )
    )
    encoded = bpe.encode(create_documents_df(spark, rows), ranks)
    assert sort_rows(encoded) == sort_rows(
        (doc_id, library.encode_ordinary(word)) for doc_id, word in rows
    )


@pytest.mark.parametrize("seed", range(20))
def test_sliding_window_encoding_is_exact_for_any_rank_order(seed):
    rng = random.Random(seed)
    strings = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(strings, 40)]
    shuffled_ranks = {token: rank for rank, token in enumerate(tokens)}

    def encode_word(word):
        parts = [bytes([byte]) for byte in word]
        while pairs := [
            (shuffled_ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in shuffled_ranks
        ]:
            rank, i = min(pairs)
            parts[i : i + 2] = [tokens[rank]]
        return [shuffled_ranks[part] for part in parts]

    words = [
        b"".join(rng.choice(strings) * rng.choice([1, 1, 30]) for _ in range(size))
        for size in range(1, 9)
    ]
    encoder = SlidingWindowEncoder(
        lambda windows: list(map(encode_word, windows)),
        dict(enumerate(map(len, tokens))),
    )
    assert encoder.encode(words) == list(map(encode_word, words))


def test_encoding_cost_is_linear_in_word_length(ranks):
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    window_costs = []

    def encode_windows(windows):
        window_costs.extend(len(window) ** 2 for window in windows)
        return [reference_encoder._encode_single_piece(window) for window in windows]

    for word in generate_long_words(50_000):
        window_costs.clear()
        assert SlidingWindowEncoder(encode_windows, token_lengths).encode(
            [word.encode()]
        ) == [reference_encoder.encode_ordinary(word)]
        assert sum(window_costs) < 2 * WINDOW_SIZE * len(word.encode())


def test_unknown_ids_decode_to_null_and_null_ids_to_empty_bytes(spark, ranks):
    encoded = spark.sql(
        "SELECT * FROM VALUES (1, array(0, 999999)), (2, NULL), (3, array(0)) AS t(doc_id, ids)"
    )
    assert sort_rows(bpe.decode(encoded, ranks).drop("ids")) == [
        (1, None),
        (2, b""),
        (3, b"!"),
    ]
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), ranks), ranks).count()
        == 0
    )


def test_bpe_query_digests(spark, small_dir, library):
    def build_expected_row(row):
        ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *digests

    expected = map(
        build_expected_row, pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    )
    assert sort_rows(queries.bpe_round_trip(spark, small_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    "size, symbols", [(0, 3), (1, 1), (700, 1), (257, 2), (1_300_000, 5000)]
)
def test_rans_blocks_round_trip_and_compress_near_entropy_bound(size, symbols):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), symbols) - 1
    counts = np.bincount(ids, minlength=symbols)
    coder = rans.RansCoder(rans.normalise_frequencies(counts))
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    assert np.array_equal(
        coder.decode(block, size // 2, size - size // 9),
        ids[size // 2 : size - size // 9],
    )
    entropy_bytes = -np.log2(counts[ids] / max(size, 1)).sum() / 8
    assert len(block.payload) <= 1.01 * entropy_bytes + 8


def test_corruption_is_detected_and_isolated_to_its_segment():
    ids = np.random.default_rng(0).integers(0, 300, 1_100_000)
    coder = rans.RansCoder(rans.normalise_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    # Deliberately corrupt the start of the payload.
    corrupted = rans.EncodedBlock(
        **vars(block) | {"payload": b"\x00" * 8 + block.payload[8:]}
    )
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(corrupted)
    assert np.array_equal(
        coder.decode(corrupted, block.segment_size), ids[block.segment_size :]
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_store_round_trips_edge_case_rows_in_doc_id_order(spark, tmp_path, name):
    write_token_store(
        create_documents_df(spark, ROWS, ["start", "ids"]),
        str(tmp_path),
        get_tokenizer_path(name),
        end_id=2,
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in ROWS),
        encode_with_reference_tokenizer(name, [text for _, text in ROWS]),
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in ROWS[:-1]),
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )

    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(files) > 1 and starts == sorted(starts)
    assert sort_rows(
        read_token_store(spark, str(tmp_path), stored[2].start, stored[9].start)
    ) == sort_rows(stored[2:9])


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_store_query_offsets_and_checksums(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    ids = encode_with_reference_tokenizer(
        queries.TOKENIZER_FILE, table["text"].to_pylist()
    )
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in ids
    )
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sort_rows(queries.token_store_round_trip(spark, small_dir)) == sort_rows(
        expected
    )
