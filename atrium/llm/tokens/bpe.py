"""Byte-level BPE implemented as SQL queries, run by an in-process DuckDB on each Spark partition.

A word is represented as (position, token) rows. A recursive query joins adjacent tokens to the merge
table and merges each word's leftmost lowest-ranked pair until no mergeable pair remains. Long words
go through the same query as overlapping windows (see :mod:`atrium.llm.tokens.splicing`).
Decoding joins ids to their bytes and aggregates them in order. Neither step requires a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from atrium.llm.arrays import (
    slice_by_weight,
    build_list_array,
    lengths_to_parent_indices,
    ranges,
    iter_text_chunks,
    utf8_bytes,
)
from atrium.llm.columns import text_or_empty
from atrium.llm.tokens.pretokens import TextEncoder
from atrium.llm.tokens.splicing import WINDOW_SIZE, SlidingWindowEncoder

Batches = Iterator[pa.RecordBatch]
Ranks = Mapping[bytes, int]

MAX_VOCABULARY_SIZE = 2**20

_ID_LIST_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = "doc_id LONG, ids ARRAY<INT>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded BINARY"
_ENCODE_BATCH_SIZE = 2**20
# Limits memory use: the recursive query retains the rows of every iteration until it completes.
_MERGE_BATCH_SIZE = 2**17
_DECODE_BATCH_SIZE = 100_000

# Each row also stores the next token, so adjacent pairs can be found without sorting.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, position, token, following, finished) AS (
    SELECT word, position, token, following, false FROM first_tokens
    UNION ALL (
        WITH pairs AS (
            SELECT word, min((rank::BIGINT << 32) + position) AS best
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS place FROM pairs
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE following END,
               place IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, position, token FROM tokens WHERE finished
"""

CONCATENATE_BYTES_SQL = """
SELECT document, list(bytes ORDER BY position) AS pieces
FROM token_ids LEFT JOIN vocabulary USING (token)
GROUP BY document
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file in which each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _connect_duckdb() -> duckdb.DuckDBPyConnection:
    """Open a private in-memory database that uses only the task's core and never spills to disk."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class _BpeMerger:
    """Applies BPE merges using a merge table in a per-partition DuckDB database."""

    def __init__(self, database: duckdb.DuckDBPyConnection, ranks: Ranks):
        self._database, self._ranks = database, ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        database.from_arrow(
            pa.table(list(columns), ["token", "following", "rank"])
        ).create("merges")

    def _by_query(self, words: list[bytes]) -> pa.ListArray:
        data, offsets = utf8_bytes(pa.array(words, pa.binary()))
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = [
            lengths_to_parent_indices(lengths).astype(np.int32),
            ranges(0, lengths).astype(np.int32),
            tokens,
            next_tokens,
        ]
        self._database.register(
            "first_tokens",
            pa.table(columns, ["word", "position", "token", "following"]),
        )
        merged = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        order = np.argsort(offsets[merged["word"]] + merged["position"])
        return build_list_array(
            np.bincount(merged["word"], minlength=len(words)), merged["token"][order]
        )

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        batch_slices = slice_by_weight(
            np.array([len(word) for word in words], np.int64), _MERGE_BATCH_SIZE
        )
        return pa.chunked_array(
            [self._by_query(words[batch_slice]) for batch_slice in batch_slices],
            _ID_LIST_TYPE,
        ).combine_chunks()

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. In-vocabulary words skip merging, and single-window words skip splicing."""
        word_bytes = [word.encode() for word in words]
        ranks = self._ranks
        categories = np.array(
            [
                0 if word in ranks else 1 if len(word) <= WINDOW_SIZE else 2
                for word in word_bytes
            ]
        )
        vocab_words, short_words, long_words = (
            [word_bytes[index] for index in np.flatnonzero(categories == category)]
            for category in range(3)
        )
        window_encoder = SlidingWindowEncoder(
            lambda windows: self._contract(windows).to_pylist(), self._sizes
        )
        ids_by_category = [
            pa.array([[ranks[word]] for word in vocab_words], _ID_LIST_TYPE),
            self._contract(short_words),
            pa.array(window_encoder.encode(long_words), _ID_LIST_TYPE),
        ]
        return pa.concat_arrays(ids_by_category).take(
            np.argsort(np.argsort(categories, kind="stable"))
        )


def _broadcast_ranks(df: DataFrame, ranks: Ranks) -> Broadcast:
    if len(ranks) > MAX_VOCABULARY_SIZE or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"A vocabulary must hold every single byte, and at most {MAX_VOCABULARY_SIZE} tokens"
        )
    return df.sparkSession.sparkContext.broadcast(dict(ranks))


def _encode_partition(batches: Batches, ranks: Ranks) -> Batches:
    with _connect_duckdb() as database:
        encoder = None
        for chunk in iter_text_chunks(batches, _ENCODE_BATCH_SIZE):
            encoder = encoder or TextEncoder(_BpeMerger(database, ranks).encode_words)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": encoder.encode(chunk["text"])}
            )


def _decode_lists(database: duckdb.DuckDBPyConnection, ids: pa.ListArray) -> pa.Array:
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    columns = [
        lengths_to_parent_indices(lengths).astype(np.int32),
        ranges(0, lengths).astype(np.int32),
        ids.flatten(),
    ]
    database.register("token_ids", pa.table(columns, ["document", "position", "token"]))
    aggregated = database.sql(CONCATENATE_BYTES_SQL).to_arrow_table()
    row_indices = pc.index_in(
        pa.array(range(len(ids)), pa.int32()), aggregated["document"].combine_chunks()
    )
    decoded = pc.binary_join(
        aggregated["pieces"].combine_chunks(), pa.scalar(b"")
    ).take(row_indices)
    return pc.if_else(row_indices.is_null(), b"", decoded)


def _decode_partition(batches: Batches, ranks: Ranks) -> Batches:
    with _connect_duckdb() as database:
        vocabulary = {
            "token": pa.array(ranks.values(), pa.int32()),
            "bytes": list(ranks),
        }
        database.from_arrow(pa.table(vocabulary)).create("vocabulary")
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield batch[row_slice].append_column(
                    "decoded", _decode_lists(database, batch["ids"][row_slice])
                )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty())


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each row of ``docs`` and return ``(doc_id, ids)``, without special tokens.

    A null or empty text produces an empty list. Rows are encoded independently, so null and duplicate
    ``doc_id`` values pass through. Other columns are ignored. Texts and words may be of any length.
    """
    ranks_broadcast = _broadcast_ranks(docs, ranks)
    return _select_texts(docs).mapInArrow(
        lambda batches: _encode_partition(batches, ranks_broadcast.value),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token ids to bytes and return ``(doc_id, ids, decoded)``.

    A null or empty list decodes to empty bytes. ``decoded`` is null if any id is null or not in the vocabulary.
    """
    ranks_broadcast = _broadcast_ranks(encoded_df, ranks)
    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "CAST(ids AS ARRAY<INT>) AS ids"
    )
    return ids_df.mapInArrow(
        lambda batches: _decode_partition(batches, ranks_broadcast.value),
        _DECODED_SCHEMA,
    )


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    ranks_broadcast = _broadcast_ranks(docs, ranks)

    def encode_then_decode(batches: Batches) -> Batches:
        return _decode_partition(
            _encode_partition(batches, ranks_broadcast.value), ranks_broadcast.value
        )

    return _select_texts(docs).mapInArrow(encode_then_decode, _DECODED_SCHEMA)
