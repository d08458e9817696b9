"""Stores a corpus as a single stream of token ids in ``doc_id`` order, entropy-coded in independent blocks.

A store is a directory of two tables, written as Parquet so that commits are atomic:

- ``frequencies`` holds ``(token, frequency)``, computed over the whole corpus and shared by all blocks;
- ``blocks`` holds one row per :class:`~atrium.llm.tokens.rans.EncodedBlock` of whole documents, with its
  ``start`` offset in the stream and its document ids and lengths. Files and rows are in stream order.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator
from dataclasses import asdict, fields
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from atrium.llm.arrays import build_list_array, lengths_to_offsets, iter_text_chunks
from atrium.llm.columns import shuffle_cleanup, text_or_empty
from atrium.llm.tokens import rans
from atrium.llm.tokens.pretokens import TextEncoder
from atrium.session import get_parallelism
from atrium.sources.scratch import checkpoint

_DOCUMENT_FIELDS = [
    ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int32())),
]
_RUN_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
        *_DOCUMENT_FIELDS,
        ("ids", pa.binary()),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("start", pa.int64()),
        *_DOCUMENT_FIELDS,
        ("n_tokens", pa.int64()),
        ("lanes", pa.int32()),
        ("checkpoint_states", pa.binary()),
        ("checkpoint_offsets", pa.list_(pa.int64())),
        ("checksums", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text encoder that matches the tokenizer, treating special token strings as ordinary text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    ids_type = pa.list_(pa.int32())

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            ids_type,
        )

    # Byte-level vocabularies map each unprintable byte to a code point starting at 256.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    byte_to_char = "".join(
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    )

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for word in words:
            tokens = tokenize(
                codecs.charmap_decode(word.encode(), "strict", byte_to_char)[0]
            )
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return build_list_array(lengths, np.array(ids, np.int32))

    can_encode_by_word = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        TextEncoder(encode_words, capacity=1_200_000).encode
        if can_encode_by_word
        else encode_texts
    )


def _tokenise_in_order(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenise documents into consecutive runs, each with its ``start`` offset within partition ``part``."""
    # Workers reuse a broadcast value across tasks, so the encoder stored in it keeps its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state, start = broadcast_state.value, 0
        for chunk in iter_text_chunks(batches):
            if "encode" not in worker_state:
                worker_state["encode"] = _build_text_encoder(worker_state["definition"])
            encoded = worker_state["encode"](chunk["text"])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            run = {
                "part": TaskContext.get().partitionId(),
                "start": start,
                "stop": start + len(ids),
            }
            run |= {
                "doc_ids": chunk["doc_id"].to_pylist(),
                "doc_lengths": lengths + 1,
                "ids": _compress_ids(ids),
            }
            yield pa.RecordBatch.from_pylist([run], _RUN_SCHEMA)
            start += len(ids)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty())
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        get_parallelism(docs.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with shuffle_cleanup(docs.sparkSession):
        return checkpoint(
            sorted_texts.mapInArrow(tokenise_partition, from_arrow_schema(_RUN_SCHEMA))
        )


def _compress_ids(ids: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress ids for temporary storage until the frequency table is available."""
    return zstandard.compress(
        ids.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ids(data: bytes) -> np.ndarray:
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1), axis=1
        )
        .view("<i4")
        .ravel()
    )


def _collect_dense_array(df: DataFrame) -> np.ndarray:
    """Collect ``(index, value)`` rows, one per token or partition, into a dense array."""
    indexes, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(indexes.max(initial=0) + 1, np.int64)
    dense[indexes] = values
    return dense


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << rans.PRECISION, np.int64)
    for run in _iter_rows(batches):
        run_counts = np.bincount(_decompress_ids(run["ids"]))
        counts[: len(run_counts)] += run_counts
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str | Path, end_id: int
) -> None:
    """Tokenise each text with a ``tokenizers`` file, append ``end_id``, and write a new store to ``path``.

    A null or empty text is encoded as just ``end_id``. Rows with duplicate ids are all kept, ordered by a hash
    of their text, and null ids sort last. A block holds a few megabytes of text, or a single longer document.
    Other columns are ignored, and empty input produces a store with no blocks.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        end_id < 0
        or max(end_id + 1, Tokenizer.from_str(tokenizer_json).get_vocab_size())
        > 1 << rans.PRECISION
    ):
        raise ValueError(
            f"Token ids must lie between 0 and {(1 << rans.PRECISION) - 1}"
        )
    runs = _tokenise_in_order(docs, tokenizer_json, end_id)
    partition_offsets = lengths_to_offsets(
        _collect_dense_array(runs.groupBy("part").max("stop"))
    )
    counts = (
        runs.select("ids")
        .mapInArrow(_count_tokens, "token LONG, count LONG")
        .groupBy("token")
        .sum("count")
    )
    frequencies = rans.normalise_frequencies(_collect_dense_array(counts))

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for run in _iter_rows(batches):
            block = asdict(coder.encode(_decompress_ids(run["ids"]))) | {
                "start": partition_offsets[run["part"]] + run["start"]
            }
            yield pa.RecordBatch.from_pylist([run | block], _BLOCK_SCHEMA)

    frequency_table = pa.table(
        {
            "token": np.flatnonzero(frequencies),
            "frequency": frequencies[frequencies > 0],
        }
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    # Payloads do not compress further, and small row groups let readers seek by ``start``.
    write_options = {
        "compression": "none",
        "parquet.block.size": 2**22,
        "parquet.page.size.row.check.min": 1,
    }
    runs.mapInArrow(encode_runs, from_arrow_schema(_BLOCK_SCHEMA)).write.options(
        **write_options
    ).parquet(f"{path}/blocks")


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Return ``(doc_id, start, ids, ids_crc32)`` for documents whose stream offset is in ``[start, stop)``.

    Blocks are decoded in parallel, each from the last checkpoint before the first requested document. A
    checksum mismatch in any decoded segment fails the job.
    """
    frequencies = _collect_dense_array(spark.read.parquet(f"{path}/frequencies"))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = rans.RansCoder(frequencies)
        for row in _iter_rows(batches):
            block = rans.EncodedBlock(
                **{field.name: row[field.name] for field in fields(rans.EncodedBlock)}
            )
            offsets = lengths_to_offsets(row["doc_lengths"])
            start_doc, stop_doc = np.searchsorted(
                row["start"] + offsets[:-1], [start, max(start, stop)]
            )
            ids = build_list_array(
                row["doc_lengths"][start_doc:stop_doc],
                coder.decode(block, offsets[start_doc], offsets[stop_doc]),
            )
            checksums = pa.array(
                [rans.compute_checksum(document.values.to_numpy()) for document in ids],
                pa.int64(),
            )
            columns = [
                pa.array(row["doc_ids"][start_doc:stop_doc], pa.int64()),
                row["start"] + offsets[start_doc:stop_doc],
            ]
            yield pa.record_batch(
                [*columns, ids, checksums], ["doc_id", "start", "ids", "ids_crc32"]
            )

    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    overlapping_blocks = blocks.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return overlapping_blocks.mapInArrow(
        decode_blocks, "doc_id LONG, start LONG, ids ARRAY<INT>, ids_crc32 LONG"
    )
