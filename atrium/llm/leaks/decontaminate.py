"""Benchmark decontamination: search every document for every benchmark item and drop the contaminated documents.

Documents are searched without a shuffle, and only the matches are written. Each scan of the documents uses a
broadcast of up to ``SCAN_CHARS`` characters of the benchmark, which a task indexes one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import slice_by_weight, iter_text_chunks
from atrium.llm.columns import row_key, text_or_empty, unique_column_name
from atrium.llm.leaks.matching import QGramIndex, MatchTolerance
from atrium.llm.sieve import prefiltered_anti_join
from atrium.operators.joins import lookup
from atrium.operators.numbering import with_running_total
from atrium.sources.scratch import stage

BLOCK_CHARS = 2_000_000
SCAN_CHARS = 50_000_000

_LEAKS_SCHEMA = "key STRUCT<doc_id: LONG, tag: LONG>, item_id LONG, start LONG, end LONG, edits LONG, by_chance BOOLEAN"
# A task searches this many megabytes of text with one block's index before it builds the next.
_CHUNKS_PER_BATCH = 32


def _split_benchmark(benchmark: DataFrame, scan_chars: int) -> Iterator[pa.Table]:
    """Yield the items as one or more Arrow tables, each of at most ``scan_chars`` characters plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty()
    )
    items = items.withColumn("chars", F.length("text")).filter("chars > 0")
    total_chars = items.agg(F.sum("chars")).first()[0] or 0
    if total_chars <= scan_chars:
        yield items.toArrow()
        return
    items_with_offsets = stage(
        with_running_total(items, ["item_id", F.xxhash64("text")], "chars", "reach")
    )
    for start in range(0, total_chars, scan_chars):
        yield items_with_offsets.filter(
            F.col("reach").between(start + 1, start + scan_chars)
        ).toArrow()


def _scan_for_leaks(
    docs: DataFrame, items: pa.Table, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
    blocks = list(slice_by_weight(items["chars"].to_numpy(), block_chars))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_index = lru_cache(1)(
            lambda block: QGramIndex(
                broadcast_items.value["text"][block].to_pylist(), tolerance
            )
        )
        for chunks in batched(
            iter_text_chunks(batches, limit=2**20),
            _CHUNKS_PER_BATCH if len(blocks) > 1 else 1,
        ):
            for block, chunk in product(blocks, chunks):
                row_indices, item_indices, *spans = get_index(block).search(
                    chunk["text"].to_pylist(), short_items=True
                )
                item_ids = (
                    broadcast_items.value["item_id"][block]
                    .combine_chunks()
                    .take(item_indices)
                )
                columns = [
                    chunk["key"].take(row_indices),
                    item_ids,
                    *spans,
                    get_index(block).by_chance[item_indices],
                ]
                yield pa.record_batch(
                    columns, ["key", "item_id", "start", "end", "edits", "by_chance"]
                )

    leaks = stage(
        docs.select(row_key().alias("key"), text_or_empty()).mapInArrow(
            search_partition, _LEAKS_SCHEMA
        )
    )
    broadcast_items.destroy()
    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find every document span that matches an item of ``benchmark (item_id, text)``.

    Returns the row's ``key`` (which contains its ``doc_id``), ``item_id``, ``start`` and ``end`` in code points,
    the ``edits`` of the best-matching window, and ``by_chance``, set if the item is short enough to match by chance.
    Case, punctuation and spacing are ignored, and texts of any length are searched in full. Null and empty
    texts and empty tables on either side match nothing, null ids are reported as null, a duplicate row or
    item is reported once, and other columns are ignored.
    """
    scans = [
        _scan_for_leaks(docs, items, tolerance, block_chars)
        for items in _split_benchmark(benchmark, SCAN_CHARS)
    ]
    return reduce(DataFrame.unionByName, scans).distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` sorted by position.

    Matches that may be coincidental are listed separately in ``chance_matches``.
    """

    def collect_matches(condition: str) -> Column:
        return F.expr(
            f"sort_array(collect_list((start, end, item_id, edits)) FILTER (WHERE {condition}))"
        )

    grouped = find_leaks(docs, benchmark, tolerance).groupBy("key")
    matches_by_row = grouped.agg(
        collect_matches("NOT by_chance").alias("leaks"),
        collect_matches("by_chance").alias("chance_matches"),
    )
    return lookup(
        docs.select(row_key().alias("key")), matches_by_row, "key"
    ).selectExpr(
        "key.doc_id",
        "coalesce(array_size(leaks), 0) > 0 AS contaminated",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("leaks", "chance_matches")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows that contain no leak, unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = (
        find_leaks(docs, benchmark, tolerance)
        .filter("NOT by_chance")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return prefiltered_anti_join(
        docs.withColumn(key_col, row_key()), contaminated_keys, key_col
    ).drop(key_col)
