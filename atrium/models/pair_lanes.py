"""Partition reports into buckets, each stored as arrays with all the data needed to build its pairs.

Many reports share an access point or a neighbourhood. Joining the corresponding shop lists to the reports would
duplicate them for each report and carry them through every later shuffle. Instead, the reports are shuffled once without
them, each bucket emits one lookup request per distinct key, and Spark joins only these requests to the lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from atrium.functions.scan_arrays import find_first_indices
from atrium.models.pair_blocks import serialise, load
from atrium.operators.joins import SALT_BUCKET_COL, SaltedBuckets, SizedTable, lookup
from atrium.sources.scratch import checkpoint

# The lookup scope: the block of a mall within which reports are paired with shops.
LOOKUP_SCOPE_SQL = "concat(block, ':', mall_id)"

_LOOKUP_REQUEST_SCHEMA = f"{SALT_BUCKET_COL} INT, kind STRING, name STRING, scope STRING, slot INT, data BINARY"


@dataclass(frozen=True)
class LookupSpec:
    """A lookup of the given ``kind``, keyed by a report's ``column``. If ``local``, the scope is part of the join key."""

    kind: str
    column: str
    local: bool = False


@dataclass(frozen=True)
class PairBucket:
    """Reports, shops sorted by id, and their lookup results. In both tables, ``home`` is the index of the lookup scope.

    For each lookup kind, ``slots`` maps each report to a result slot. ``totals`` holds one value per slot, and
    ``bounds`` holds each slot's offsets into ``listed`` (ascending row indices of the matching shops in the slot's
    scope) and ``hits`` (their hit counts).
    """

    reports: pa.Table
    shops: pa.Table
    slots: dict[str, np.ndarray]
    totals: np.ndarray
    bounds: np.ndarray
    listed: np.ndarray
    hits: np.ndarray


def _emit_lookup_requests(
    questions: Sequence[LookupSpec],
    key: str,
    kept: Sequence[str],
    reports: pa.Table,
    shops: pa.Table,
) -> Iterator[dict]:
    """Yield a row per distinct lookup request in a bucket, plus a payload row with its reports and shops in ``data``."""
    shops, scopes, bucket_id = (
        shops.sort_by("shop_id"),
        shops["home"].unique(),
        shops[SALT_BUCKET_COL][0],
    )
    # Reports from the same shop have similar pairs, so sorting them together improves compression.
    order = np.lexsort(
        [
            find_first_indices(reports[name], reports[name])
            for name in ("row_id", "label_shop_id", key)
        ]
    )
    scope_idx = find_first_indices(scopes, reports["home"])
    order = order[scope_idx[order] >= 0]
    if not len(order):
        return
    reports, scope_idx = reports.take(order), scope_idx[order]

    def make_batch(size: int, **columns: object) -> dict:
        null_columns = dict.fromkeys(
            ("kind", "name", "scope", "slot", "data"), pa.nulls(size)
        )
        return {SALT_BUCKET_COL: pa.repeat(bucket_id, size)} | null_columns | columns

    slots, slot_scopes = {}, np.zeros(0, np.int64)
    for spec in questions:
        names = (
            reports[spec.column]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        unique_keys, slot = np.unique(
            scope_idx * len(names.dictionary) + names.indices.to_numpy(),
            return_inverse=True,
        )
        (key_scopes, name_idx), offset, size = (
            np.divmod(unique_keys, len(names.dictionary)),
            len(slot_scopes),
            len(unique_keys),
        )
        slots[spec.kind], slot_scopes = (offset + slot).astype(np.int32), np.append(
            slot_scopes, key_scopes
        )
        yield make_batch(
            size,
            kind=pa.repeat(spec.kind, size),
            name=names.dictionary.take(name_idx),
            scope=scopes.take(key_scopes) if spec.local else pa.repeat("", size),
            slot=np.arange(offset, offset + size, dtype=np.int32),
        )
    label_idx = find_first_indices(shops["shop_id"], reports["label_shop_id"])
    reports = (
        reports.select(kept)
        .append_column("home", [scope_idx])
        .append_column("truth", [label_idx])
    )
    shops = shops.drop_columns(["home", SALT_BUCKET_COL]).append_column(
        "home", [find_first_indices(scopes, shops["home"])]
    )
    yield make_batch(1, data=[serialise((reports, shops, slots, slot_scopes))])


def _assemble_lookup_results(rows: pa.Table) -> pa.Table:
    """Combine a bucket's ``data`` payload and lookup results into the serialised fields of a :class:`PairBucket`."""
    reports, shops, slots, slot_scopes = load(rows["data"].drop_null()[0].as_py())
    results = rows.drop_columns("data").filter(rows["slot"].is_valid())
    matched_slots = results["slot"].to_numpy().astype(np.int64)
    totals = np.zeros(len(slot_scopes), np.int64)
    totals[matched_slots] = results["total"].fill_null(0).to_numpy()

    shop_keys, hit_counts = (
        results[name].combine_chunks() for name in ("shop_keys", "hits")
    )
    result_idx = pc.list_parent_indices(shop_keys).to_numpy()
    shop_idx = find_first_indices(shops["shop_key"], shop_keys.flatten())
    slot = matched_slots[result_idx]
    hits = np.zeros(len(result_idx), np.int64)
    hits[hit_counts.is_valid().to_numpy(zero_copy_only=False)[result_idx]] = (
        hit_counts.flatten().to_numpy()
    )
    order = np.flatnonzero(
        (shop_idx >= 0) & (shops["home"].to_numpy()[shop_idx] == slot_scopes[slot])
    )
    order = order[np.argsort(slot[order] * len(shops) + shop_idx[order])]
    bounds = np.searchsorted(slot[order], np.arange(len(totals) + 1))
    return pa.table(
        {
            "data": [
                serialise(
                    (
                        reports,
                        shops,
                        slots,
                        totals,
                        bounds,
                        shop_idx[order],
                        hits[order],
                    )
                )
            ]
        }
    )


def deal(
    reports: DataFrame,
    shops: DataFrame,
    lookup_df: DataFrame,
    questions: Sequence[LookupSpec],
    key: str,
    kept: Sequence[str],
    rows_per_bucket: int,
) -> DataFrame:
    """Partition materialised reports by ``key`` into buckets of about ``rows_per_bucket`` rows.

    Each output row holds one serialised bucket in ``data``, retaining the report columns listed in ``kept``.
    Each row of ``lookup_df`` has a ``kind``, a ``name`` and a ``scope``, which is empty for global lookups. It may also
    have a ``total``, and ``shop_keys`` with or without their ``hits``.
    """
    buckets = SaltedBuckets.of(reports, shops, key, rows_per_bucket, stored=True)
    emitted = SizedTable.of(
        buckets.apply(
            partial(_emit_lookup_requests, questions, key, kept),
            StructType.fromDDL(_LOOKUP_REQUEST_SCHEMA),
        )
    )
    join_keys = ["name", "kind", "scope"]
    lookup_requests = replace(
        emitted, table=emitted.table.filter("slot IS NOT NULL").drop("data")
    )
    matched_df = lookup(lookup_df, lookup_requests, join_keys, "inner").drop(*join_keys)
    combined_df = (
        emitted.table.filter("slot IS NULL")
        .select(SALT_BUCKET_COL, "data")
        .unionByName(matched_df, allowMissingColumns=True)
    )
    return checkpoint(
        combined_df.repartitionById(buckets.tasks, SALT_BUCKET_COL)
        .groupBy(SALT_BUCKET_COL)
        .applyInArrow(_assemble_lookup_results, "data BINARY")
    )


def iter_pair_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[PairBucket]:
    """Deserialise the buckets in record batches of a table produced by :func:`deal`."""
    return (
        PairBucket(*load(data.as_py())) for batch in batches for data in batch["data"]
    )
