"""Vectorized parsing of well-formed scans, with the same semantics as :mod:`atrium.functions.scans`.

Spark interprets a SQL lambda once per reading, which costs more than training a model on that reading.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atrium.functions.scans import READING_PATTERN

_SCAN_PATTERN = rf"\A{READING_PATTERN}(?:;{READING_PATTERN})*\z"


@dataclass(frozen=True)
class Readings:
    """Parsed readings in scan order. ``rows`` holds each reading's scan index and ``codes`` its index in ``bssids``."""

    bssids: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    rssi: np.ndarray
    connected: np.ndarray

    @classmethod
    def of(cls, scans: pa.Array) -> Readings:
        """Parse a batch of scans. Null and malformed scans, which may not be filtered out yet, yield no readings."""
        raw_readings = pc.split_pattern(
            pc.if_else(pc.match_substring_regex(scans, _SCAN_PATTERN), scans, None), ";"
        )
        fields = pc.split_pattern(raw_readings.flatten(), "|").flatten()
        bssid, rssi, flag = (
            fields.take(np.arange(offset, len(fields), 3)) for offset in range(3)
        )
        encoded = bssid.dictionary_encode()
        connected = pc.equal(flag, "true").to_numpy(zero_copy_only=False)
        rows = pc.list_parent_indices(raw_readings).to_numpy()
        codes = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary, rows, codes, rssi.cast(pa.int32()).to_numpy(), connected
        )

    def select(self, indexer: np.ndarray) -> Readings:
        """Select readings by integer indices or a boolean mask."""
        return Readings(
            self.bssids,
            self.rows[indexer],
            self.codes[indexer],
            self.rssi[indexer],
            self.connected[indexer],
        )

    def fingerprints(self) -> Readings:
        """Deduplicate readings by scan and access point, keeping the last one."""
        keys = self.rows * len(self.bssids) + self.codes
        order = np.argsort(keys, kind="stable")
        is_last = np.ones(len(keys), bool)
        is_last[order[:-1]] = np.diff(keys[order]) != 0
        return self.select(is_last)

    def leaders(self, rank: np.ndarray, num_scans: int, k: int) -> list[pa.Array]:
        """Return each scan's top ``k`` BSSIDs by ascending ``rank`` as ``k`` null-padded arrays. Ties keep scan order."""
        order = np.argsort(
            self.rows * (1 + 2 * int(np.abs(rank).max(initial=0))) + rank, kind="stable"
        )
        codes = np.append(self.codes[order], 0)
        counts = np.bincount(self.rows, minlength=num_scans)
        starts = np.cumsum(counts) - counts
        return [
            self.bssids.take(
                pa.array(codes.take(starts + i, mode="clip"), mask=counts <= i)
            )
            for i in range(k)
        ]


def extract_top_access_points(scans: pa.Array, top_k: int) -> list[pa.Array]:
    """Return each scan's connected and strongest access points, then the ``top_k`` strongest in its fingerprint."""
    readings = Readings.of(scans)
    connected = readings.select(readings.connected)
    fingerprints = readings.fingerprints() if top_k else None
    return [
        *connected.leaders(-np.arange(len(connected.rows)), len(scans), 1),
        *readings.leaders(-readings.rssi, len(scans), 1),
        *(fingerprints.leaders(-fingerprints.rssi, len(scans), top_k) if top_k else ()),
    ]


def match_known_readings(
    reports: pa.Table, lookup: pa.Table, bssid_col: str
) -> tuple[Readings, np.ndarray]:
    """Return the fingerprint readings that match ``lookup`` on ``mall_id`` and ``bssid_col``, and its row indices."""
    readings = Readings.of(reports["wifi_infos"].combine_chunks()).fingerprints()
    mall_ids = reports["mall_id"].unique()

    def build_join_keys(
        table: pa.Table, rows: np.ndarray | slice, codes: np.ndarray
    ) -> pa.Array:
        return pa.array(
            codes.astype(np.int64) * (len(mall_ids) + 1)
            + find_first_indices(mall_ids, table["mall_id"])[rows]
        )

    lookup_keys = build_join_keys(
        lookup, slice(None), find_first_indices(readings.bssids, lookup[bssid_col])
    )
    indices = find_first_indices(
        lookup_keys, build_join_keys(reports, readings.rows, readings.codes)
    )
    return readings.select(indices >= 0), indices[indices >= 0]


def find_first_indices(
    values: pa.Array | pa.ChunkedArray, targets: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each target's first occurrence in ``values``, or -1 if it is absent."""
    return pc.index_in(targets, values).fill_null(-1).to_numpy().astype(np.int64)
