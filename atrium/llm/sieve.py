"""Bitmap-prefiltered joins for wide rows, shuffling only the rows that may match.

A size-bounded bitmap of hashed join keys is broadcast, like a single-hash Bloom filter. Rows whose bit is
unset cannot match and are not shuffled; an exact join resolves the rest. A very large key set only
raises the false positive rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.operators.joins import SizedTable, lookup

# Maximum number of 64-bit words in the bitmap table.
MAX_BITMAP_WORDS = 2**22


def _bitmap_join(rows: DataFrame, table: SizedTable, key: str, how: str) -> DataFrame:
    def bit_position(df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(df[key])
        return F.pmod(
            key_hash, F.lit(min(MAX_BITMAP_WORDS, 1 + table.n_rows))
        ), F.shiftrightunsigned(key_hash, 58).cast("int")

    bits = table.table.select(*bit_position(table.table)).toDF("word", "bit")
    bitmap = bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    word, bit = bit_position(rows)
    return rows.join(
        F.broadcast(bitmap),
        (word == bitmap.word) & (F.getbit(bitmap.bits, bit) == 1),
        how,
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame | SizedTable, key: str
) -> DataFrame:
    """Return the rows whose key is in ``keys``, plus some false positives, without shuffling ``rows``."""
    return _bitmap_join(rows, SizedTable.of(keys), key, "left_semi")


def prefiltered_inner_join(
    rows: DataFrame, table: DataFrame | SizedTable, key: str
) -> DataFrame:
    """Inner join ``rows`` with a table that matches only a subset of them."""
    table = SizedTable.of(table)
    return lookup(
        rows if table.is_small else prefilter_by_keys(rows, table, key),
        table,
        key,
        "inner",
    )


def prefiltered_anti_join(
    rows: DataFrame, keys: DataFrame | SizedTable, key: str
) -> DataFrame:
    """Return the rows whose key is not in ``keys``."""
    keys = SizedTable.of(keys)
    if keys.is_small:
        return lookup(rows, keys, key, "left_anti")
    candidates = prefilter_by_keys(rows, keys, key)
    return _bitmap_join(rows, keys, key, "left_anti").unionByName(
        lookup(candidates, keys, key, "left_anti")
    )
