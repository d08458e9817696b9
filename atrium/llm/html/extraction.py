"""Learn one wrapper per host from all of its pages, and use it to extract each page's main text.

Learning shuffles only the distinct page outlines (serialized tokens). These are salted into buckets (the ``lane``
column) and aligned, and the per-bucket wrappers are then merged, so a task handles about the square root of a host's
page count. Bucket assignment and sort order depend only on the outlines, so the wrappers are independent of input
partitioning and row order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import iter_text_chunks
from atrium.llm.columns import shuffle_cleanup, text_or_empty
from atrium.llm.html import wrappers
from atrium.llm.html.article import HostWrapper, extract_article
from atrium.llm.html.markup import TEXT_MARK, parse, tokens_of
from atrium.operators.joins import SizedTable, lookup
from atrium.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

# A paragraph is a template landmark if it appears on at least this fraction of its host's pages (minimum three).
_LANDMARK_RATIO = 0.75
_PAGES_PER_BUCKET = 10_000
_WRAPPER_BATCH_SIZE = 256


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _tokenize_pages(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        page_tokens = list(map(tokens_of, chunk["text"].to_pylist()))
        marks = pa.array(
            [
                {mark for token in tokens for mark in token.marks}
                for tokens in page_tokens
            ],
            pa.list_(pa.utf8()),
        )
        outlines = [json.dumps(tokens, separators=(",", ":")) for tokens in page_tokens]
        yield pa.record_batch({"host": chunk["host"], "text": outlines, "marks": marks})


def _build_page_wrappers(rows: Iterator[dict]) -> Iterator[wrappers.Term]:
    """Build a wrapper for each page in a bucket. The first row must be a header with the host's shared marks."""
    shared_marks = set(next(rows)["marks"])
    return (
        wrappers.build_page_wrapper(
            json.loads(row["text"]), shared_marks, row["copies"]
        )
        for row in rows
    )


def _load_bucket_wrappers(rows: Iterator[dict]) -> Iterator[wrappers.Term]:
    return (wrappers.loads(row["text"]) for row in rows)


def _merge_wrappers_by_bucket(
    rows: DataFrame, read_wrappers: Callable[[Iterator[dict]], Iterator[wrappers.Term]]
) -> DataFrame:
    """Merge each ``(host, lane)`` bucket into one wrapper, streaming in ``text`` order. Skip buckets with no pages."""

    def merge_partition(batches: Batches) -> Batches:
        buckets = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: (row["host"], row["lane"]),
        )
        bucket_terms = (
            (host, read_wrappers(bucket_rows)) for (host, _), bucket_rows in buckets
        )
        merged = (
            (host, reduce(wrappers.generalise, terms, first))
            for host, terms in bucket_terms
            for first in terms
        )
        records = (
            {"host": host, "pages": term.matches, "text": wrappers.dumps(term)}
            for host, term in merged
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(records, _WRAPPER_BATCH_SIZE)
        )

    sorted_df = rows.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "text"
    )
    return sorted_df.mapInArrow(merge_partition, "host STRING, pages LONG, text STRING")


def _salt_by_host(rows: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Hash rows by ``text`` into their host's ``lanes`` buckets, and add the host's row to each bucket as a header."""
    large_hosts_df = hosts_df.filter("lanes > 1").select("host", "lanes")
    salted_df = lookup(rows, large_hosts_df, "host").withColumn(
        "lane", F.expr("pmod(xxhash64(text), coalesce(lanes, 1))")
    )
    headers_df = hosts_df.withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))"))
    return salted_df.unionByName(headers_df, allowMissingColumns=True).drop(
        "lanes", "pages"
    )


def learn_wrappers(pages_df: DataFrame) -> DataFrame:
    """Learn ``(host, pages, wrapper)`` rows from all ``(url, html)`` rows with a host and non-empty HTML.

    The result can be stored and reused for later crawls. An id or class word that appears on only one of a
    host's pages says nothing about the template and is ignored.
    """
    valid_df = pages_df.select(
        extract_host("url").alias("host"), text_or_empty("html")
    ).filter("host IS NOT NULL AND text != ''")
    outlines_df = stage(
        valid_df.mapInArrow(
            _tokenize_pages, "host STRING, text STRING, marks ARRAY<STRING>"
        )
    )
    with shuffle_cleanup(pages_df.sparkSession):
        page_counts = SizedTable.of(
            outlines_df.groupBy("host").agg(F.count("*").alias("pages"))
        )
        mark_counts_df = (
            outlines_df.select("host", F.explode("marks").alias("mark"))
            .groupBy("host", "mark")
            .count()
        )
        marks_df = lookup(mark_counts_df, page_counts, "host")
        min_count_sql = f"if(startswith(mark, '{TEXT_MARK}'), greatest(3, {_LANDMARK_RATIO} * pages), least(2, pages))"
        shared_marks_df = (
            marks_df.filter(f"count >= {min_count_sql}")
            .groupBy("host")
            .agg(F.collect_list("mark").alias("marks"))
        )
        host_marks_df = stage(page_counts.table.join(shared_marks_df, "host", "left"))
    hosts_df = host_marks_df.selectExpr(
        "host", "coalesce(marks, array()) AS marks", "ceil(sqrt(pages) / 2) AS lanes"
    )
    distinct_outlines_df = outlines_df.groupBy("host", "text").agg(
        F.count("*").alias("copies")
    )
    bucket_wrappers_df = _merge_wrappers_by_bucket(
        _salt_by_host(distinct_outlines_df, hosts_df), _build_page_wrappers
    )
    return _merge_wrappers_by_bucket(
        bucket_wrappers_df.withColumn("lane", F.lit(0)), _load_bucket_wrappers
    ).withColumnRenamed("text", "wrapper")


def _extract_batches(
    batches: Batches, broadcast_wrappers: Mapping[str, str]
) -> Batches:
    """Extract each page with its host's wrapper, taken from the broadcast or from a preceding header row."""
    load_wrapper = lru_cache(_WRAPPER_BATCH_SIZE)(HostWrapper)
    header_wrappers = {}
    for chunk in iter_text_chunks(batches):
        articles = []
        for host, page, row_wrapper in zip(
            *(chunk[name].to_pylist() for name in ("host", "text", "wrapper"))
        ):
            if page is None:
                header_wrappers = {host: row_wrapper}
                continue
            wrapper_json = broadcast_wrappers.get(host) or header_wrappers.get(host)
            articles.append(
                extract_article(
                    parse(page), wrapper_json and load_wrapper(wrapper_json)
                )
            )
        page_rows = chunk.select(["page_id", "url"]).filter(chunk["text"].is_valid())
        yield page_rows.append_column("text", pa.array(articles, pa.string()))


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, where ``text`` is the article with whitespace collapsed.

    If the wrappers are small enough to broadcast, pages are processed without a shuffle. Otherwise they are
    repartitioned by host and salt bucket, and each bucket receives its wrapper once.

    Null or empty HTML yields empty text, and a page with no host or wrapper is extracted on its own. Pages may be
    of any length or depth. Null and duplicate ids pass through, ties between equally weighted blocks go to the
    first, empty input gives empty output, and other columns are ignored.
    """
    page_id = F.col("page_id").cast("long").alias("page_id")
    rows = pages_df.select(
        page_id, "url", extract_host("url").alias("host"), text_or_empty("html")
    )
    rows = rows.withColumn("wrapper", F.lit(None).cast("string"))
    sized_wrappers = SizedTable.of(
        learn_wrappers(pages_df) if wrappers_df is None else wrappers_df
    )
    wrappers_by_host = {}
    if sized_wrappers.is_small:
        wrappers_by_host = dict(
            sized_wrappers.table.select("host", "wrapper").collect()
        )
    else:
        hosts_df = sized_wrappers.table.withColumn(
            "lanes", F.ceil(F.col("pages") / _PAGES_PER_BUCKET)
        )
        salted_df = _salt_by_host(
            rows.filter("host IS NOT NULL"), hosts_df
        ).repartition("host", "lane")
        sorted_df = salted_df.sortWithinPartitions("host", F.isnotnull("text")).drop(
            "lane"
        )
        rows = sorted_df.unionByName(rows.filter("host IS NULL"))
    broadcast_wrappers = pages_df.sparkSession.sparkContext.broadcast(wrappers_by_host)
    return rows.mapInArrow(
        lambda batches: _extract_batches(batches, broadcast_wrappers.value),
        "page_id LONG, url STRING, text STRING",
    )
