"""A Parquet table that supports upserts and deletes, for jobs that update their results incrementally."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atrium.sources import buckets, files
from atrium.sources.buckets import Manifest, Merge, Run

BUCKET_BYTES = 2**26

_MANIFEST = "_MANIFEST"
# Maximum existing bytes a commit may rewrite per new byte. This is more than compaction needs to keep up.
_MAX_WRITE_AMPLIFICATION = 8
# Reads of up to this many groups use page skipping; larger reads scan the matching buckets in full.
_MAX_LISTED_GROUPS = 2_000
_PAGE_ROWS = 128
# For tables up to this fraction of the bucket size, a full scan is cheaper than computing what to prune.
_DATA_SKIPPING_THRESHOLD = 1 / 16


class KeyedTable:
    """A versioned merge-on-read table. Each version is a directory of changed rows, partitioned by bucket.

    A table starts with one bucket, and a bucket splits when it exceeds ``bucket_bytes``. Rows with the same
    ``bucket_by`` values (all key columns by default) are co-located as long as they fit in one bucket. Files are
    sorted by a hash of those columns, so key lookups can skip files and pages using Parquet min/max statistics.

    Small sorted runs in a bucket are compacted with runs of similar size, within a budget proportional to the
    size of each commit. Commits are atomic: the manifest that lists a version's runs is written last, so an
    interrupted commit leaves either the old version or the new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._bucket_bytes = bucket_bytes
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version BIGINT, _deleted BOOLEAN, _group BIGINT"
        )
        self.columns = self._stored_schema.names[:-3]

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        manifest_paths = files.matches(self.spark, f"{self.path}/v*/{_MANIFEST}")
        return max(
            (int(path.split("/")[-2][1:]) for path in manifest_paths), default=-1
        )

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table as of ``version`` (the latest by default).

        ``matching`` holds the keys to look up and must include the ``bucket_by`` columns; other buckets or pages
        are pruned. ``where`` is a predicate on key columns that is pushed down for file skipping.
        """
        manifest, group_filter = self._manifest(
            self.version() if version is None else version
        ), F.lit(True)
        stored_bytes = sum(map(buckets.size, manifest.values()))
        if (
            matching is not None
            and stored_bytes > _DATA_SKIPPING_THRESHOLD * self._bucket_bytes
        ):
            manifest, group_filter = self._narrowed(manifest, matching)

        def read_changelog(needs_dedup: bool) -> DataFrame:
            changelog_df = self._log(
                run
                for runs in manifest.values()
                if (len(runs) > 1) == needs_dedup
                for run in runs
            )
            changelog_df = changelog_df.filter(
                group_filter if where is None else group_filter & where
            )
            return (
                changelog_df
                if matching is None
                else changelog_df.join(matching, matching.columns, "left_semi")
            )

        latest_df = read_changelog(needs_dedup=False).unionByName(
            self._newest(read_changelog(needs_dedup=True))
        )
        return latest_df.filter("NOT _deleted").selectExpr(*self.columns)

    def commit(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Commit a batch of upserts and deletes. Each key must appear at most once across both.

        ``version`` defaults to the next version. Pass it explicitly to make retries idempotent:
        committing the latest version again overwrites the earlier attempt.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version not in (latest_version, latest_version + 1):
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}"
            )

        version_expr = f"{version}L AS _version"
        manifest = self._manifest(version - 1)
        folder = f"v{version:09d}"
        changes_df = upserts.selectExpr(
            *self.columns, version_expr, "false AS _deleted"
        )
        if deletes is not None:
            tombstones_df = deletes.selectExpr(
                *self.keys, version_expr, "true AS _deleted"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        hashed_df = changes_df.withColumn("_group", self._hash(self._bucket_by)).to(
            self._stored_schema
        )
        new_runs = self._write(
            hashed_df.withColumn("bucket", self._bucket(manifest)).hint(
                "rebalance", "bucket"
            ),
            folder,
        )
        for bucket, run in new_runs.items():
            manifest[bucket].append(run)
        compaction_budget = _MAX_WRITE_AMPLIFICATION * buckets.size(new_runs.values())
        if merges := buckets.plan_merges(
            manifest, self._bucket_bytes, compaction_budget
        ):
            manifest = self._merged(manifest, merges, f"m{version:09d}")
        files.write_json(self.spark, f"{self.path}/{folder}/{_MANIFEST}", manifest)

    def add(self, counts: DataFrame, version: int, where: Column | None = None) -> None:
        """Add ``counts`` to the previous version, summing all non-key columns, and commit as ``version``.

        ``where`` is a predicate on key columns that every row in ``counts`` must satisfy. It enables
        file skipping when reading the existing rows.
        """
        if version > 0:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in self.columns
                if name not in self.keys
            ]
            existing_df = self.read(
                version - 1, matching=counts.select(*self.keys), where=where
            )
            counts = counts.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs)
        self.commit(counts, version=version)

    def _manifest(self, version: int) -> Manifest:
        if version < 0:
            return {1: []}
        raw_manifest = files.read_json(
            self.spark, f"{self.path}/v{version:09d}/{_MANIFEST}"
        )
        return {
            int(bucket): [Run(*run) for run in runs]
            for bucket, runs in raw_manifest.items()
        }

    def _hash(self, column_names: Sequence[str]) -> Column:
        return buckets.half_hash(
            F.col(name).cast(self._stored_schema[name].dataType)
            for name in column_names
        )

    def _bucket(self, bucket_ids: Iterable[int]) -> Column:
        return buckets.bucket_of(F.col("_group"), self._hash(self.keys), bucket_ids)

    def _narrowed(
        self, manifest: Manifest, matching: DataFrame
    ) -> tuple[Manifest, Column]:
        """Return the manifest pruned to candidate buckets, plus a pushdown filter if there are few enough groups."""
        bucket_expr = buckets.bucket_of(
            F.col("_group"), F.lit(0), set(map(buckets.group_bucket, manifest))
        )
        groups_df = matching.select(
            self._hash(self._bucket_by).alias("_group")
        ).withColumn("home", bucket_expr)
        bucket_by_group = dict(groups_df.distinct().take(_MAX_LISTED_GROUPS + 1))
        if len(bucket_by_group) <= _MAX_LISTED_GROUPS:
            candidate_buckets, group_filter = set(bucket_by_group.values()), F.expr(
                buckets.among("_group", sorted(bucket_by_group))
            )
        else:
            candidate_buckets, group_filter = set(
                groups_df.agg(F.collect_set("home")).first()[0]
            ), F.lit(True)
        return {
            bucket: runs
            for bucket, runs in manifest.items()
            if buckets.group_bucket(bucket) in candidate_buckets
        }, group_filter

    def _write(self, partitioned_df: DataFrame, folder: str) -> dict[int, Run]:
        writer = partitioned_df.sortWithinPartitions("bucket", "_group").write
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self.path}/{folder}", mode="overwrite", partitionBy="bucket")
        size_by_path = files.sizes(self.spark, f"{self.path}/{folder}/bucket=*")
        size_by_bucket = {
            int(path.rpartition("=")[2]): n_bytes
            for path, n_bytes in size_by_path.items()
        }
        return {
            bucket: Run(f"{folder}/bucket={bucket}", n_bytes)
            for bucket, n_bytes in size_by_bucket.items()
        }

    def _merged(self, manifest: Manifest, merges: list[Merge], folder: str) -> Manifest:
        target_buckets = [bucket for merge in merges for bucket in merge.parts]
        changelog_df = self._log(
            run for merge in merges for run in manifest[merge.bucket][merge.first :]
        )
        # All versions of a key map to the same bucket, so deduplication reuses this shuffle.
        partitioned_df = changelog_df.withColumn(
            "bucket", self._bucket(target_buckets)
        ).repartition(2 * len(target_buckets), "bucket")
        latest_df = self._newest(partitioned_df, "bucket", "_group")
        # Tombstones can only be dropped from buckets with no older runs remaining.
        if fully_compacted_buckets := [
            merge.bucket for merge in merges if merge.first == 0
        ]:
            latest_df = latest_df.filter(
                ~F.col("_deleted") | self._bucket(fully_compacted_buckets).isNull()
            )
        compacted_runs = self._write(latest_df, folder)
        manifest = dict(manifest)
        for merge in merges:
            older_runs = manifest.pop(merge.bucket)[: merge.first]
            manifest |= {
                bucket: (
                    [*older_runs, compacted_runs[bucket]]
                    if bucket in compacted_runs
                    else older_runs
                )
                for bucket in merge.parts
            }
        return manifest

    def _log(self, runs: Iterable[Run]) -> DataFrame:
        run_paths = [f"{self.path}/{run.folder}" for run in runs]
        changelog_df = (
            self.spark.read.schema(self._stored_schema)
            .option("recursiveFileLookup", True)
            .parquet(*run_paths)
        )
        return changelog_df if run_paths else changelog_df.limit(0)

    def _newest(self, changelog_df: DataFrame, *partition_cols: str) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*partition_cols, *self.keys).orderBy(F.desc("_version"))
        )
        return (
            changelog_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age")
        )
