"""Parquet table store with atomic multi-table commits.

Jobs must tolerate failure at any point, and plain Parquet has no transactions. A job therefore
writes to new directories, then publishes one small JSON manifest listing every table's directories.
Until the manifest exists, readers see the previous snapshot. The manifest also holds *marks*:
progress markers that let a restarted job skip completed work.

Files are never overwritten or deleted, and the data directory is read-only. A source table starts
as a reference to its existing files, so appending to the event log doesn't copy it.
"""

from __future__ import annotations

import copy
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtide.session import parallel_map
from mailtide.sources import files
from mailtide.sources.scratch import stage, get_scratch_dir
from mailtide.sources.tables import Table

log = logging.getLogger(__name__)

# Manifest entry for one table directory: its path and, once computed, its maximum id. It covers
# either a single "partition" or all partitions except the rewritten ones listed in "without".
Part = dict[str, Any]
# Stores with a different layout version are rejected because they would be read incorrectly.
LAYOUT_VERSION = 2


@dataclass(frozen=True)
class Change:
    """A pending write of a DataFrame to one or more target tables.

    The rows are written once regardless of the number of targets, and each table reads only its
    declared columns. This lets a load record row lineage at no extra cost.
    """

    mode: Literal["append", "replace", "upsert"]
    rows: DataFrame
    tables: tuple[Table, ...]
    written_to: str | None = None

    def __post_init__(self) -> None:
        for table in self.tables:
            missing_columns = sorted(set(table.types.items()) - set(self.rows.dtypes))
            if missing_columns:
                raise ValueError(
                    f"Rows for {table.name} lack the columns {missing_columns}"
                )


def append(df: DataFrame, *tables: Table) -> Change:
    """Return a change that appends ``df`` to the tables."""
    return Change("append", df, tables)


def replace(df: DataFrame, *tables: Table) -> Change:
    """Return a change that overwrites the tables with ``df``."""
    return Change("replace", df, tables)


def upsert(df: DataFrame, *tables: Table) -> Change:
    """Return a change that upserts ``df`` (one row per key) by rewriting affected partitions."""
    return Change("upsert", df, tables)


class Store:
    """The source tables in ``data_dir``, overlaid with the changes committed under ``root``.

    Without ``root``, changes go to a unique path in the application's scratch directory. A store
    supports any number of concurrent readers but only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, root: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir and files.qualify_path(spark, data_dir)
        self.version = 0
        self._manifest: dict[str, Any] = {"tables": {}, "marks": {}}
        self._given_parts: dict[str, Part] = {}
        if root:
            self.root = files.qualify_path(spark, root)
            self.version = self._newest_version()
        if self.version:
            self._manifest = files.read_json(spark, self._manifest_path(self.version))
            if self._manifest.get("layout") != LAYOUT_VERSION:
                raise ValueError(
                    f"{root} has an older layout; export its tables to a new store"
                )

    @cached_property
    def root(self) -> str:
        """The directory that changes are written to."""
        root = files.make_unique_path(get_scratch_dir(self.spark), "store")
        log.info("No store_dir is set; writing to %s", root)
        return root

    def written_tables(self) -> list[Table]:
        """Return the tables that have been committed to this store."""
        entries = self._manifest["tables"].items()
        return [
            Table(
                name, entry["schema"], tuple(entry["key"]), partition=entry["partition"]
            )
            for name, entry in entries
        ]

    def at(self, version: int) -> Store:
        """Return a snapshot of the store as of ``version``."""
        manifest = files.read_json(self.spark, self._manifest_path(version))
        snapshot = copy.copy(self)
        snapshot.version, snapshot._manifest = version, manifest
        return snapshot

    def given_path(self, table: Table) -> str:
        """Return the table's source path in the data directory."""
        return f"{self.data_dir}/{table.file_name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the store or the data directory."""
        parts = self._parts(table)
        return bool(parts) and files.exists(self.spark, parts[0]["path"])

    def paths(self, table: Table) -> list[str]:
        """Return the table's file and directory paths, oldest first."""
        return [part["path"] for part in self._parts(table)]

    def only_appended_since(self, table: Table, paths: list[str]) -> bool:
        """Return whether the table has only had appends since it consisted of ``paths``."""
        intact_paths = [
            part["path"] for part in self._parts(table) if "without" not in part
        ]
        return intact_paths[: len(paths)] == paths

    def read(self, table: Table, skip_paths: int = 0) -> DataFrame:
        """Read the table with its declared schema. Later commits don't affect the result."""
        return self._scan(table, self._parts(table)[skip_paths:])

    def read_touched(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        return self._scan_partitions(
            table, self._parts(table), _collect_partition_numbers(table, df)
        )

    def highest_id(self, table: Table) -> int:
        """Return the maximum value of the table's id column, or 0 if the table is empty.

        The result is persisted with the table's next commit, so each part is scanned only once.
        """
        parts = self._parts(table)
        unscanned_parts = [part for part in parts if "highest_id" not in part]
        if unscanned_parts:
            max_id = (
                self._scan(table, unscanned_parts).agg(F.max(table.key[0])).first()[0]
            )
            for part in unscanned_parts:
                part["highest_id"] = max_id
        max_ids = [
            part["highest_id"] for part in parts if part["highest_id"] is not None
        ]
        return max(max_ids, default=0)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of the named mark, or ``default`` if it is unset."""
        return self._manifest["marks"].get(name, default)

    def write(self, *changes: Change) -> list[Change]:
        """Write the changes in parallel. They are not visible to readers until committed.

        The returned changes read from the written files, so further changes in the same commit
        can be derived from them without recomputation.
        """

        def write_change(change: Change, path: str) -> Change:
            if change.written_to:
                return change
            if change.mode == "upsert":
                return upsert(stage(change.rows), *change.tables)
            return Change(
                change.mode, files.write_parquet(change.rows, path), change.tables, path
            )

        jobs = [(change, self.new_path(change.tables[0].name)) for change in changes]
        return parallel_map(self.spark, lambda job: write_change(*job), jobs)

    def commit(
        self, *changes: Change, marks: Mapping[str, Any] | None = None
    ) -> list[DataFrame]:
        """Write the changes, then publish them atomically with the marks.

        Returns the written DataFrame for each change, with all of its columns.
        """
        written_changes = self.write(*changes)
        tables = dict(self._manifest["tables"])
        for change in written_changes:
            for table in change.tables:
                existing_parts = (
                    [] if change.mode == "replace" else self._parts(table, tables)
                )
                if change.mode == "upsert":
                    parts = self._rewrite(table, existing_parts, change.rows)
                else:
                    parts = [*existing_parts, {"path": change.written_to}]
                metadata = {
                    "schema": table.schema,
                    "key": table.key,
                    "partition": table.partition,
                }
                tables[table.name] = {**metadata, "parts": parts}
        marks = {**self._manifest["marks"], **(marks or {})}
        self._publish({"layout": LAYOUT_VERSION, "tables": tables, "marks": marks})
        return [change.rows for change in written_changes]

    def create_missing(self, *tables: Table) -> None:
        """Create each table as empty if it doesn't exist. Existing tables are unchanged."""
        missing = [table for table in tables if not self.has(table)]
        if missing:
            self.commit(*(replace(table.empty(self.spark), table) for table in missing))

    def new_path(self, name: str) -> str:
        """Return a unique path in the store for output that a later commit will reference."""
        return files.make_unique_path(f"{self.root}/{name}", f"v{self.version + 1}")

    def _parts(
        self, table: Table, tables: Mapping[str, Any] | None = None
    ) -> list[Part]:
        entry = (tables or self._manifest["tables"]).get(table.name)
        if entry:
            return entry["parts"]
        if table.given and self.data_dir:
            part = {"path": self.given_path(table)}
            return [self._given_parts.setdefault(table.name, part)]
        return []

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        """Union the parts, reading the first separately as a source table may be partitioned."""
        path_groups = defaultdict(list)
        for index, part in enumerate(parts):
            path_groups[index == 0, tuple(part.get("without", ()))].append(part["path"])
        scans = []
        for (_, excluded), paths in path_groups.items():
            df = (
                self.spark.read.schema(table.schema)
                .parquet(*paths)
                .select(table.columns)
            )
            scans.append(
                df.filter(~table.partition_number.isin(*excluded)) if excluded else df
            )
        return (
            reduce(DataFrame.unionByName, scans) if scans else table.empty(self.spark)
        )

    def _scan_partitions(
        self, table: Table, parts: list[Part], partitions: set[int]
    ) -> DataFrame:
        def overlaps_partitions(part: Part) -> bool:
            if "partition" in part:
                return part["partition"] in partitions
            return not partitions.issubset(part.get("without", ()))

        df = self._scan(table, list(filter(overlaps_partitions, parts)))
        return df.filter(table.partition_number.isin(sorted(partitions)))

    def _rewrite(
        self, table: Table, parts: list[Part], updates: DataFrame
    ) -> list[Part]:
        """Rewrite the partitions affected by an upsert and return the table's updated parts."""
        affected = _collect_partition_numbers(table, updates)
        if not affected:
            return parts
        path = self.new_path(table.name)
        (
            self._scan_partitions(table, parts, affected)
            .join(updates, list(table.key), "left_anti")
            .unionByName(updates.select(table.columns))
            .withColumn("partition", table.partition_number)
            .hint("rebalance", "partition")
            .write.partitionBy("partition")
            .parquet(path)
        )
        retained_parts = [
            (
                part
                if "partition" in part
                else {
                    **part,
                    "without": sorted(affected.union(part.get("without", ()))),
                }
            )
            for part in parts
            if part.get("partition") not in affected
        ]
        new_parts = [
            {"path": f"{path}/partition={n}", "partition": n} for n in sorted(affected)
        ]
        return retained_parts + new_parts

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _publish(self, manifest: dict[str, Any]) -> None:
        try:
            files.create_json(
                self.spark, self._manifest_path(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job has changed {self.root}; run again"
            ) from error
        self._manifest = manifest
        self.version += 1


def _collect_partition_numbers(table: Table, df: DataFrame) -> set[int]:
    return {
        number for (number,) in df.select(table.partition_number).distinct().collect()
    }
