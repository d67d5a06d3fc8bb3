"""A Parquet warehouse with atomic multi-table commits.

Jobs only write new folders. A versioned manifest lists the folders that make up each table, and
publishing creates the next manifest. Readers use the latest manifest, so they never see a partially written
table, and a failed or killed job leaves published tables unchanged. No data is overwritten or deleted.

    <root>/data/<table>/<write id>/...parquet
    <root>/releases/0000000042.json
    <root>/names/<prefix>raw
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit, regexp_replace

from docketry import storage
from docketry.frames import collect_bounded, union_all
from docketry.operators.joins import semi_join, anti_join
from docketry.operators.quality import (
    DataQualityError,
    TableProfile,
    conform_to_schema,
    inspect,
)
from docketry.schemas import MART_INPUTS, MARTS, RAW_TABLES, Table
from docketry.sinks import catalog

MAX_PARTS = 200_000
CATALOG_TABLES = RAW_TABLES + MARTS

_PART = "part"


class PublishConflictError(Exception):
    """A concurrent job published a table that this job read or wrote. The job is safe to retry."""


def _part_name(table: Table) -> Column:
    """Return the sanitized partition value used to name a row's partition folder."""
    return coalesce(regexp_replace(table.split_by, "[^A-Za-z0-9-]", "_"), lit("none"))


class Warehouse:
    """The tables of one source system, stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for a dry run."""
        return cls(spark, storage.scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently published tables, isolated from later releases."""
        return self._snapshot(self._last_number())

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/releases/{version:010d}.json"

    def _snapshot(self, version: int) -> Snapshot:
        return (
            Snapshot(self, **storage.read_json(self.spark, self.manifest_path(version)))
            if version
            else Snapshot(self)
        )

    def _last_number(self) -> int:
        """Binary search the contiguous versions for the latest; streaming jobs create too many manifests to list."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def unused_folders(self, keep: int) -> list[str]:
        """List data folders not referenced by the last ``keep`` releases. Delete them only while no job is running."""
        retained_snapshots = map(
            self._snapshot, range(self._last_number(), 0, -1)[: max(keep, 1)]
        )
        folders = (
            folder
            for snapshot in retained_snapshots
            for paths in snapshot.tables.values()
            for folder in paths
        )
        referenced_folders = {"/".join(folder.split("/")[:3]) for folder in folders}
        data_folders = [
            f"data/{table}/{write_id}"
            for table in storage.list_folder(self.spark, f"{self.root}/data")
            for write_id in storage.list_folder(self.spark, f"{self.root}/data/{table}")
        ]
        return [
            self.resolve(folder)
            for folder in data_folders
            if folder not in referenced_folders
        ]

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def release(self) -> Release:
        """Begin a transaction based on the current snapshot."""
        return Release(self.snapshot())

    def declare(self, prefix: str | None = None) -> str:
        """Register ``CATALOG_TABLES`` as catalog views, such as ``<prefix>raw.cases``, and return the prefix.

        The prefix is persisted, and each later release refreshes the views of the tables it publishes.
        Views are updated one at a time, so use a snapshot for consistent reads across tables.
        The prefix defaults to a previously registered one, or else to one specific to this warehouse.
        """
        registered_prefixes = self._prefixes()
        if prefix is None:
            prefix = (
                registered_prefixes[0]
                if registered_prefixes
                else f"w{crc32(self.root.encode()):08x}_"
            )
        self._point_names([prefix], CATALOG_TABLES)
        if prefix not in registered_prefixes:
            storage.make_folder(self.spark, f"{self.root}/names/{prefix}raw")
        return prefix

    def move_names(self, changed_tables: Collection[str]) -> None:
        """Repoint the registered views of the changed tables to the current release."""
        if tables := [
            table for table in CATALOG_TABLES if table.name in changed_tables
        ]:
            self._point_names(self._prefixes(), tables)

    def _prefixes(self) -> list[str]:
        return [
            name.removesuffix("raw")
            for name in storage.list_folder(self.spark, f"{self.root}/names")
        ]

    def _point_names(self, prefixes: Iterable[str], tables: Sequence[Table]) -> None:
        for prefix in prefixes:
            catalog.create_layer_databases(self.spark, prefix, self.root)
            snapshot = self.snapshot()
            for table in tables:
                managed_folders = [
                    folder
                    for folder in snapshot.folders(table)
                    if self.resolve(folder) != folder
                ]
                external_folders = [
                    folder
                    for folder in snapshot.folders(table)
                    if self.resolve(folder) == folder
                ]
                managed_glob = (
                    [f"{self.root}/{{{','.join(managed_folders)}}}"]
                    if managed_folders
                    else []
                )
                catalog.register_table(
                    self.spark,
                    prefix + table.name,
                    table,
                    managed_glob + external_folders,
                )

    def resolve(self, folder: str) -> str:
        """Resolve a manifest entry to a full path. Managed folders are root-relative so the warehouse can be moved."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), table).limit(0)
        return self.spark.read.schema(table.ddl).parquet(*map(self.resolve, folders))


@dataclass(frozen=True)
class Snapshot:
    """The state recorded in one manifest: each table's folders and last release, and each job's last published run."""

    warehouse: Warehouse
    number: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    changed_in: Mapping[str, int] = field(default_factory=dict)
    runs: Mapping[str, str] = field(default_factory=dict)

    def folders(self, table: Table) -> list[str]:
        return self.tables.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot. Return an empty DataFrame if it was never published."""
        return self.warehouse.read_folders(table, self.folders(table))

    def require(self, tables: Iterable[Table]) -> Snapshot:
        """Raise if any of the tables has not been published, for example because the root path is mistyped."""
        if missing := [table.name for table in tables if table.name not in self.tables]:
            raise DataQualityError(
                f"the warehouse {self.warehouse.root} has not published {', '.join(missing)}"
            )
        return self

    def is_current(self, derived: Table, inputs: Iterable[Table]) -> bool:
        """Return True if no input was published more recently than the derived table."""
        return all(
            self.changed_in.get(table.name, 0) <= self.changed_in.get(derived.name, 0)
            for table in inputs
        )

    def stale_marts(self) -> list[str]:
        """Return the names of marts whose raw inputs have changed since their last refresh."""
        return [
            mart.name
            for mart, inputs in MART_INPUTS.items()
            if not self.is_current(mart, inputs)
        ]

    def row_counts(self, tables: Sequence[Table]) -> list[int]:
        """Count the rows of each table in a single job."""
        tagged_rows = union_all(
            self.read(table).select(lit(table.name).alias("name")) for table in tables
        )
        counts = dict(tagged_rows.groupBy("name").count().collect())
        return [counts.get(table.name, 0) for table in tables]


class Release:
    """A multi-table transaction whose staged changes are invisible to other readers until ``publish``."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.warehouse = base.warehouse
        self._changed: dict[str, list[str]] = {}
        self._consulted: set[str] = set()

    def folders(self, table: Table) -> list[str]:
        self._consulted.add(table.name)
        return self._changed.get(table.name, self.base.folders(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table, including the changes staged in this release."""
        return self.warehouse.read_folders(table, self.folders(table))

    def inspect(self, table: Table) -> TableProfile:
        return inspect(self.read(table), table)

    def assign(self, table: Table, folders: Iterable[str]) -> None:
        """Set the table's contents to existing folders, given as warehouse-relative paths or full URIs."""
        self._changed[table.name] = list(folders)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Replace all rows of the table and return the number of rows written."""
        observation = Observation()
        self.assign(table, self._write(table, df, observation))
        return observation.get["rows"]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return only the new rows, read back from storage."""
        new_folders = self._write(table, df)
        self.assign(table, self.folders(table) + new_folders)
        return self.warehouse.read_folders(table, new_folders)

    def rewrite_parts(
        self,
        table: Table,
        changed_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the partitions that ``changed_rows`` map to, and rewrite only those partitions."""
        partitions = changed_rows.select(_part_name(table)).distinct()
        suffixes = tuple(
            f"/{_PART}={name}"
            for (name,) in collect_bounded(partitions, MAX_PARTS, "parts")
        )
        affected = [
            folder for folder in self.folders(table) if folder.endswith(suffixes)
        ]
        unaffected = [
            folder for folder in self.folders(table) if not folder.endswith(suffixes)
        ]
        rewritten = (
            self._write(table, transform(self.warehouse.read_folders(table, affected)))
            if suffixes
            else []
        )
        self.assign(table, unaffected + rewritten)

    def remove_keys(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``, rewriting only the files that contain a match."""
        if not self.folders(table):
            return
        spark = self.warehouse.spark
        resolve = self.warehouse.resolve
        matches = semi_join(
            self.read(table).select(*keys.columns, "_metadata.file_path"), keys
        ).select("file_path")
        file_uris = collect_bounded(matches.distinct(), MAX_PARTS, "files to rewrite")
        matched_files = {
            storage.qualify_path(spark, unquote(uri)) for (uri,) in file_uris
        }
        parents = {file.rpartition("/")[0] for file in matched_files}
        affected, unaffected = [], []
        for folder in self.folders(table):
            path = resolve(folder)
            if any(parent.startswith(f"{path}/") for parent in parents):
                affected.append(folder)
                continue
            entries = (
                [f"{folder}/{name}" for name in storage.list_folder(spark, path)]
                if path in parents
                else [folder]
            )
            for entry in entries:
                (affected if resolve(entry) in matched_files else unaffected).append(
                    entry
                )
        if affected:
            self.assign(table, unaffected)
            self.append(
                table, anti_join(self.warehouse.read_folders(table, affected), keys)
            )

    def write_split(self, table: Table, df: DataFrame, by: str) -> dict[str, str]:
        """Write rows in one pass, partitioned by the column ``by``, and return the folders keyed by partition value."""
        folder = self._new_folder(table)
        path = self.warehouse.resolve(folder)
        df.write.partitionBy(by).parquet(path)
        partition_names = storage.list_folder(self.warehouse.spark, path)
        return {
            name.removeprefix(f"{by}="): f"{folder}/{name}" for name in partition_names
        }

    def _new_folder(self, table: Table) -> str:
        return f"data/{table.name}/{uuid4().hex}"

    def _write(
        self, table: Table, df: DataFrame, observation: Observation | None = None
    ) -> list[str]:
        df = conform_to_schema(df, table)
        if table.split_by:
            df = df.hint("rebalance", table.split_by)
        if table.order:
            df = df.sortWithinPartitions(*table.order)
        if observation:
            df = df.observe(observation, count("*").alias("rows"))
        if table.split_by:
            return list(
                self.write_split(
                    table, df.withColumn(_PART, _part_name(table)), _PART
                ).values()
            )
        folder = self._new_folder(table)
        df.write.parquet(self.warehouse.resolve(folder))
        return [folder]

    def publish(self, job: str, run_id: str = "") -> Snapshot:
        """Atomically commit all staged changes and record that ``job`` has completed ``run_id``.

        Uses optimistic concurrency: concurrent commits conflict only if they changed a table this release read or wrote.
        """
        while True:
            latest = self.warehouse.snapshot()
            for name in self._consulted.union(self._changed):
                if latest.tables.get(name) != self.base.tables.get(name):
                    raise PublishConflictError(
                        f"{name} was published by another job while {job} ran"
                    )
            manifest = {
                "number": latest.number + 1,
                "tables": {**latest.tables, **self._changed},
                "changed_in": {
                    **latest.changed_in,
                    **dict.fromkeys(self._changed, latest.number + 1),
                },
                "runs": {**latest.runs, job: run_id},
            }
            try:
                storage.create_json(
                    self.warehouse.spark,
                    self.warehouse.manifest_path(latest.number + 1),
                    manifest,
                )
            except FileExistsError:
                continue
            self.warehouse.move_names(self._changed)
            return Snapshot(self.warehouse, **manifest)
