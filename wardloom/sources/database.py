"""Read database snapshots and commit multi-table changes atomically.

A *source* is a folder with one ``NAME.parquet`` file or folder per table, or the target of an earlier job. Jobs
never modify source files. They write new Parquet folders under a *target* and then commit a small JSON manifest
that lists the folders of each table::

    target/data/<version>-<random>/<table>/part-*.parquet
    target/_commits/<version>/manifest.json

Readers use the latest manifest, so they never see a partial change, and an interrupted job leaves only
unreferenced files.
"""

from __future__ import annotations

import json
import logging
import os
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardloom.schema import DERIVED_TABLES, TABLES, Table
from wardloom.session import run_concurrently
from wardloom.sources.files import RemotePath
from wardloom.sources.layouts import PARTITION_COLUMN, BucketedTable, write_table
from wardloom.sources.scratch import generate_scratch_path, temporary_scope

log = logging.getLogger(__name__)

# Column that holds each row's source file path.
FILE_COLUMN = "_file"
# Default run ID for jobs that must not be applied twice by accident.
FIRST_RUN = "first"


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits first. Nothing was committed by this job, so it is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's JSON schema and the Parquet folders or individual files that hold its data.

    After a rewrite with no data changes, ``copies`` lists the new folders and ``originals`` the ones they replaced.
    """

    schema: dict
    folders: list[str]
    copies: list[str] = field(default_factory=list)
    originals: list[str] = field(default_factory=list)

    def as_appended(self) -> list[str]:
        """Return the folders the rows were originally written to, which streams use to track processed data."""
        copies = set(self.copies)
        if not copies <= set(self.folders):
            return self.folders
        return [
            *self.originals,
            *(folder for folder in self.folders if folder not in copies),
        ]

    def by_partition(self) -> dict[str | None, list[str]]:
        """Group folders by partition value, using the key None for folders written without one."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders:
            match = re.search(
                rf"/{PARTITION_COLUMN}=([^/]*)(/[^/]*\.parquet)?$", folder
            )
            folders_by_partition[match and match[1]].append(folder)
        return folders_by_partition

    def folders_for(self, partitions: Iterable[object]) -> list[str]:
        """Return the folders that may contain rows from the given partitions."""
        selected_values = {None, *map(str, partitions)}
        return [
            folder
            for value, folders in self.by_partition().items()
            if value in selected_values
            for folder in folders
        ]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one database version. Unlisted tables resolve to the ``NAME.parquet`` files in ``base``.

    ``own`` lists the tables and properties committed to this target rather than inherited from the source.
    For each job, ``runs`` holds the IDs of all completed runs, ``refusals`` the IDs of runs whose change was
    rejected, and ``batches`` the latest streaming batch ID.
    """

    base: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    own: list[str] = field(default_factory=list)
    runs: dict[str, list[str]] = field(default_factory=dict)
    refusals: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def over(self, source: Manifest) -> Manifest:
        """Overlay this manifest's own tables and properties on the current state of ``source``."""
        tables = {
            name: table for name, table in self.tables.items() if name in self.own
        }
        properties = {
            name: value for name, value in self.properties.items() if name in self.own
        }
        return replace(
            self,
            base=source.base,
            tables=source.tables | tables,
            properties=source.properties | properties,
        )


class Snapshot:
    """An immutable view of the database: ``snapshot["rooms"]`` returns a DataFrame.

    A table's file listing is cached on first read, so files that arrive later are not visible to this snapshot.
    """

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest
        self._listed: dict[str, DataFrame] = {}
        self._listing = threading.Lock()

    def __contains__(self, name: str) -> bool:
        return (
            name in self.manifest.tables
            or RemotePath(self.spark, self.input_path(name)).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        with self._listing:
            if name not in self._listed:
                self._listed[name] = self.read(name, self.stored(name).folders)
        return self._listed[name]

    def read(
        self, name: str, paths: list[str], *extra_fields: StructField
    ) -> DataFrame:
        """Read the given folders or files of a table, extending its schema with ``extra_fields``."""
        return self._read(StructType([*self._schema(name), *extra_fields]), paths)

    def located(self, name: str) -> DataFrame:
        """Read a table with each row's source file path in ``FILE_COLUMN``."""
        return (
            with_file(self[name])
            if self.stored(name).folders
            else self[name].withColumn(FILE_COLUMN, F.lit(""))
        )

    def annotated(self, name: str) -> DataFrame:
        """Read a table including any extra columns added by its last writer, such as a per-row outcome."""
        stored_table = self.stored(name)
        return self._read(
            StructType.fromJson(stored_table.schema), stored_table.folders
        )

    def partitions(self, name: str, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a table, plus any rows written without ``PARTITION_COLUMN``."""
        return self.read(name, self.stored(name).folders_for(values))

    def files(self, name: str) -> list[str]:
        return [unquote(uri) for uri in self[name].inputFiles()]

    def split_files(
        self, name: str, affected_rows: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split a table's paths into affected and unaffected, based on ``FILE_COLUMN`` in ``affected_rows``.

        If an affected file belongs to a bucket, the entire bucket folder is treated as affected.
        """
        # Safe to collect: there is at most one row per file, and the driver already holds the file listing.
        referenced_files = {
            _uri_to_path(uri)
            for (uri,) in affected_rows.select(FILE_COLUMN).distinct().collect()
        }
        if not referenced_files:
            return [], self.stored(name).folders
        affected_folders = {path.rpartition("/")[0] for path in referenced_files}
        folders_by_path = {
            urlsplit(folder).path: folder for folder in self.stored(name).folders
        }
        affected_paths, unaffected_paths = set(), set()
        for uri in self[name].inputFiles():
            parent = _uri_to_path(uri).rpartition("/")[0]
            if parent not in affected_folders:
                unaffected_paths.add(folders_by_path.get(parent, unquote(uri)))
            elif parent in folders_by_path and BucketedTable.of_folder(parent):
                affected_paths.add(folders_by_path[parent])
            else:
                (
                    affected_paths
                    if _uri_to_path(uri) in referenced_files
                    else unaffected_paths
                ).add(unquote(uri))
        return sorted(affected_paths), sorted(unaffected_paths)

    def described(self, name: str) -> Table:
        """Return a table's definition, for use when truncating it."""
        return Table.like(name, self._schema(name))

    def not_yet_in(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Anti-join ``df`` with table ``name`` on ``key``, or return all rows if the table does not exist."""
        return df.join(self[name], key, "left_anti") if name in self else df

    def gaining(self, name: str, df: DataFrame, key: str) -> Change:
        """Build a change that inserts rows whose ``key`` is not yet in table ``name``, creating the table if needed."""
        new_rows = self.not_yet_in(name, df, key)
        return (
            Change()
            if name in self and new_rows.isEmpty()
            else Change(append={name: new_rows})
        )

    def input_path(self, name: str) -> str:
        return f"{self.manifest.base}/{name}.parquet"

    def stored(self, name: str) -> StoredTable:
        """Return a table's storage metadata. An audit, budget or archive table that was never written is empty."""
        if name in self.manifest.tables:
            return self.manifest.tables[name]
        table = TABLES[name]
        is_unwritten = table in DERIVED_TABLES and name not in self
        return StoredTable(
            table.schema.jsonValue(), [] if is_unwritten else [self.input_path(name)]
        )

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of each given table."""
        counts = (
            self[name].agg(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name in names
        )
        return reduce(DataFrame.union, counts)

    def names(self) -> list[str]:
        """Return the names of all existing tables."""
        return [
            name for name in sorted({*TABLES, *self.manifest.tables}) if name in self
        ]

    def _schema(self, name: str) -> StructType:
        return (
            TABLES[name].schema
            if name in TABLES
            else StructType.fromJson(self.stored(name).schema)
        )

    def _read(self, schema: StructType, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )


def with_file(scan: DataFrame) -> DataFrame:
    """Add ``FILE_COLUMN`` to a DataFrame read directly from files."""
    return scan.withColumn(FILE_COLUMN, F.col("_metadata.file_path"))


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


Folder = str | os.PathLike
Source = Folder | Snapshot


@dataclass(frozen=True)
class Change:
    """A set of writes, keyed by table name, to commit atomically.

    Attributes:
        replace: Rows that overwrite each table.
        append: Rows to append to each table.
        keep: For an appended table, the only existing folders and files to retain. Defaults to all of them.
        drop_partitions: For an appended table, the partition values to drop. This removes everything that
            ``Snapshot.partitions`` reads for those values.
        clear: Tables to truncate, or to create empty.
        properties: Small JSON values to store in the manifest.
        verify: Pre-commit check that receives the written snapshot and raises to abort the change.
        refusal: Whether this change only reports why the intended one was rejected. If so, the run is not
            recorded as completed.
        same_rows: Tables that are rewritten with no data changes.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    keep: Mapping[str, Sequence[str]] = field(default_factory=dict)
    drop_partitions: Mapping[str, Sequence[object]] = field(default_factory=dict)
    clear: Sequence[Table] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    verify: Callable[[Snapshot], None] | None = None
    refusal: bool = False
    same_rows: Sequence[str] = ()

    def __bool__(self) -> bool:
        """Return whether there is anything to commit."""
        return bool(self.replace or self.append or self.clear or self.properties)

    def __or__(self, other: Change) -> Change:
        """Merge two changes. They must affect different tables, and at most one may define ``verify``."""
        mapping_fields = ("replace", "append", "keep", "drop_partitions", "properties")
        return Change(
            **{
                name: {**getattr(self, name), **getattr(other, name)}
                for name in mapping_fields
            },
            clear=[*self.clear, *other.clear],
            verify=self.verify or other.verify,
            refusal=self.refusal or other.refusal,
            same_rows=[*self.same_rows, *other.same_rows],
        )


class Database:
    """The tables of ``source``, overlaid with the changes committed to ``target``.

    Reuse a ``target`` to resume a job or build on its output; it may be the source folder itself.
    If it is omitted, changes are written to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, source: Source, target: Folder | None = None
    ):
        self.spark = spark
        self.root = RemotePath(
            spark, os.fspath(target or generate_scratch_path(spark, "database"))
        ).qualified()
        self._source = source
        self.refresh()

    def refresh(self) -> None:
        """Reload ``tables`` to pick up other jobs' commits and newly arrived files."""
        source_manifest = load_snapshot(self.spark, self._source).manifest
        self.tables = Snapshot(
            self.spark,
            _load_latest_manifest(self.spark, self.root).over(source_manifest),
        )

    @classmethod
    def standalone(cls, spark: SparkSession, folder: Folder | None) -> Database:
        """Open the database in ``folder``, or a new empty one, for jobs whose source is not a database."""
        folder = folder or generate_scratch_path(spark, "database")
        return cls(spark, folder, folder)

    def apply(
        self,
        job: str,
        plan_change: Callable[[Snapshot], Change | None],
        run_id: str | None = None,
        batch: int | None = None,
    ) -> Snapshot:
        """Commit the change, if any, that ``plan_change`` derives from the current snapshot, and return the result.

        The ``run_id`` or streaming ``batch`` ID is recorded in the same manifest as the change, which makes restarts
        idempotent: calling again with an ID that is already committed is a no-op.
        """
        current_manifest = self.tables.manifest
        is_batch_committed = (
            batch is not None
            and job in current_manifest.batches
            and batch <= current_manifest.batches[job]
        )
        if is_batch_committed or run_id in current_manifest.runs.get(job, []):
            log.info(
                "%s: %s is already published in %s", job, run_id or batch, self.root
            )
            return self.tables

        with temporary_scope():
            change = plan_change(self.tables)
            if change is None or (not change and run_id is None and batch is None):
                return self.tables
            written_tables = self._write(change)
            manifest = Manifest(
                base=current_manifest.base,
                version=current_manifest.version + 1,
                tables=current_manifest.tables | written_tables,
                properties={**current_manifest.properties, **change.properties},
                own=sorted(
                    {*current_manifest.own, *written_tables, *change.properties}
                ),
                runs=_recorded(
                    current_manifest.runs, job, None if change.refusal else run_id
                ),
                refusals=_recorded(
                    current_manifest.refusals, job, run_id if change.refusal else None
                ),
                batches=current_manifest.batches
                | ({} if batch is None else {job: batch}),
            )
            staged_snapshot = Snapshot(self.spark, manifest)
            if change.verify:
                change.verify(staged_snapshot)
        self._publish(manifest)
        log.info("%s: published version %d of %s", job, manifest.version, self.root)
        self.tables = staged_snapshot
        return staged_snapshot

    def _write(self, change: Change) -> dict[str, StoredTable]:
        """Write a change's rows to new folders and return the updated storage metadata of each affected table."""
        data_path = f"{self.root}/data/{self.tables.manifest.version + 1}-{uuid.uuid4().hex[:12]}"
        rows_by_table = {**change.replace, **change.append}

        def stage_table(name: str) -> StoredTable:
            schema, new_folders = write_table(
                rows_by_table[name], f"{data_path}/{name}", TABLES.get(name)
            )
            if name in change.same_rows and name in TABLES:
                return StoredTable(
                    schema.jsonValue(),
                    new_folders,
                    new_folders,
                    self.tables.stored(name).as_appended(),
                )
            if name not in change.append or name not in self.tables:
                return StoredTable(schema.jsonValue(), new_folders)
            existing_table = self.tables.stored(name)
            partitions_to_drop = change.drop_partitions.get(name)
            dropped_folders = (
                set()
                if partitions_to_drop is None
                else set(existing_table.folders_for(partitions_to_drop))
            )
            retained_folders = [
                folder
                for folder in change.keep.get(name, existing_table.folders)
                if folder not in dropped_folders
            ]
            return replace(
                existing_table,
                schema=schema.jsonValue(),
                folders=retained_folders + new_folders,
            )

        truncated_tables = {
            table.name: StoredTable(table.schema.jsonValue(), [])
            for table in change.clear
        }
        return truncated_tables | dict(
            zip(rows_by_table, run_concurrently(self.spark, stage_table, rows_by_table))
        )

    def _publish(self, manifest: Manifest) -> None:
        """Commit a manifest by renaming it into place. If two jobs race for the same version, only one succeeds."""
        manifest_json = json.dumps(asdict(manifest), indent=1)
        staging_path = f"{self.root}/_commits/.draft-{uuid.uuid4().hex}"
        commit_path = _get_commit_path(self.root, manifest.version)
        RemotePath(self.spark, f"{staging_path}/manifest.json").write_text(
            manifest_json
        )
        RemotePath(self.spark, staging_path).rename(commit_path)
        if (
            RemotePath(self.spark, f"{commit_path}/manifest.json").read_text()
            != manifest_json
        ):
            raise ConcurrentChangeError(
                f"version {manifest.version} of {self.root} was published by another job"
            )


def load_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    """Load the current snapshot of ``source``. Pass it to several jobs to give them a consistent view."""
    if isinstance(source, Snapshot):
        return source
    return Snapshot(
        spark,
        _load_latest_manifest(spark, RemotePath(spark, os.fspath(source)).qualified()),
    )


def register_views(spark: SparkSession, source: Source) -> list[str]:
    """Register each table in ``source`` as a temporary view of the same name, and return the names."""
    snapshot = load_snapshot(spark, source)
    names = snapshot.names()
    for name in names:
        snapshot[name].createOrReplaceTempView(name)
    return names


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return (
        spark.createDataFrame(arrow_table, struct_type)
        if len(arrow_table)
        else create_empty_df(spark, struct_type)
    )


def _recorded(
    runs: dict[str, list[str]], job: str, run_id: str | None
) -> dict[str, list[str]]:
    return (
        runs
        if run_id is None
        else runs | {job: list(dict.fromkeys([*runs.get(job, []), run_id]))}
    )


def _load_latest_manifest(spark: SparkSession, root: str) -> Manifest:
    commits_path = RemotePath(spark, f"{root}/_commits")
    names = commits_path.list_names() if commits_path.exists() else []
    version = max((int(name) for name in names if name.isdigit()), default=None)
    if version is None:
        return Manifest(base=root)
    manifest_dict = json.loads(
        RemotePath(
            spark, f"{_get_commit_path(root, version)}/manifest.json"
        ).read_text()
    )
    return Manifest(
        **{
            **manifest_dict,
            "tables": {
                name: StoredTable(**table)
                for name, table in manifest_dict["tables"].items()
            },
        }
    )


def _get_commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:010d}"
