"""Partition and bucket Parquet tables to reduce the data that Spark scans and shuffles.

A DataFrame selects its layout through extra columns. These become folder names, so a path identifies its contents:

- ``part=<value>``: partitions that a stream overwrites individually.
- ``in_month=202303/in_status=Cancelada``: appointment partitions, for partition pruning.
- ``bucket_of_16_by_dni=3``: Spark buckets, which avoid shuffling the table when joining on that key.

Any other folder or individual file of a table is unpartitioned and is always scanned. In every layout, unique columns
get Parquet Bloom filters so that point lookups can skip row groups with no matching values.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardloom.schema import STATUSES, Table
from wardloom.sources.files import RemotePath, literal_path
from wardloom.sources.scratch import register_cleanup

PARTITION_COLUMN = "part"
MONTH, STATUS = "in_month", "in_status"

BUCKET_BYTES = 128 * 1024**2
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536

# Candidate filter sizes start at 16 MB and halve each time. Parquet picks the smallest that fits each row group.
_BLOOM_FILTER_SIZE_OPTIONS = {
    "parquet.bloom.filter.max.bytes": 16 * 1024**2,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_BLOOM_FILTER_COLUMN_OPTIONS = {"enabled": True, "fpp": 0.001, "candidates.number": 16}


def write_table(
    df: DataFrame, folder: str, table: Table | None
) -> tuple[StructType, list[str]]:
    """Write ``df`` according to its layout columns. Return the schema without those columns and the output folders."""
    spark = df.sparkSession
    bucket_spec = next(filter(None, map(BucketedTable.named, df.columns)), None)
    partition_columns = [
        name
        for name in df.columns
        if name in (PARTITION_COLUMN, MONTH, STATUS) or BucketedTable.named(name)
    ]
    # Unlike a plain repartition, the rebalance hint splits skewed partitions.
    writer = (
        df.hint("rebalance", *partition_columns)
        if partition_columns and not bucket_spec
        else df
    ).write.partitionBy(*partition_columns)
    for column in (
        field.name for field in (table.fields if table else ()) if field.unique
    ):
        column_options = {
            f"parquet.bloom.filter.{name}#{column}": value
            for name, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
        }
        writer = writer.options(**_BLOOM_FILTER_SIZE_OPTIONS, **column_options)
    if bucket_spec:
        writer = writer.bucketBy(bucket_spec.count, bucket_spec.key).sortBy(
            bucket_spec.key
        )
        writer.saveAsTable(
            _generate_catalog_table_name(spark), format="parquet", path=folder
        )
    else:
        writer.parquet(folder)

    folders = [folder]
    for partition_column in partition_columns:
        entries = (
            (parent, name)
            for parent in folders
            for name in RemotePath(spark, parent).list_names()
        )
        folders = [
            f"{parent}/{name}"
            for parent, name in entries
            if name.startswith(f"{partition_column}=")
        ]
    return df.drop(*partition_columns).schema, folders


def written_together(path: str) -> str:
    """Return the base path passed to ``write_table``, given a folder or file under it."""
    partition_pattern = (
        rf"(/({PARTITION_COLUMN}|{MONTH}|{STATUS}|bucket_of_\w+)=[^/]*)*"
    )
    return re.sub(rf"{partition_pattern}(/part-[^/]*\.parquet)?$", "", path)


def has_layout(path: str) -> bool:
    """Return whether a folder or file is partitioned by month or bucketed."""
    return path.startswith(
        tuple(f"{written_together(path)}/{prefix}" for prefix in (MONTH, "bucket_of_"))
    )


def partition_by_month_and_status(appointments: DataFrame) -> DataFrame:
    status = F.when(F.col("status").isin(*STATUSES), F.col("status")).otherwise("other")
    return appointments.withColumns(
        {MONTH: F.year("date_time") * 100 + F.month("date_time"), STATUS: status}
    )


def build_month_partition_filter(start: datetime | None, end: datetime) -> Column:
    """Build a partition filter for the months from ``start`` (unbounded if None) through ``end``, inclusive."""
    end_filter = F.col(MONTH) <= end.year * 100 + end.month
    return (
        end_filter
        if start is None
        else (F.col(MONTH) >= start.year * 100 + start.month) & end_filter
    )


def build_status_partition_filter(*statuses: str) -> Column:
    """Build a partition filter that matches exactly the given statuses, which must be declared in ``STATUSES``."""
    return F.col(STATUS).isin(*statuses)


def scan_monthly_partitions(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> tuple[list[DataFrame], list[str]]:
    """Scan the ``paths`` that were written with ``partition_by_month_and_status``.

    Return one DataFrame per base path, including the partition columns, and the paths that do not use this layout.
    """
    paths_by_base = defaultdict(list)
    for path in paths:
        base_path = written_together(path)
        paths_by_base[
            base_path if path.startswith(f"{base_path}/{MONTH}=") else None
        ].append(path)
    other_paths = paths_by_base.pop(None, [])
    partitioned_schema = (
        StructType([*schema]).add(MONTH, "integer").add(STATUS, "string")
    )
    scans = [
        spark.read.schema(partitioned_schema)
        .option("basePath", base_path)
        .parquet(*map(literal_path, partition_paths))
        for base_path, partition_paths in paths_by_base.items()
    ]
    return scans, other_paths


@dataclass(frozen=True)
class BucketedTable:
    """A layout that assigns rows to ``count`` buckets by Spark's hash of ``key``, with separate folders per bucket."""

    key: str
    count: int

    @classmethod
    def for_size(cls, key: str, n_bytes: int) -> BucketedTable:
        return cls(
            key,
            min(max(math.ceil(n_bytes / BUCKET_BYTES), _FEWEST_BUCKETS), _MOST_BUCKETS),
        )

    @classmethod
    def named(cls, column: str) -> BucketedTable | None:
        match = re.fullmatch(r"bucket_of_(\d+)_by_(\w+)", column)
        return match and cls(match[2], int(match[1]))

    @classmethod
    def of_folder(cls, folder: str) -> BucketedTable | None:
        return cls.named(folder.rpartition("/")[2].partition("=")[0])

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}_by_{self.key}"

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the bucket ID column that selects this layout.

        ``df`` should come from ``dealt`` or ``read``; otherwise every task writes to every bucket.
        """
        return df.withColumn(self.column, F.pmod(F.hash(self.key), F.lit(self.count)))

    def read(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given bucket folders as one bucketed table, valid until the ``temporary_scope`` exits."""
        table_name = _generate_catalog_table_name(spark)
        partition_specs = (
            f"PARTITION (folder = {index}) {_build_location_clause(folder)}"
            for index, folder in enumerate(folders)
        )
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}, folder int) USING parquet PARTITIONED BY (folder)
                CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS {_build_location_clause(written_together(folders[0]))}"""
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        return spark.table(table_name)


def _generate_catalog_table_name(spark: SparkSession) -> str:
    """Generate a unique catalog table name and register the table for cleanup.

    Spark only supports bucketing for catalog tables. These tables are external, so dropping them deletes no files.
    """
    table_name = f"wardloom_{uuid.uuid4().hex}"
    register_cleanup(lambda: spark.sql(f"DROP TABLE IF EXISTS {table_name}"))
    return table_name


def _build_location_clause(path: str) -> str:
    escaped = re.sub(r"[\\']", r"\\\g<0>", path)
    return f"LOCATION '{escaped}'"
