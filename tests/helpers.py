"""Helpers for building small test databases and comparing results."""

from __future__ import annotations

import itertools
import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wardloom.schema import CORE_TABLES, INPUT_TABLES, TABLES
from wardloom.sources.database import Database, Manifest, load_snapshot

# Forces tiny inputs through the large-table code paths: broadcast joins are disabled, and any key with a few dozen
# rows is a hot key. The time zone has a DST gap at midnight on 3 September 2023.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.wardloom.smallInputBytes": "0",
    "spark.wardloom.minSliceRows": "8",
    "spark.sql.session.timeZone": "America/Santiago",
}

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "10000"}

parse_datetime = datetime.fromisoformat


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_scan_split_conf(n_splits: int) -> dict[str, str]:
    """Return Spark settings that split any file scan, however small, into about ``n_splits`` byte ranges."""
    return {
        "spark.sql.files.minPartitionNum": str(n_splits),
        "spark.sql.files.openCostInBytes": "1",
    }


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from dicts or tuples in column order. Missing columns are filled with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct, rows), struct)


def write_database(source_dir: Path, **rows: list) -> str:
    """Write the given rows to a source directory and return its path. Unspecified tables are written empty."""
    for table in (*CORE_TABLES, *INPUT_TABLES):
        append_parquet_file(source_dir, table.name, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(source_dir)


def append_parquet_file(source_dir: Path | str, table_name: str, rows: list) -> None:
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = (
        table_dir / f".part-{part_number}.parquet"
    )  # Hidden so a running stream never reads a partial file
    pq.write_table(create_arrow_table(TABLES[table_name].schema, rows), temp_path)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result, within a small tolerance for floats."""
    actual = result_df.toArrow()
    expected = connect_duckdb(source_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if pa.float64() not in actual.schema.types:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (list(extra)[:3], list(missing)[:3]) == ([], [])
        return
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        matches = (
            math.isclose(a, b, abs_tol=1e-12) if isinstance(b, float) else a == b
            for a, b in zip(actual_row, expected_row)
        )
        assert all(matches), (actual_row, expected_row)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_publication(
    number: int = 1, *, just_after: bool = False
) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit, after its data is written, and assert that the job fails."""
    original_publish = Database._publish
    call_counter = itertools.count(1)

    def publish_or_fail(database: Database, manifest: Manifest) -> None:
        should_fail = next(call_counter) == number
        if just_after or not should_fail:
            original_publish(database, manifest)
        if should_fail:
            raise SimulatedJobFailure("stopped on purpose")

    with mock.patch.object(Database, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def collect_tables(
    spark: SparkSession, source: str, *names: str
) -> dict[str, list[tuple]]:
    """Collect the sorted rows of the named tables, defaulting to all tables written by jobs."""
    snapshot = load_snapshot(spark, source)
    return {
        name: collect_sorted_rows(snapshot[name])
        for name in names or snapshot.manifest.tables
    }


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or collected in the block, including temporary tables."""
    df_class, plans = type(spark.range(0)), []
    original_writer_init = DataFrameWriter.__init__
    original_collect = df_class.collect

    def record_plan_and_init_writer(writer: DataFrameWriter, rows: DataFrame) -> None:
        plans.append(get_executed_plan(rows))
        original_writer_init(writer, rows)

    def record_plan_and_collect(rows: DataFrame) -> list:
        plans.append(get_executed_plan(rows))
        return original_collect(rows)

    with (
        mock.patch.object(DataFrameWriter, "__init__", record_plan_and_init_writer),
        mock.patch.object(df_class, "collect", record_plan_and_collect),
        configured(spark, FULL_PLAN_CONF),
    ):
        yield plans


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans in a plan that feed into a hash or range shuffle."""
    scans, shuffle_depth = [], math.inf
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if depth <= shuffle_depth:
            shuffle_depth = (
                depth
                if re.search("Exchange (hash|range)partitioning", line)
                else math.inf
            )
        elif "FileScan" in line:
            scans.append(line)
    return scans


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))
