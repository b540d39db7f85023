"""Append CSV files with exactly-once semantics.

The ``csv_ledger`` table identifies a file by its target table, fully qualified path and content digest. Ledger
entries are committed atomically with the files' rows. An entry's ``outcome`` is one of:

``loaded``
    ``rows_added`` rows were appended, with ids from ``min_id`` to ``max_id``.
``refused``
    A record in the file's load is malformed or invalid; ``csv_refusals`` lists each ``reason`` with an ``example``.
``changed``
    The file was modified after it was loaded. The new contents are not ingested.
``skipped``
    The file is unchanged since an earlier run. This is recorded only if the file had to be reread to confirm it.

``is_loaded`` indicates whether the table contains the rows of the file's current version.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardloom.operators.validation import reason, row_rules
from wardloom.plans.loading.csv_files import CsvFile, select_table_rows, with_row_ids
from wardloom.plans.loading.verdicts import Load, Verdict, validate_loads
from wardloom.plans.logs import CSV_LEDGER, CSV_REFUSALS
from wardloom.plans.rewrites import prepare_for_append
from wardloom.schema import CORE_TABLES
from wardloom.sources.database import Change, Database, Snapshot, create_df_from_rows

LOADED = "loaded"
REFUSED = "refused"
CHANGED = "changed"
SKIPPED = "skipped"

_STEP_PROPERTY = f"{CSV_LEDGER}.step"
_ENTRY_SCHEMA = """step bigint, table_name string, path string, load string, stamp string, digest string, outcome string,
    is_loaded boolean, rows_added bigint, min_id bigint, max_id bigint"""
_REJECTION_SCHEMA = (
    "step bigint, table_name string, load string, reason string, example string"
)


class _Outcome(NamedTuple):
    digest: str
    outcome: str
    is_loaded: bool = False
    rows_added: int = 0
    min_id: int | None = None
    max_id: int | None = None


@dataclass
class _FileSummary:
    """Summary of a file's contents. ``faults`` maps each row-level rejection reason to the first line that has it."""

    size: int = 0
    checksum: int = 0
    ids: list[int] = field(default_factory=list)
    faults: dict[str, int] = field(default_factory=dict)

    @property
    def digest(self) -> str:
        return f"{self.size}-{self.checksum % 2**64:016x}"


class Ledger:
    """A single ingestion run over ``files``, which are identified by index and processed in that order."""

    def __init__(self, database: Database, files: Sequence[CsvFile]):
        self._database, self._files = database, files
        self._first_step = _next_step(database.tables)
        self._history = _history(database.tables, files)
        self._recorded: set[int] = set()

    def must_read(self, file_index: int, *, retry: bool) -> bool:
        """Return whether the file is new, has a changed stamp or, with ``retry``, was never loaded."""
        previous = self._history.get(file_index)
        return (
            previous is None
            or previous.stamp != self._files[file_index].stamp
            or (retry and previous.loaded_digest is None)
        )

    def append(
        self,
        job_name: str,
        records_df: DataFrame,
        read_indexes: Iterable[int],
        *,
        retry: bool,
        beside: Callable[[DataFrame], Change] = lambda df: Change(),
    ) -> None:
        """Commit the pending records of the files in ``read_indexes``, usually as a single change.

        ``records_df`` is the output of ``parse_typed_records``. A load includes only its files that are not yet loaded.
        It is attempted if any of them is new or has changed since it was rejected, or always if ``retry`` is set.
        The ``beside`` callback can derive additional changes from the appended rows.
        """
        summaries = _summarize_files(records_df, self._files, read_indexes)
        outcomes, files_by_load = {}, defaultdict(list)
        for file_index, summary in summaries.items():
            previous = self._history.get(file_index)
            if previous is None or previous.loaded_digest is None:
                files_by_load[self._files[file_index].load].append(file_index)
            elif (previous.stamp, previous.digest) != (
                self._files[file_index].stamp,
                summary.digest,
            ):
                is_unchanged = summary.digest == previous.loaded_digest
                outcomes[file_index] = _Outcome(
                    summary.digest, SKIPPED if is_unchanged else CHANGED, is_unchanged
                )

        pending_loads = []
        for file_indexes in files_by_load.values():
            previous_entries = {
                file_index: self._history.get(file_index) for file_index in file_indexes
            }
            if retry or any(
                previous is None or previous.digest != summaries[file_index].digest
                for file_index, previous in previous_entries.items()
            ):
                pending_loads.append(file_indexes)
            else:
                touched_indexes = (
                    file_index
                    for file_index, previous in previous_entries.items()
                    if previous.stamp != self._files[file_index].stamp
                )
                outcomes |= {
                    file_index: _Outcome(summaries[file_index].digest, SKIPPED)
                    for file_index in touched_indexes
                }

        def plan(tables: Snapshot) -> Change:
            verdicts = self._judge(tables, records_df, pending_loads, summaries)
            change = self._change(
                tables,
                records_df,
                list(zip(pending_loads, verdicts)),
                summaries,
                outcomes,
                beside,
            )
            del pending_loads[: len(verdicts)]
            outcomes.clear()
            return change

        while pending_loads or outcomes:
            self._database.apply(job_name, plan)

    def report(self) -> DataFrame:
        """Return one entry per file: the one committed by this run, or else one derived from the file's history."""
        tables, unrecorded = self._database.tables, {}
        for file_index in self._history.keys() - self._recorded:
            previous = self._history[file_index]
            is_changed = previous.loaded_digest not in (None, previous.digest)
            unrecorded[file_index] = _Outcome(
                previous.digest, CHANGED if is_changed else SKIPPED, previous.is_loaded
            )
        entries_df = self._entries(unrecorded, None)
        if self._recorded:
            entries_df = (
                tables[CSV_LEDGER]
                .filter(F.col("step") >= self._first_step)
                .unionByName(entries_df)
            )
        return entries_df.drop("step", "stamp")

    def _judge(
        self,
        tables: Snapshot,
        records_df: DataFrame,
        pending_loads: list[list[int]],
        summaries: Mapping[int, _FileSummary],
    ) -> list[Verdict]:
        """Validate the pending loads and return verdicts for a prefix of them, usually all."""
        rejected, candidate_loads = {}, []
        for load_index, file_indexes in enumerate(pending_loads):
            invalid_lines = (
                (violation, file_index, line)
                for file_index in file_indexes[::-1]
                for violation, line in summaries[file_index].faults.items()
            )
            if violations := {
                violation: f"line {line} of {self._files[file_index].path}"
                for violation, file_index, line in invalid_lines
            }:
                rejected[load_index] = Verdict(violations)
            elif table := self._files[file_indexes[0]].table:
                max_id = max(
                    (
                        row_id
                        for file_index in file_indexes
                        for row_id in summaries[file_index].ids
                    ),
                    default=None,
                )
                candidate_loads.append(
                    Load(
                        table,
                        file_indexes,
                        sum(summaries[file_index].size for file_index in file_indexes),
                        max_id,
                    )
                )
            else:
                rejected[load_index] = Verdict(
                    {"malformed:column_list": self._files[file_indexes[0]].path}
                )
        candidate_verdicts = iter(validate_loads(tables, records_df, candidate_loads))
        verdicts = [
            rejected.get(load_index) or next(candidate_verdicts, None)
            for load_index in range(len(pending_loads))
        ]
        return verdicts[: [*verdicts, None].index(None)]

    def _change(
        self,
        tables: Snapshot,
        records_df: DataFrame,
        load_verdicts: list[tuple[list[int], Verdict]],
        summaries: Mapping[int, _FileSummary],
        other_outcomes: Mapping[int, _Outcome],
        beside: Callable[[DataFrame], Change],
    ) -> Change:
        step = _next_step(tables)
        outcomes = dict(other_outcomes)
        rejections = []
        id_offsets = {}
        for file_indexes, verdict in load_verdicts:
            first_file, last_id = self._files[file_indexes[0]], verdict.ids_after
            rejections += [
                (step, first_file.table_name, first_file.load, *violation)
                for violation in verdict.faults.items()
            ]
            for file_index in file_indexes:
                summary = summaries[file_index]
                if verdict.faults:
                    outcomes[file_index] = _Outcome(summary.digest, REFUSED)
                    continue
                id_offsets[file_index], ids = verdict.ids_after, summary.ids
                if last_id is not None and summary.size:
                    ids = [last_id + 1, last_id + summary.size]
                    last_id = last_id + summary.size
                id_bounds = min(ids, default=None), max(ids, default=None)
                outcomes[file_index] = _Outcome(
                    summary.digest, LOADED, True, summary.size, *id_bounds
                )

        self._recorded.update(outcomes)
        reports = {CSV_LEDGER: self._entries(outcomes, step).coalesce(1)}
        if rejections:
            reports[CSV_REFUSALS] = create_df_from_rows(
                tables.spark, rejections, _REJECTION_SCHEMA
            ).coalesce(1)
        change = Change(append=reports, properties={_STEP_PROPERTY: step})
        if not id_offsets:
            return change
        accepted_df = with_row_ids(records_df, self._files, id_offsets)
        target_tables = {self._files[file_index].table for file_index in id_offsets}
        appends = {
            table.name: prepare_for_append(
                tables, table, select_table_rows(table, accepted_df)
            )
            for table in target_tables
        }
        return change | Change(append=appends) | beside(accepted_df)

    def _entries(self, outcomes: Mapping[int, _Outcome], step: int | None) -> DataFrame:
        file_outcomes = (
            (self._files[file_index], outcome)
            for file_index, outcome in sorted(outcomes.items())
        )
        entries = [
            (step, file.table_name, file.path, file.load, file.stamp, *outcome)
            for file, outcome in file_outcomes
        ]
        return create_df_from_rows(self._database.spark, entries, _ENTRY_SCHEMA)


def _next_step(tables: Snapshot) -> int:
    """Return the next ledger sequence number. The sequence carries over to databases derived from this one."""
    return tables.manifest.properties.get(_STEP_PROPERTY, 0) + 1


def _history(tables: Snapshot, files: Sequence[CsvFile]) -> dict[int, Row]:
    """Return the latest ledger entry for each tracked file, with its ``loaded_digest`` if it was ever loaded."""
    if CSV_LEDGER not in tables:
        return {}
    file_keys = [
        (file_index, file.table_name, file.path)
        for file_index, file in enumerate(files)
    ]
    file_keys = create_df_from_rows(
        tables.spark, file_keys, "file int, table_name string, path string"
    )
    latest = F.max_by(F.struct("stamp", "digest", "is_loaded"), "step").alias("latest")
    loaded_digest = F.max(F.when(F.col("outcome") == LOADED, F.col("digest"))).alias(
        "loaded_digest"
    )
    entries_df = (
        tables[CSV_LEDGER]
        .join(file_keys, ["table_name", "path"])
        .groupBy("file")
        .agg(latest, loaded_digest)
    )
    return {
        entry.file: entry
        for entry in entries_df.select("file", "latest.*", "loaded_digest").collect()
    }


def _summarize_files(
    records_df: DataFrame, files: Sequence[CsvFile], read_indexes: Iterable[int]
) -> dict[int, _FileSummary]:
    """Compute the record count, checksum, id bounds and row-level violations of each file that was read.

    The checksum is a sum of record hashes, so it does not depend on how the file was split. The hashes include line
    numbers, so it is still sensitive to record order.
    """
    table_reasons = (
        F.when(F.col("table_name") == table.name, reason(row_rules(table)))
        for table in CORE_TABLES
    )
    groups = records_df.groupBy(
        "file", F.coalesce("reason", *table_reasons), F.isnull("sent_id")
    )
    checksum = F.sum(F.col("record_hash").cast("decimal(28)"))
    group_stats = groups.agg(
        F.count("*"), checksum, F.min("line"), F.min("sent_id"), F.max("sent_id")
    ).collect()

    summaries = {file_index: _FileSummary() for file_index in sorted(read_indexes)}
    for (
        file_index,
        violation,
        is_id_missing,
        record_count,
        checksum,
        line,
        *ids,
    ) in sorted(group_stats, key=lambda row: row[5]):
        summary = summaries[file_index]
        summary.size += record_count
        summary.checksum += int(checksum)
        summary.ids += [] if is_id_missing else ids
        if violation or (is_id_missing and not files[file_index].omits_id):
            summary.faults.setdefault(
                violation or f"primary_key:{files[file_index].table.key}", line
            )
    return summaries
