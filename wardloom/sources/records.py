"""Split CSV files with multiline quoted fields into records, using multiple tasks per file.

Spark reads a file in byte ranges (splits), and a task cannot tell whether its split starts inside quotes. However, a
line with an odd number of quotes always toggles the quote state. A first pass therefore aggregates a few statistics per
split, and a prefix scan over them gives each split its first line number and the record, if any, that is open at its
start. In the second pass each task merges lines into records locally, and only fragments of records that cross a split
boundary are shuffled.

Fragments are validated before their text is shuffled. A record that is unterminated or has invalid quoting is truncated
to its first line, which is also malformed, so an unmatched quote cannot pull the rest of a file into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom.operators.sizes import is_small
from wardloom.sources.scratch import materialize

RECORD_COLUMN = "csv_line"

# Broadcast split states up to this many splits (over 100 TB at Spark's default size). Above it, lines are shuffled.
MAX_BROADCAST_SPLITS = 1_000_000
# Approximate limit on how much of an incomplete record a task buffers before emitting it as a fragment.
MAX_HELD_BYTES = 4 * 1024**2

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"
_NO_OPEN_RECORD = 0
_MAX_ATTEMPTS = 10


def has_odd_quotes() -> Column:
    return F.expr(
        f"(octet_length({RECORD_COLUMN}) - octet_length(replace({RECORD_COLUMN}, '\"'))) % 2 = 1"
    )


def read_records(
    scan: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Assemble records from the lines in a file scan's ``value`` column, apply ``transform`` and materialize them.

    Each record has its text in ``csv_line``, its ``file``, its 1-based starting ``line``, that line's other columns,
    and ``split`` and ``nth_in_split`` for use with ``compute_split_offsets``. ``transform`` must preserve all rows
    and all columns except the text.

    A logical file may be stored as several part files, which are concatenated in name order. In that case, either
    ``scan`` has a ``file`` column or ``parts`` maps each ``path`` to its ``file``. Otherwise ``file`` is the path.
    """
    metadata_columns = {
        "path": "_metadata.file_path",
        "_block": "_metadata.file_block_start",
    }
    lines = scan.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in metadata_columns.items())
    )
    lines = lines.withColumnRenamed("value", RECORD_COLUMN).withColumns(
        {"_id": F.monotonically_increasing_id(), "_flips": has_odd_quotes()}
    )
    split_key = [*metadata_columns, *(["file"] if "file" in scan.columns else [])]
    for _ in range(_MAX_ATTEMPTS):
        splits = materialize(_compute_split_states(lines, split_key, parts))
        n_splits, has_quote_toggles = splits.agg(
            F.count("*"), F.bool_or("_has_flips")
        ).first()
        numbered_lines = _numbered(
            lines, splits.drop("_has_flips"), split_key, n_splits
        ).drop(*metadata_columns)
        merged_records = (
            _merge_lines_within_splits(numbered_lines)
            if has_quote_toggles
            else _to_single_line_records(numbered_lines)
        )
        materialized_records = materialize(transform(merged_records))
        unresolved_records = materialized_records.filter(
            "_piece IS NOT NULL OR split IS NULL"
        )
        n_fragments, n_unmatched = unresolved_records.agg(
            F.count("_piece"), F.count_if(F.isnull("split"))
        ).first()
        # Spark splits small inputs by core count, so adding or losing executors can shift boundaries between passes.
        if not n_unmatched:
            break
    else:
        raise RuntimeError(
            "the files, or the way in which Spark splits them, keep changing while they are read"
        )
    complete_records = materialized_records.filter("_piece IS NULL").drop("_piece")
    if not n_fragments:
        return complete_records
    fragments = unresolved_records.select(*merged_records.drop(RECORD_COLUMN).columns)
    return complete_records.unionByName(materialize(transform(_gathered(fragments))))


def compute_split_offsets(
    records: DataFrame, files: DataFrame, group_column: str
) -> DataFrame:
    """Return each ``split`` of ``files`` with the file's columns and its record offset within ``group_column``.

    The offset is in ``before``. Adding ``nth_in_split`` numbers a group's records by file and line without sorting them.
    """
    split_counts = records.groupBy("file", "split").count().join(files, "file")
    offset = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("file", "split")
    ) - F.col("count")
    splits = materialize(split_counts.withColumn("before", offset).drop("count"))
    return (
        F.broadcast(splits)
        if is_small(splits) or splits.count() <= MAX_BROADCAST_SPLITS
        else splits
    )


def _compute_split_states(
    lines: DataFrame, key: list[str], parts: DataFrame | None
) -> DataFrame:
    """Compute each split's first line number (``split``) and the starting line of any record still open there."""
    split_stats = lines.groupBy(*key).agg(
        F.min("_id").alias("_first_id"),
        F.count("*").alias("_size"),
        F.count_if("_flips").alias("n_flips"),
        F.max(F.when(F.col("_flips"), F.col("_id"))).alias("last_flip"),
    )
    if "file" not in key:
        split_stats = (
            split_stats.withColumn("file", F.col("path"))
            if parts is None
            else split_stats.join(parts, "path")
        )
    file_window = Window.partitionBy("file").orderBy(
        F.length("path"), "path", "_block"
    )  # Sort part 9 before part 10
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_in_quotes = F.sum("n_flips").over(preceding_window) % 2 == 1
    open_record_line = F.when(
        starts_in_quotes,
        F.max(F.expr("split + (last_flip - _first_id)")).over(preceding_window),
    ).otherwise(_NO_OPEN_RECORD)
    return split_stats.withColumn(
        "split", F.zeroifnull(F.sum("_size").over(preceding_window)) + 1
    ).select(
        *dict.fromkeys([*key, "file"]),
        "split",
        "_first_id",
        "_size",
        open_record_line.alias("_opened_at"),
        F.expr("n_flips > 0 AS _has_flips"),
    )


def _numbered(
    lines: DataFrame, splits: DataFrame, key: list[str], n_splits: int
) -> DataFrame:
    """Add line numbers, keeping each split's lines contiguous and in order.

    ``split`` is null for lines that do not match the split boundaries seen in the first pass.
    """
    if n_splits <= MAX_BROADCAST_SPLITS:
        lines_with_splits = lines.join(F.broadcast(splits), key, "left")
    else:
        lines_with_splits = (
            lines.join(splits, key, "left")
            .repartition(*key)
            .sortWithinPartitions("_id")
        )
    split = F.expr("IF(_id - _first_id BETWEEN 0 AND _size - 1, split, NULL)")
    return lines_with_splits.withColumns(
        {"split": split, "line": split + F.expr("_id - _first_id")}
    ).drop("_id", "_first_id", "_size")


def _to_single_line_records(numbered_lines: DataFrame) -> DataFrame:
    null_fragment = F.lit(None).cast(
        "struct<line: bigint, text: string, is_last: boolean>"
    )
    new_columns = {"nth_in_split": F.expr("line - split + 1"), "_piece": null_fragment}
    return numbered_lines.drop("_flips", "_opened_at").withColumns(new_columns)


def _merge_lines_within_splits(numbered_lines: DataFrame) -> DataFrame:
    """Merge lines into records within each split.

    Partial records have empty text, their fragment in ``_piece``, and the record's starting line number in ``line``.
    """
    schema = _to_single_line_records(numbered_lines).schema
    max_buffer_bytes = MAX_HELD_BYTES

    def add_record_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Tag each line with its record's ``opening`` line, ``nth_in_split``, and whether it ``is_open`` afterwards."""
        was_open = last_start_line = n_records = 0
        for batch in filter(len, batches):
            line, split, open_record_line = (
                batch[name].fill_null(0).to_numpy()
                for name in ("line", "split", "_opened_at")
            )
            row_indexes, is_split_start = np.arange(len(batch)), line == split
            split_start_index = np.maximum.accumulate(row_indexes * is_split_start)

            def cumsum_by_split(
                values: np.ndarray, initial: np.ndarray | int, carry: int
            ) -> np.ndarray:
                totals = np.cumsum(values)
                return (
                    totals
                    + (np.where(is_split_start, initial, carry) - totals + values)[
                        split_start_index
                    ]
                )

            quote_toggles = batch["_flips"].to_numpy(zero_copy_only=False)
            is_open = (
                cumsum_by_split(
                    quote_toggles, open_record_line != _NO_OPEN_RECORD, was_open
                )
                % 2
                == 1
            )
            is_record_start = is_open == quote_toggles
            record_number = cumsum_by_split(is_record_start, 0, n_records)
            is_segment_start = is_record_start | is_split_start
            segment_start_index = np.maximum.accumulate(row_indexes * is_segment_start)
            start_line = np.select(
                [is_record_start, is_split_start],
                [line, open_record_line],
                last_start_line,
            )[segment_start_index]
            was_open = int(is_open[-1])
            last_start_line = start_line[-1]
            n_records = record_number[-1]
            state_columns = {
                "opening": start_line,
                "nth_in_split": record_number,
                "is_open": is_open,
                "leads": is_segment_start,
            }
            yield pa.table(dict(zip(batch.column_names, batch.columns)) | state_columns)

    def concat_lines(lines: pa.Table, offsets: np.ndarray) -> pa.RecordBatch:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines[RECORD_COLUMN].combine_chunks()),
            "\n",
        )
        (first_lines,) = (
            lines.drop_columns(RECORD_COLUMN)
            .take(offsets[:-1])
            .combine_chunks()
            .to_batches()
        )
        is_last = pc.invert(lines["is_open"].take(offsets[1:] - 1)).combine_chunks()
        is_complete = pc.and_(
            is_last, pc.equal(first_lines["line"].fill_null(0), first_lines["opening"])
        )
        fragment_arrays = [
            first_lines["line"],
            pc.if_else(is_complete, "", texts),
            is_last,
        ]
        columns = dict(zip(first_lines.column_names, first_lines.columns)) | {
            RECORD_COLUMN: pc.if_else(is_complete, texts, ""),
            "line": first_lines["opening"],
            "_piece": pa.StructArray.from_arrays(
                fragment_arrays, ["line", "text", "is_last"], mask=is_complete
            ),
        }
        return pa.record_batch({name: columns[name] for name in schema.names})

    def merge_continuation_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in add_record_state(batches):
            lines, buffer = pa.concat_tables([*buffer, batch]), []
            offsets = np.union1d(
                np.flatnonzero(lines["leads"].to_numpy()), [0, len(lines)]
            )
            last_segment = lines.slice(offsets[-2])
            if (
                last_segment["is_open"][-1].as_py()
                and last_segment.nbytes <= max_buffer_bytes
            ):
                buffer, offsets = [last_segment], offsets[:-1]
            if len(offsets) > 1:
                yield concat_lines(lines, offsets)
        yield from (concat_lines(lines, np.array([0, len(lines)])) for lines in buffer)

    return numbered_lines.mapInArrow(merge_continuation_lines, schema.toNullable())


def _gathered(pieces: DataFrame) -> DataFrame:
    """Reassemble records from fragments. Malformed records are truncated to their first line, not shuffled in full."""
    record_key = ["file", "line"]
    is_first = F.expr("_piece.line = line")
    quoted_text = F.concat(
        F.when(is_first, "").otherwise('"'),
        "_piece.text",
        F.expr("""IF(_piece.is_last, '', '"')"""),
    )
    # Join the validation result per fragment rather than per record, so an unmatched quote cannot skew the join.
    pieces = pieces.withColumn("_at", F.col("_piece.line"))
    record_window = Window.partitionBy(*record_key)
    fragment_checks = pieces.select(
        *record_key,
        "_at",
        "_piece.is_last",
        quoted_text.rlike(_VALID_QUOTING_PATTERN).alias("is_sound"),
    )
    is_well_formed = F.bool_and("is_sound").over(record_window) & F.bool_or(
        "is_last"
    ).over(record_window)
    flagged_fragments = pieces.join(
        materialize(
            fragment_checks.select(*record_key, "_at", is_well_formed.alias("is_sound"))
        ),
        [*record_key, "_at"],
    )
    text = F.expr(
        "IF(is_sound, _piece.text, substring_index(_piece.text, chr(10), 1)) AS text"
    )
    return (
        flagged_fragments.filter(F.col("is_sound") | is_first)
        .groupBy(*record_key)
        .agg(
            F.min_by(
                F.struct(*pieces.drop("_piece", "_at").columns), "_piece.line"
            ).alias("opening"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("_piece.line", text)))["text"],
                "\n",
            ).alias(RECORD_COLUMN),
        )
        .select("opening.*", RECORD_COLUMN)
    )
