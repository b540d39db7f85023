"""All-or-nothing validation: reject an entire change if any row is invalid."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from wardloom.operators.validation import split_valid_and_rejected
from wardloom.sources.database import Change, Snapshot

log = logging.getLogger(__name__)


def reject_if_invalid(
    snapshot: Snapshot, change: Change, validated_df: DataFrame, error_table: str
) -> Change:
    """Return ``change`` if no row in ``validated_df`` has a rejection ``reason``; otherwise return a refusal.

    A refusal writes the invalid rows to ``error_table``. The run can then be retried with the same run id, and a
    successful run clears that table.
    """
    _, rejected_df = split_valid_and_rejected(validated_df)
    if rejected_df.isEmpty():
        has_stale_errors = (
            error_table in snapshot.manifest.tables
            and snapshot.stored(error_table).folders
        )
        return (
            change | Change(clear=[snapshot.described(error_table)])
            if has_stale_errors
            else change
        )
    log.warning(
        "The change was refused; the rows at fault are in table %s", error_table
    )
    return Change(replace={error_table: rejected_df}, refusal=True)
