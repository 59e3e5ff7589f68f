"""Apply single or batched temperature corrections to a versioned table, and withdraw batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from rimelake.functions.dates import DateLike, parse_date
from rimelake.functions.numbers import checked_add
from rimelake.operators.joins import lookup_join, prefilter
from rimelake.sources.scratch import materialize
from rimelake.sources.snapshots import Snapshot, UnknownSnapshot
from rimelake.sources.versioned import (
    TableChange,
    FileSplit,
    VersionedTable,
    build_restore_change,
)
from rimelake.weather.cold import EXTREME_COLD_THRESHOLD
from rimelake.weather.daily import (
    STATION_DAY,
    is_station,
    aggregate_by_station_day,
    station_day_bitmap,
    with_text_ids,
)

# Keys in a snapshot's progress metadata that list batch numbers.
APPLIED = "applied_batches"
WITHDRAWN = "withdrawn_batches"
# Progress key recording a version and the batches whose rows are isolated in its last folder.
ISOLATED_OPERATION = "set_apart"
# Operations that can be rolled back without data loss, provided the batches are replayed.
REPLAYABLE_OPERATIONS = {"correct", "withdraw", "rollback", "compact"}


def correct_station_day(
    table: VersionedTable, station_id: str, date: DateLike, delta: int
) -> Snapshot:
    """Add ``delta`` to the temperature of every row for the given station and date."""
    corrected = checked_add("tempAvg", lit(delta))
    condition = is_station(station_id) & (col("date") == parse_date(date))
    return table.update({"tempAvg": corrected}, condition)


def compute_net_deltas(corrections: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate corrections and sum ``delta`` per station-day and any ``extra_keys``."""
    keys = [*extra_keys, *STATION_DAY]
    deduplicated = corrections.select("correction_id", "delta", *keys).distinct()
    return deduplicated.groupBy(keys).agg(F.sum("delta").alias("delta"))


def apply_batches(
    table: VersionedTable,
    corrections: DataFrame,
    *,
    stop_after: int | None = None,
    together: bool = False,
    base: Snapshot | None = None,
) -> dict[int, Snapshot]:
    """Apply pending batches and return the resulting snapshot for each.

    Batches are committed in ascending order, one snapshot each, or all in one with ``together``.
    Batch numbers are committed atomically with the data, so each batch is applied exactly once,
    even with restarts or concurrent writers. ``stop_after`` caps the batches applied by this call.
    ``base`` is the snapshot that the caller started from, by default the current one.
    """
    base = base or table.snapshot()
    deltas = materialize(compute_net_deltas(corrections, "batch_no"), "deltas")
    run = _CorrectionRun(table, deltas, base)
    selected_batches = sorted(run.pending)[:stop_after]
    snapshots = {}
    for batches in (
        [selected_batches] if together else [[batch] for batch in selected_batches]
    ):
        base = table.commit(partial(run.plan, batches), base=base)
        snapshots |= dict.fromkeys(batches, base)
    return snapshots


def withdraw_batch(
    table: VersionedTable, corrections: DataFrame, batch_no: int
) -> Snapshot:
    """Roll back to the snapshot before a batch and replay the later batches.

    The batch is marked as withdrawn even if it was never applied, so future runs skip it. An
    interrupted run can be resumed by running it again. Raises ``ValueError`` if the rollback would
    discard changes that can't be replayed.
    """

    def plan_withdrawal(base: Snapshot) -> TableChange | None:
        if batch_no in base.progress.get(WITHDRAWN, []):
            return None
        withdrawn = sorted([*base.progress.get(WITHDRAWN, []), batch_no])
        if batch_no not in base.progress.get(APPLIED, []):
            return TableChange(
                "withdraw", base.paths, progress={**base.progress, WITHDRAWN: withdrawn}
            )
        target = _find_snapshot_before(table, batch_no)
        to_replay = (
            set(base.progress[APPLIED]) - _get_processed_batches(target) - {batch_no}
        )
        if missing := to_replay - _collect_batch_numbers(corrections):
            raise ValueError(
                f"withdrawing would lose batch {min(missing)}, which was not given"
            )
        return build_restore_change(target, {**target.progress, WITHDRAWN: withdrawn})

    table.commit(plan_withdrawal)
    apply_batches(table, corrections)
    return table.snapshot()


def preview_corrections(observations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Dry-run each correction independently and report its ``outcome`` and ``rows_changed``.

    Applying a batch silently skips no-op corrections, although most of them are mistakes.
    """
    deduplicated = corrections.select(
        "correction_id", "batch_no", *STATION_DAY, "delta"
    ).distinct()
    candidates = prefilter(observations, corrections.select(STATION_DAY))
    daily_counts = aggregate_by_station_day(candidates, readings=count("tempAvg"))
    outcome = (
        when(isnull("station_id") | isnull("date") | isnull("delta"), "incomplete")
        .when(col("delta") == 0, "zero_delta")
        .when(isnull("readings"), "no_observation")
        .when(col("readings") == 0, "no_temperature")
        .otherwise("applies")
    )
    rows_changed = when(col("outcome") == "applies", col("readings")).otherwise(0)
    classified = lookup_join(deduplicated, daily_counts, STATION_DAY).withColumn(
        "outcome", outcome
    )
    return classified.withColumn("rows_changed", rows_changed).drop("readings")


def find_threshold_crossings(
    observations: DataFrame,
    corrections: DataFrame,
    threshold: int = EXTREME_COLD_THRESHOLD,
) -> DataFrame:
    """Find rows that corrections move across the threshold, leaving a cold table out of sync.

    ``drift`` is ``stale`` for a row that the table wrongly keeps and ``missing`` for one it lacks.
    """
    deltas = _filter_effective_deltas(compute_net_deltas(corrections))
    old = col("tempAvg")
    new = col("tempAvg") + col("delta")
    # Before the join, drop rows that even the most negative delta can't move across the threshold.
    upper_bound = deltas.select(threshold - least(F.min("delta"), lit(0))).scalar()
    joined = lookup_join(
        observations.filter(old <= upper_bound), deltas, STATION_DAY, "inner"
    )
    return with_text_ids(
        joined.filter((old <= threshold) != (new <= threshold))
    ).select(
        *STATION_DAY,
        old.alias("old_temp"),
        new.alias("new_temp"),
        when(old <= threshold, "stale").otherwise("missing").alias("drift"),
    )


class _CorrectionRun:
    """Plans successive batch commits without rewriting the whole archive for each one.

    Corrections are few but spread over nearly all files. The first commit therefore isolates the
    rows affected by any pending batch in its last folder, and records a checksum of each batch's
    station-days. Later commits, even after a restart, rewrite only that folder and skip the file
    search, unless another writer has committed in between or the batch has changed.
    """

    def __init__(
        self, table: VersionedTable, deltas: DataFrame, base: Snapshot
    ) -> None:
        deltas = deltas.filter(~col("batch_no").isin(*_get_processed_batches(base)))
        checksums = deltas.groupBy("batch_no").agg(
            bit_xor(xxhash64(*STATION_DAY, "delta"))
        )
        self.pending: dict[int, int] = dict(checksums.collect())
        self._table = table
        self._deltas = _filter_effective_deltas(deltas)

    def plan(self, batches: list[int], base: Snapshot) -> TableChange | None:
        """Build the change that applies the unprocessed ``batches``, or None if there are none."""
        if not (to_apply := sorted(set(batches) - _get_processed_batches(base))):
            return None
        progress = {
            **base.progress,
            APPLIED: [*base.progress.get(APPLIED, []), *to_apply],
        }
        marker = progress.pop(ISOLATED_OPERATION, None)
        is_isolated = marker == self._note(base.version, _get_processed_batches(base))
        if is_isolated:
            split = FileSplit(
                base.paths[:-1], self._table.scan(base.schema, base.paths[-1:])
            )
        else:
            keys = self._deltas.select(STATION_DAY)
            split = self._table.split_by_keys(base, keys, station_day_bitmap())
        if split.rows is None:
            return TableChange("correct", split.kept, progress=progress)

        current_delta = when(col("batch_no").isin(to_apply), col("delta")).otherwise(0)
        net_deltas = self._deltas.groupBy(STATION_DAY).agg(
            F.sum(current_delta).alias("delta")
        )
        df = lookup_join(split.rows, net_deltas, STATION_DAY, hot=split.hot)
        df = df.withColumn("tempAvg", checked_add("tempAvg", coalesce("delta", lit(0))))
        marker = self._note(
            base.version + 1, {*_get_processed_batches(base), *to_apply}
        )
        if marker["batches"]:
            progress[ISOLATED_OPERATION] = marker
        if is_isolated or not marker["batches"]:
            return TableChange("correct", split.kept, [df.drop("delta")], progress)
        flagged = df.withColumn("is_corrected", isnotnull("delta")).drop("delta")
        return TableChange(
            "correct", split.kept, [flagged], progress, apart="is_corrected"
        )

    def _note(self, version: int, processed: set[int]) -> dict:
        batches = {
            str(n): checksum
            for n, checksum in self.pending.items()
            if n not in processed
        }
        return {"version": version, "batches": batches}


def _filter_effective_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.dropna().filter(col("delta") != 0)


def _collect_batch_numbers(corrections: DataFrame) -> set[int]:
    return {row.batch_no for row in corrections.select("batch_no").distinct().collect()}


def _get_processed_batches(snapshot: Snapshot) -> set[int]:
    return {*snapshot.progress.get(APPLIED, []), *snapshot.progress.get(WITHDRAWN, [])}


def _find_snapshot_before(table: VersionedTable, batch_no: int) -> Snapshot:
    for snapshot in table.log.newest_first():
        if batch_no not in snapshot.progress.get(APPLIED, []):
            return snapshot
        if snapshot.operation not in REPLAYABLE_OPERATIONS:
            raise ValueError(
                f"withdrawing batch {batch_no} would lose the {snapshot.operation}"
                f" of version {snapshot.version}"
            )
    raise UnknownSnapshot(f"the state before batch {batch_no} has expired")
