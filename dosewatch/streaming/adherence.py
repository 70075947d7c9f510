"""Incremental adherence tracking for fills that may arrive out of order.

A late fill is ordered by event time, so it can close a gap or even remove a patient-drug pair.
Re-sorting a treatment's fills would mean sorting a shared patient record's full history in every
batch. Instead, fills are pre-aggregated into daily summaries. Each batch recomputes only the days
it affects, then classifies the treatment from its summaries, which the daily grain keeps few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dosewatch.analyses.adherence import (
    DEFAULT_POLICY,
    FILL_ORDER,
    ADHERENCE_SCHEMA,
    ADHERENCE_KEYS,
    AdherencePolicy,
    classify_adherence,
)
from dosewatch.functions.clinical import gap_days
from dosewatch.functions.sql import exprs
from dosewatch.operators.ordered import with_running_aggregates, previous_value
from dosewatch.sources.folder import Folder
from dosewatch.sources.patched import PatchedTable
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize
from dosewatch.streaming.history import HistoryTable, filter_by_batch_keys
from dosewatch.streaming.runner import AVAILABLE_NOW, MicroBatchConfig, publish_batches

_DAY_KEYS = [*ADHERENCE_KEYS, "day"]
_DAY_SCHEMA = "patient_id string, code string, day date, description string"
_FILL_SCHEMA = "start timestamp_ntz, id bigint, stop timestamp_ntz"
_SUMMARY_SCHEMA = (
    "summary struct<day_fills bigint, gaps bigint, worst_gap int, "
    f"first struct<start timestamp_ntz, id bigint>, last struct<{_FILL_SCHEMA}>>"
)


def track_adherence(
    medications: DataFrame,
    patients: DataFrame,
    target: Releases,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Recompute adherence for each treatment with a new fill in the `medications` stream."""
    fill_history = HistoryTable(
        target, "fills", f"{_DAY_SCHEMA}, {_FILL_SCHEMA}", "day"
    )
    summary_history = HistoryTable(
        target,
        "day_summaries",
        f"{_DAY_SCHEMA}, {_SUMMARY_SCHEMA}",
        "day",
        _get_latest_summaries,
    )

    def process_batch(batch_df: DataFrame, release: Folder) -> None:
        new_fills = materialize(batch_df)
        same_day_fills = materialize(
            filter_by_batch_keys(
                fill_history.near(new_fills, since="day"), new_fills, _DAY_KEYS
            )
        )
        new_summaries = materialize(
            _summarise_days(new_fills.unionByName(same_day_fills))
        )
        fill_history.append(new_fills, release)
        summary_history.append(new_summaries, release)
        existing_summaries = filter_by_batch_keys(
            summary_history.near(new_fills), new_fills, ADHERENCE_KEYS
        )
        adherence_df = classify_adherence(
            _compute_daily_gaps(new_summaries.unionByName(existing_summaries)),
            patients,
            policy,
        )
        _open_status_table(target).update(
            new_fills.select(*ADHERENCE_KEYS).distinct(), adherence_df, release
        )

    fills = policy.fills_in_scope(medications).selectExpr(
        "id", *ADHERENCE_KEYS, "description", "start", "stop", "date(start) AS day"
    )
    return publish_batches(fills, target, process_batch, batch_config)


def read_current_adherence(target: Releases) -> DataFrame:
    """Read the adherence status of each patient-drug pair as of the latest batch."""
    return _open_status_table(target).read()


def _open_status_table(target: Releases) -> PatchedTable:
    return PatchedTable(target, ADHERENCE_SCHEMA, ADHERENCE_KEYS)


def _summarise_days(fills: DataFrame) -> DataFrame:
    """Aggregate same-day gaps and the first and last fill by treatment, day and description.

    The day's fill count is the first struct field, so `max(summary)` selects the latest version.
    """
    gap_sql = gap_days("previous_stop", "start")
    day_fills_sql = (
        f"sum(fills) OVER (PARTITION BY {', '.join(_DAY_KEYS)}) AS day_fills"
    )
    return (
        with_running_aggregates(
            fills, _DAY_KEYS, FILL_ORDER, previous_stop=previous_value("stop")
        )
        .groupBy(*_DAY_KEYS, "description")
        .agg(
            *exprs(
                "count(*) AS fills",
                f"count({gap_sql}) AS gaps",
                f"max({gap_sql}) AS worst_gap",
                "min(struct(start, id)) AS first",
                "max(struct(start, id, stop)) AS last",
            )
        )
        .selectExpr(
            *_DAY_KEYS,
            "description",
            f"struct({day_fills_sql}, gaps, worst_gap, first, last) AS summary",
        )
    )


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*_DAY_KEYS, "description").agg(
        *exprs("max(summary) AS summary")
    )


def _compute_daily_gaps(summaries: DataFrame) -> DataFrame:
    """Return gap statistics from the latest summaries, adding the gap before each day's first fill."""
    latest_summaries = _get_latest_summaries(summaries)
    prior_days_frame = "ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_previous_fill = latest_summaries.select("*", "summary.*").selectExpr(
        "*",
        f"max(last) OVER (PARTITION BY {', '.join(ADHERENCE_KEYS)} {prior_days_frame}) AS fill_before",
        f"lag(day) OVER (PARTITION BY {', '.join(ADHERENCE_KEYS)} ORDER BY day, first) < day AS opens_day",
    )
    preceding_gap_sql = f"IF(opens_day, {gap_days('fill_before.stop', 'day')}, NULL)"
    return with_previous_fill.selectExpr(
        *ADHERENCE_KEYS,
        "description",
        f"gaps + int({preceding_gap_sql} IS NOT NULL) AS gaps",
        f"greatest(worst_gap, {preceding_gap_sql}) AS worst_gap",
    )
