"""Streaming alerts for acute visits and drug interactions, emitted as records arrive.

A late fill can interact with any earlier one, so all fills must be retained. Keyed state would put
a patient's full history in a single task, so the history is stored in a Parquet table instead.
Each micro-batch runs the batch operators on the subset relevant to its new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dosewatch.analyses.drugs import with_drug_class
from dosewatch.analyses.exposure import compute_medication_burden
from dosewatch.analyses.interactions import FILL_COLUMNS, find_interacting_pairs
from dosewatch.functions.clinical import is_acute
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize
from dosewatch.streaming.history import HistoryTable, StaticTable, filter_by_batch_keys
from dosewatch.streaming.runner import AVAILABLE_NOW, MicroBatchConfig, publish_batches

_ALERTS_TABLE = "alerts"
_FILL_SCHEMA = "id bigint, patient_id string, drug_class string, start timestamp_ntz, stop timestamp_ntz"
_BURDEN_SCHEMA = (
    "encounter_id string, patient_id string, encounterclass string, encounter_start timestamp_ntz, "
    "concurrent_medication_count bigint, severity string"
)
_INTERACTION_SCHEMA = (
    "rule_id bigint, medication_id_a bigint, medication_id_b bigint, patient_id string, "
    "interaction_risk string"
)


def alert_on_acute_visits(
    encounters: DataFrame,
    medications: DataFrame,
    patients: DataFrame,
    target: Releases,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the medication burden of each acute visit in the `encounters` stream."""
    fill_periods = medications.select(
        "id", "patient_id", "encounter_id", "start", "stop"
    )
    fill_lookup = StaticTable(fill_periods, "stop")
    patient_lookup = StaticTable(patients.selectExpr("id AS patient_id"))

    def process_batch(batch_df: DataFrame, release: Folder) -> None:
        visits = materialize(batch_df)
        fills = materialize(
            filter_by_batch_keys(
                fill_lookup.near(visits, since="start"), visits, ["patient_id"]
            )
        )
        known_patients = patient_lookup.near(visits).toDF("id")
        release.write(
            _ALERTS_TABLE, compute_medication_burden(visits, fills, known_patients)
        )

    acute_visits = encounters.filter(is_acute()).select(
        "id", "patient_id", "encounterclass", "start"
    )
    return publish_batches(acute_visits, target, process_batch, batch_config)


def read_visit_alerts(target: Releases) -> DataFrame:
    """Read all published acute visit alerts."""
    return target.union(_ALERTS_TABLE, _BURDEN_SCHEMA)


def alert_on_interactions(
    medications: DataFrame,
    drug_keywords: DataFrame,
    rules: DataFrame,
    target: Releases,
    batch_config: MicroBatchConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each interacting pair in the `medications` stream when its second fill arrives."""
    fill_history = HistoryTable(target, "fills", _FILL_SCHEMA, "stop")

    def process_batch(batch_df: DataFrame, release: Folder) -> None:
        new_fills = materialize(
            with_drug_class(batch_df, drug_keywords).select(*FILL_COLUMNS)
        )
        existing_fills = materialize(
            filter_by_batch_keys(
                fill_history.near(new_fills, since="start"), new_fills, ["patient_id"]
            )
        )
        fill_history.append(new_fills, release)
        # Two cases: the later-starting fill is new, or only the earlier-starting fill is new.
        pairs = find_interacting_pairs(
            new_fills.unionByName(existing_fills), new_fills, rules
        ).union(find_interacting_pairs(new_fills, existing_fills, rules))
        id_columns = ["a.id AS medication_id_a", "b.id AS medication_id_b"]
        release.write(
            _ALERTS_TABLE,
            pairs.selectExpr("rule_id", *id_columns, "patient_id", "interaction_risk"),
        )

    fills = medications.select("id", "patient_id", "description", "start", "stop")
    return publish_batches(fills, target, process_batch, batch_config)


def read_interaction_alerts(target: Releases) -> DataFrame:
    """Read all published drug interaction alerts."""
    return target.union(_ALERTS_TABLE, _INTERACTION_SCHEMA)
