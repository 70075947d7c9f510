"""Incrementally refresh stored adherence results, recomputing only patients affected by corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewatch.analyses.adherence import (
    DEFAULT_POLICY,
    ADHERENCE_SCHEMA,
    AdherencePolicy,
    compute_adherence_pairs,
)
from dosewatch.corrections.changes import (
    APPLIED_CHANGES_TABLE,
    merge_states,
    get_latest_states,
    get_latest_changes,
)
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.sources.patched import PatchedTable
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import materialize, materialize_with_size


def get_adherence_table(target: Releases) -> PatchedTable:
    """Return the adherence table stored under `target`, with updates keyed by patient."""
    return PatchedTable(target, ADHERENCE_SCHEMA, ["patient_id"])


def store_adherence(
    medications: DataFrame,
    patients: DataFrame,
    target: Releases,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> None:
    """Compute and store adherence results for the uncorrected medications table."""
    with target.draft() as release:
        get_adherence_table(target).create(
            compute_adherence_pairs(medications, patients, policy), release
        )


def refresh_adherence(
    medications: DataFrame,
    changes: DataFrame,
    patients: DataFrame,
    target: Releases,
    policy: AdherencePolicy = DEFAULT_POLICY,
) -> None:
    """Update the stored results from `changes`, which may replay or continue an earlier feed.

    `medications` is the uncorrected table the results were originally computed from. No release is
    published if there are no new changes.
    """
    latest_changes = get_latest_changes(changes)
    last_release = target.latest()
    applied = (
        last_release[APPLIED_CHANGES_TABLE]
        if APPLIED_CHANGES_TABLE in last_release
        else latest_changes.filter("false")
    )
    latest_states = materialize(get_latest_states(applied.unionByName(latest_changes)))
    changed_ids = materialize_with_size(
        latest_states.join(applied, ["id", "change_id"], "left_anti").select("id")
    )
    if not changed_ids.count:
        return
    with target.draft() as release:
        # A fill can be reassigned, so recompute both its previous and its current patient.
        fill_patients = union_all(
            df.select("id", "patient_id")
            for df in (medications, applied, latest_states)
        )
        patient_ids = fill_patients.join(
            changed_ids.for_join(), "id", "left_semi"
        ).select("patient_id")
        affected_patients = materialize(patient_ids.dropna().distinct())
        corrected = merge_states(medications, latest_states)
        fills = lookup_join(corrected, affected_patients, ["patient_id"], "left_semi")
        get_adherence_table(target).update(
            affected_patients, compute_adherence_pairs(fills, patients, policy), release
        )
        release.write(APPLIED_CHANGES_TABLE, latest_states)
