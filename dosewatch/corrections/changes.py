"""Change data capture (CDC) logic for the medications table.

Messages may be duplicated, late or out of order. A change is valid if it is a delete, or an upsert
with every required column. The latest valid change per medication takes precedence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from dosewatch.operators.joins import union_all
from dosewatch.operators.ordered import (
    with_running_aggregates,
    with_row_number,
    previous_value,
)
from dosewatch.schema import CHANGE_FEEDS, MEDICATIONS
from dosewatch.sources.folder import Folder
from dosewatch.sources.scratch import materialize, materialize_with_size

VALUE_COLUMNS = MEDICATIONS.columns[1:]
CHANGE_ORDER = ["changed_at", "change_id"]
# A state is a table row plus the change that produced it. Deleted rows are kept as tombstones.
STATE_SCHEMA = (
    f"{MEDICATIONS.schema}, changed_at timestamp_ntz, change_id bigint, deleted boolean"
)

# The latest change per medication already applied to a release's medications or results.
APPLIED_CHANGES_TABLE = "applied_changes"

_IS_COMPLETE = " AND ".join(
    f"{f.name} IS NOT NULL" for f in MEDICATIONS.fields[1:] if f.required
)
_IS_VALID_CHANGE = f"(op = 'delete' OR (op = 'upsert' AND {_IS_COMPLETE}))"


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid changes with their rejection `reason`."""
    reason_expr = "IF(op = 'upsert', 'missing_required_value', 'unknown_op') AS reason"
    return (
        changes.filter(f"NOT {_IS_VALID_CHANGE}")
        .distinct()
        .selectExpr("*", reason_expr)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each medication that has a valid change in the feed."""
    return get_latest_states(_changes_to_states(changes))


def get_latest_states(
    states: DataFrame, order_cols: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest state for each id. Each task keeps one row per id before the shuffle."""
    window = "PARTITION BY id ORDER BY " + ", ".join(
        f"{column} DESC" for column in order_cols
    )
    ranked = states.selectExpr("*", f"row_number() OVER ({window}) AS recency")
    return ranked.filter("recency = 1").drop("recency")


def build_initial_states(medications: DataFrame) -> DataFrame:
    """Convert the stored rows to initial states that sort before every change."""
    return medications.selectExpr(
        *MEDICATIONS.columns,
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )


def get_current_rows(states: DataFrame) -> DataFrame:
    """Convert one state per id to medication rows with `last_change_id`, dropping tombstones."""
    live_states = states.filter("NOT deleted")
    return live_states.selectExpr(*MEDICATIONS.columns, "change_id AS last_change_id")


def merge_states(medications: DataFrame, states: DataFrame) -> DataFrame:
    """Merge `states` into the table by id. The table is not shuffled when `states` is small."""
    unchanged = medications.join(
        materialize_with_size(states.select("id")).for_join(), "id", "left_anti"
    )
    return get_current_rows(build_initial_states(unchanged).unionByName(states))


def apply_feeds(
    tables: Folder, feeds: Mapping[str, DataFrame], release: Folder
) -> DataFrame:
    """Write the corrected medications and the rejected changes, and return the corrected table.

    The latest changes, including deletes, are also persisted and ranked against every later feed.
    Applying feeds is therefore order-independent and idempotent.
    """
    candidates = (
        [tables[APPLIED_CHANGES_TABLE]] if APPLIED_CHANGES_TABLE in tables else []
    )
    rejected = []
    for name, feed in feeds.items():
        candidates.append(
            _changes_to_states(feed).selectExpr(
                "*", f"{CHANGE_FEEDS.index(name)} AS precedence"
            )
        )
        rejected.append(rejected_changes(feed).selectExpr("*", f"'{name}' AS feed"))
    release.write("rejected_changes", union_all(rejected))
    latest = release.write(
        APPLIED_CHANGES_TABLE,
        get_latest_states(union_all(candidates), [*CHANGE_ORDER, "precedence"]),
    )
    return release.write(
        "medications", merge_states(tables["medications"], latest.drop("precedence"))
    )


def build_version_history(medications: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 medication history, with each version valid until the next change."""
    change_states = materialize(_changes_to_states(changes).distinct())
    initial_states = build_initial_states(medications)
    changed_ids = materialize_with_size(
        change_states.select("id").distinct()
    ).for_join()
    history = materialize(
        union_all([initial_states.join(changed_ids, "id", "left_semi"), change_states])
    )
    # Initial states have a null `changed_at`, which sorts before every change.
    with_valid_to = with_running_aggregates(
        history,
        ["id"],
        CHANGE_ORDER,
        descending=True,
        valid_to=previous_value("changed_at"),
    )
    versions = with_row_number(
        materialize(with_valid_to.filter("NOT deleted")),
        ["id"],
        CHANGE_ORDER,
        "earlier",
    )
    return union_all(
        [versions, initial_states.join(changed_ids, "id", "left_anti")]
    ).selectExpr(
        "id AS medication_id",
        "int(zeroifnull(earlier) + 1) AS version",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        *VALUE_COLUMNS,
    )


def _changes_to_states(changes: DataFrame) -> DataFrame:
    return changes.filter(_IS_VALID_CHANGE).selectExpr(
        "medication_id AS id", *VALUE_COLUMNS, *CHANGE_ORDER, "op = 'delete' AS deleted"
    )
