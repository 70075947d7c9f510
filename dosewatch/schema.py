"""Schemas for the seven health-record tables and their auxiliary inputs.

One declaration per column drives the Parquet schema, the CSV loader, the constraint checks and
the database DDL, so they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
NUMBER = "double"
INTEGER = "int"
MONEY = "decimal(10,2)"
SERIAL = "bigint"

ID_LENGTH = 36


@dataclass(frozen=True)
class Field:
    """A column definition.

    `limit` is the maximum string length in characters. For a foreign key, `parent` names the table
    whose `id` it references.
    """

    name: str
    type: str = TEXT
    limit: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. Its first field, `id`, is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def file_name(self) -> str:
        """The name of this table's file in a CSV export."""
        return f"{self.name}.csv"

    @property
    def numbered(self) -> bool:
        """Whether the loader generates surrogate keys because the export has no ids."""
        return self.fields[0].type == SERIAL

    @property
    def event_time(self) -> str | None:
        """The name of the event-time column, or None if the table has none."""
        return next((name for name in ("start", "date") if name in self.columns), None)


_SOURCE_ID = Field("id", limit=ID_LENGTH, required=True)
_SERIAL_ID = Field("id", SERIAL, required=True)
_PATIENT_ID = Field("patient_id", limit=ID_LENGTH, required=True, parent="patients")
_ENCOUNTER_ID = Field(
    "encounter_id", limit=ID_LENGTH, required=True, parent="encounters"
)
_CODE = Field("code", limit=20, required=True)

PATIENTS = Table(
    "patients",
    (
        _SOURCE_ID,
        Field("birthdate", DATE, required=True),
        Field("deathdate", DATE),
        Field("marital", limit=1),
        Field("race", limit=20, required=True),
        Field("ethnicity", limit=20, required=True),
        Field("gender", limit=1, required=True),
        Field("city", limit=100),
        Field("state", limit=100),
        Field("county", limit=100),
        Field("zip", limit=10),
        Field("lat", NUMBER),
        Field("lon", NUMBER),
        Field("healthcare_expenses", MONEY),
        Field("healthcare_coverage", MONEY),
        Field("income", MONEY),
    ),
)

ENCOUNTERS = Table(
    "encounters",
    (
        _SOURCE_ID,
        _PATIENT_ID,
        Field("start", TIMESTAMP, required=True),
        Field("stop", TIMESTAMP),
        Field("encounterclass", limit=20, required=True),
        Field("description"),
        Field("reasondescription"),
    ),
)

CONDITIONS = Table(
    "conditions",
    (
        _SERIAL_ID,
        _PATIENT_ID,
        _ENCOUNTER_ID,
        Field("start", DATE, required=True),
        Field("stop", DATE),
        _CODE,
        Field("description", limit=100, required=True),
    ),
)

MEDICATIONS = Table(
    "medications",
    (
        _SERIAL_ID,
        _PATIENT_ID,
        _ENCOUNTER_ID,
        _CODE,
        Field("description", required=True),
        Field("start", TIMESTAMP, required=True),
        Field("stop", TIMESTAMP),
        Field("dispenses", INTEGER),
        Field("reasoncode", limit=20),
        Field("reasondescription"),
    ),
)

OBSERVATIONS = Table(
    "observations",
    (
        _SERIAL_ID,
        _PATIENT_ID,
        Field("encounter_id", limit=ID_LENGTH, parent="encounters"),
        Field("date", TIMESTAMP, required=True),
        Field("category", limit=20),
        _CODE,
        Field("description", required=True),
        Field("value_numeric", NUMBER),
        Field("value_text"),
        Field("units", limit=20),
    ),
)

CAREPLANS = Table(
    "careplans",
    (
        _SOURCE_ID,
        _PATIENT_ID,
        _ENCOUNTER_ID,
        Field("start", DATE, required=True),
        Field("stop", DATE),
        Field("description", limit=100, required=True),
        Field("reasondescription", limit=100),
    ),
)

ALLERGIES = Table(
    "allergies",
    (
        _SERIAL_ID,
        _PATIENT_ID,
        _ENCOUNTER_ID,
        Field("start", DATE, required=True),
        Field("stop", DATE),
        _CODE,
        Field("description", required=True),
        Field("type", limit=20),
        Field("category", limit=20),
        Field("reaction1", limit=20),
        Field("description1"),
        Field("severity1", limit=20),
        Field("reaction2", limit=20),
        Field("description2"),
        Field("severity2", limit=20),
    ),
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = {
    table.name: table
    for table in (
        PATIENTS,
        ENCOUNTERS,
        CONDITIONS,
        MEDICATIONS,
        OBSERVATIONS,
        CAREPLANS,
        ALLERGIES,
    )
}

# Change feeds with corrections. If two changes tie on time and id, the feed listed later wins.
CHANGE_FEEDS = ("medication_changes", "manual_changes")
_FEED_SCHEMA = (
    "change_id bigint, medication_id bigint, op string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{field.name} {field.type}" for field in MEDICATIONS.fields[1:])
)

SCHEMAS = {
    **{name: table.schema for name, table in TABLES.items()},
    **dict.fromkeys(CHANGE_FEEDS, _FEED_SCHEMA),
    "export_lines": "delivery_id bigint, file_name string, line_no bigint, line_text string",
    "outside_encounters": (
        "id bigint, patient_id string, start timestamp_ntz, stop timestamp_ntz, "
        "encounterclass string, reasondescription string"
    ),
    "drug_keywords": "priority bigint, keyword string, drug_class string",
    "drug_classes": "drug_class string, parent_class string, allowed_gap_days int",
    "interaction_rules": "rule_id bigint, class_a string, class_b string, interaction_risk string",
}
