"""The export columns to load and their CSV header names."""

from __future__ import annotations

from dataclasses import replace

from dosewatch.schema import SERIAL, TABLES, Field, Table

# Header names for key columns. All other headers are the upper-cased column name.
KEY_HEADERS = {"id": "Id", "patient_id": "PATIENT", "encounter_id": "ENCOUNTER"}
# A reading is exported as one mixed-type VALUE column, with a TYPE column as the discriminator.
SPLIT_VALUE_COLUMNS = ("value_numeric", "value_text")
_TAGGED_VALUE_FIELDS = (Field("VALUE"), Field("TYPE"))


def get_header_name(field: Field) -> str:
    return KEY_HEADERS.get(field.name, field.name.upper())


def get_required_columns(table: Table) -> list[Field]:
    """Return the fields required in a table's CSV file, renamed to their header names."""
    mapped_fields = [
        replace(field, name=get_header_name(field))
        for field in table.fields
        if field.type != SERIAL and field.name not in SPLIT_VALUE_COLUMNS
    ]
    return (
        [*mapped_fields, *_TAGGED_VALUE_FIELDS]
        if "value_text" in table.columns
        else mapped_fields
    )


LOADED_HEADERS = sorted(
    {field.name for t in TABLES.values() for field in get_required_columns(t)}
)
