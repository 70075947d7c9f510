"""Small test tables with a high density of edge cases.

All records are synthetic, and the export is deliberately corrupted. Timestamps come from a coarse
grid, so ties, adjacent intervals and gaps of exactly 30 days are common. The data is skewed: one
patient has a third of the events. Some patient IDs are missing from the patients table.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from dosewatch import schema
from dosewatch.ingest.records import get_required_columns

SHARED_ID = "shared"
PATIENT_IDS = [SHARED_ID, *(f"p{i}" for i in range(22)), "P0", "é", "😀", "ﬀ"]

PRODUCTS = [
    ("w", "Warfarin 5 MG Oral Tablet"),
    ("w", "WARFARIN 5 MG ORAL TABLET"),
    ("w2", " warfarin 5 mg oral tablet "),
    ("w2", "Warfarin 1 MG Oral  Tablet"),
    ("w3", "Warfarin 1 MG Oral  Tablet"),
    ("i", "Ibuprofen 200 MG Oral Tablet"),
    ("i", "Lisinopril mislabelled, 10 MG Oral Tablet"),
    ("n", "Naproxen 'extra' 1.5% Gel"),
    ("oa", "Oxycodone 5 MG / Aspirin 325 MG Oral Tablet"),
    ("l", "lisinopril 10 µG Oral Tablet"),
    ("d", "Diazepam Injection"),
    ("t", "Tramadol Oral Capsule"),
    ("v", "Verapamil Oral Tablet"),
    ("s", "Simvastatin Oral Tablet"),
    ("e", "ÉLIXIR oral_gel"),
    ("x", "Plain 125 oral gel"),
    ("y", "Unlisted Oral Tablet"),
]
KEYWORDS = [
    (1, "WARFARIN", "anticoagulant"),
    (2, "ibuprofen", "NSAID"),
    (3, "aspirin", "NSAID"),
    (4, "1.5%", "NSAID"),
    (5, "lisinopril", "ACE_inhibitor"),
    (6, "pril", "other_pril"),
    (7, "oxycodone", "opioid"),
    (8, "tramadol", "opioid"),
    (9, "z", "benzodiazepine"),
    (10, "aspirin", "antiplatelet"),
    (11, "él", "tonic"),
    (12, "oral_gel", "gel"),
    (-5, "statin", "statin"),
    (14, "absent", "unused"),
]
DRUG_CLASSES = [
    ("anticoagulant", "blood", 7),
    ("blood", "body", None),
    ("body", None, 90),
    ("NSAID", "pain", 120),
    ("opioid", "pain", None),
    ("pain", "nerves", 10),
    ("nerves", "NSAID", None),
    ("statin", "statin", 0),
    ("tonic", "unlisted", 31),
]
INTERACTION_RULES = [
    (1, "anticoagulant", "NSAID", "bleeding"),
    (2, "NSAID", "anticoagulant", "bleeding"),
    (3, "NSAID", "NSAID", "doubling"),
    (4, "ACE_inhibitor", "NSAID", "kidneys"),
    (5, "opioid", "benzodiazepine", "breathing"),
    (6, "opioid", "benzodiazepine", "falls"),
    (7, "unused", "statin", "none"),
]

# Close to a daylight saving transition, the model split dates, and the study end date.
_BASE_TIMESTAMPS = [
    datetime(2019, 3, 10, 2),
    datetime(2021, 10, 3),
    datetime(2024, 9, 2),
]
_DAY_OFFSETS = [0, 1, 10, 29, 30, 31, 60, 61, 90, 91, 119, 120, 121, 365, 366]
_TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(hours=9, microseconds=250),
    timedelta(1, 0, -1),
]
_DURATION_DAYS = [None, -40, -1, -0.01, 0, 1, 10, 29, 30, 30, 60, 700]
_DIAGNOSES = ["c1", "c2", "c3", "c4", "C1", "0c", "ç"]
_REASONS = ["Fall", "fall", "Pain, acute", None]
_VALUES = [
    0.0,
    1.0,
    4.0,
    4.5,
    0.25,
    10.0,
    10.5,
    170.0,
    300.0,
    301.5,
    -4e-4,
    1.75e7,
    2e23,
    None,
]

_VALID_STRINGS = {
    schema.DATE: ["2020-02-29", " 1871-11-11 ", "2024-12-31"],
    schema.TIMESTAMP: [
        "2019-03-10T02:30:00",
        "2020-01-01T23:00:00-05:00",
        "2020-01-01T00:10:00.5+05:30",
        "2020-06-01T00:10:00-00:30",
        " 2021-12-31T23:59:59.999999Z ",
    ],
    schema.NUMBER: ["42.5", "-.5", "+7.", "1e3", " 1E-3 "],
    schema.INTEGER: ["3", "3.0", "-0", "1e2", "250e-1", "2147483647", "-2147483648"],
    schema.MONEY: ["1.005", "-2.675", "0.004", "99999999.994", "1.5e3", "7"],
}
_INVALID_STRINGS = {
    schema.DATE: [
        "2021-02-29",
        "2020-1-01",
        "2020-01-01T00:00:00",
        "0000-01-01",
        " ",
        "soon",
    ],
    schema.TIMESTAMP: [
        "2020-01-01",
        "2020-01-01 10:00:00",
        "2020-01-01T24:00:00",
        "2020-02-30T10:00:00Z",
        "2020-01-01T10:00:00.1234567",
        "2020-01-01T10:00:00+0530",
    ],
    schema.NUMBER: ["1e999", "Infinity", "1d", "0x10", "1,5", "."],
    schema.INTEGER: ["3.5", "2147483648", "3.00000000000000000001", "1e-1"],
    schema.MONEY: ["99999999.995", "1e8", "$5"],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate all input tables as lists of rows, keyed by table name."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    return {
        "patients": generator.patients(),
        "encounters": generator.visits,
        "conditions": generator.numbered(generator.condition, 160),
        "medications": generator.numbered(generator.fill, 700),
        "observations": generator.numbered(generator.reading, 700),
        "careplans": [{**generator.careplan(), "id": f"plan{i}"} for i in range(60)],
        "allergies": generator.numbered(generator.allergy, 60),
        "medication_changes": generator.changes(),
        "export_lines": generator.export(),
        "drug_keywords": KEYWORDS,
        "drug_classes": DRUG_CLASSES,
        "interaction_rules": INTERACTION_RULES,
    }


def format_csv_line(fields: list[str], quote_all: bool = False) -> str:
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.rng, self.pick = rng, rng.choice
        self.visits = [self.visit(i) for i in range(260)]

    def patient_id(self) -> str:
        return self.pick(
            [SHARED_ID, self.pick(PATIENT_IDS[:-2]), self.pick(["p1", "ﬀ", "unknown"])]
        )

    def moment(self) -> datetime:
        return (
            self.pick(_BASE_TIMESTAMPS)
            + timedelta(self.pick(_DAY_OFFSETS))
            + self.pick(_TIME_OFFSETS)
        )

    def interval(self, start: datetime | None = None) -> dict:
        start = start or self.moment()
        duration_days = self.pick(_DURATION_DAYS)
        return {
            "start": start,
            "stop": None if duration_days is None else start + timedelta(duration_days),
        }

    def event(self, dated: bool = False) -> dict:
        encounter = self.pick(self.visits)
        interval = self.interval(self.pick([encounter["start"], None]))
        if dated:
            interval = {
                name: timestamp and timestamp.date()
                for name, timestamp in interval.items()
            }
        patient_id = self.pick([encounter["patient_id"]] * 9 + [self.patient_id()])
        encounter_id = self.pick([encounter["id"]] * 19 + ["unknown"])
        return {"patient_id": patient_id, "encounter_id": encounter_id, **interval}

    def numbered(self, row_factory, count: int) -> list[dict]:
        """Generate rows, duplicate every tenth, and assign shuffled IDs with gaps and int64 extremes."""
        rows = [row_factory() for _ in range(count)]
        rows += rows[::10]
        ids = [-(2**63), 2**63 - 1, *self.rng.sample(range(2 * count), len(rows))]
        return [{**row, "id": row_id} for row, row_id in zip(rows, ids)]

    def patients(self) -> list[dict]:
        amounts = [
            Decimal("5000.50"),
            Decimal("0.00"),
            Decimal("-0.05"),
            Decimal("-7.00"),
            None,
        ]
        birth_dates = [
            date(1950, 1, 1),
            date(1959, 12, 31),
            date(1899, 3, 9),
            date(2022, 1, 1),
        ]
        death_dates = [
            date(2019, 3, 10),
            date(2019, 3, 11),
            date(2021, 11, 2),
            date(2025, 2, 1),
        ]
        return [
            {
                "id": patient_id,
                "birthdate": self.pick(birth_dates),
                "deathdate": self.pick([None, self.pick(death_dates)]),
                "marital": self.pick(["M", " ", None]),
                "race": self.pick(["white", "White", "other "]),
                "ethnicity": "none",
                "gender": "U" if patient_id == SHARED_ID else self.pick("FM"),
                "city": self.pick(['Ærø, "north"', "it's", "", None]),
                "zip": self.pick(["00000", "01001", "01002", None]),
                "lat": self.pick([42.1, 42.2, 42.3, None]),
                "lon": self.pick([-71.5, 0.0, None]),
                "healthcare_expenses": self.pick(amounts),
                "healthcare_coverage": self.pick(amounts),
                "income": self.pick(amounts),
            }
            for patient_id in PATIENT_IDS
        ]

    def visit(self, index: int) -> dict:
        encounter_classes = ["inpatient", "emergency"] * 3 + [
            "Emergency",
            "inpatient ",
            "wellness",
        ]
        return {
            "id": f"v{index}",
            "patient_id": self.patient_id(),
            "encounterclass": self.pick(encounter_classes),
            "reasondescription": self.pick(_REASONS),
            **self.interval(),
        }

    def condition(self) -> dict:
        code = self.pick(_DIAGNOSES)
        return {
            **self.event(dated=True),
            "code": code,
            "description": f"Illness {code}",
        }

    def careplan(self) -> dict:
        reason = self.pick(_REASONS)
        return {
            **self.event(dated=True),
            "description": "Rest",
            "reasondescription": reason,
        }

    def fill(self) -> dict:
        code, description = self.pick(PRODUCTS)
        return {
            **self.event(),
            "code": code,
            "description": description,
            "dispenses": self.pick([1, 3, None]),
            "reasoncode": self.pick([*_DIAGNOSES, "never", None, None]),
            "reasondescription": self.pick(_REASONS),
        }

    def reading(self) -> dict:
        event = self.event()
        return {
            "patient_id": event["patient_id"],
            "encounter_id": self.pick([event["encounter_id"], None]),
            "date": event["start"],
            "category": self.pick(
                ["laboratory", "vital-signs"] * 2 + ["Laboratory", None]
            ),
            "code": self.pick(["8302-2", "72514-3", "L1"]),
            "description": "A {braced} 'test'",
            "value_numeric": self.pick([*_VALUES, round(self.rng.uniform(1, 9), 2)]),
            "units": self.pick(["cm", "cm", "cm", "", None, None]),
        }

    def allergy(self) -> dict:
        severities = ["MILD", "MODERATE", "SEVERE", "severe", None]
        return {
            **self.event(dated=True),
            "code": self.pick("abc"),
            "description": self.pick(
                ["Warfarin ", " ASPIRIN", "aspirin", "  ", "1.5%", "_", "él"]
            ),
            "category": self.pick(["medication"] * 3 + ["Medication", None]),
            "severity1": self.pick(severities),
            "severity2": self.pick(severities),
        }

    def changes(self) -> list[dict]:
        feed = []
        for change_id in self.rng.sample(range(1000), 240):
            op = self.pick(["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", "ping"])
            payload = {} if op == "delete" else self.fill()
            payload.pop(self.pick(["patient_id", "start", "stop", *"unchanged"]), None)
            medication_id = self.pick(
                [7, self.rng.randrange(30), self.rng.randrange(1500)]
            )
            changed_at = datetime(2025, 1, self.rng.randint(1, 4))
            timestamps = {"changed_at": changed_at, "received_at": self.moment()}
            feed.append(
                {"change_id": change_id, "medication_id": medication_id, "op": op}
                | timestamps
                | payload
            )
        return feed + feed[::7]

    def export(self) -> list[tuple]:
        """Generate export lines. Deliveries 1 to 4 are valid; each later one has a different fault."""
        fault_types = [
            "values",
            "column",
            "file",
            "header",
            "orphan",
            "twice",
            "copy",
            "copied",
        ]
        faults = [None] * 4 + fault_types
        lines = [(99, "notes.csv", 1, "REMARK,,REMARK"), (99, "notes.csv", 2, "a,b,c")]
        for delivery_id, fault in enumerate(faults, start=1):
            for table in schema.TABLES.values():
                if not (fault == "file" and table is schema.PATIENTS):
                    csv_lines = self.export_file(table, delivery_id, fault)
                    line_numbers = [
                        1,
                        *sorted(self.rng.sample(range(2, 200), len(csv_lines) - 1)),
                    ]
                    numbered_lines = list(zip(line_numbers, csv_lines))
                    skip_header = fault == "header" and table is schema.OBSERVATIONS
                    lines += [
                        (delivery_id, table.file_name, *line)
                        for line in numbered_lines[skip_header:]
                    ]
        self.rng.shuffle(lines)
        return lines

    def export_file(
        self, table: schema.Table, delivery_id: int, fault: str | None
    ) -> list[str]:
        columns = [*get_required_columns(table), schema.Field("SSN")]
        self.rng.shuffle(columns)
        if fault == "column":
            columns = [
                column for column in columns if column.name not in ("STOP", "UNITS")
            ]
        # The "copy" fault reuses the IDs of the next delivery.
        source_delivery_id = delivery_id + (fault == "copy")
        num_rows = (
            0
            if delivery_id == 3 and table.numbered
            else 40 if delivery_id in (2, 5) else 4
        )
        header = [column.name for column in columns] + [columns[0].name]
        lines = [format_csv_line(header, quote_all=delivery_id == 4), ""]
        for i in range(num_rows):
            keys = {
                "Id": f"{table.name}-{source_delivery_id}-{min(i, 2) if fault == 'twice' else i}",
                "PATIENT": f"patients-{1 if fault == 'orphan' else source_delivery_id}-0",
                "ENCOUNTER": f"encounters-{source_delivery_id}-{9 if fault == 'orphan' else 1}",
            }
            fields = [
                keys.get(c.name) or self.export_field(c, fault == "values")
                for c in columns
            ]
            while not fields[-1]:
                fields.pop()
            extra_fields = (
                self.pick([[], ["second", "third"]])
                if len(fields) == len(columns)
                else []
            )
            lines.append(
                format_csv_line(fields + extra_fields, quote_all=delivery_id == 4)
            )
        return lines

    def export_field(self, column: schema.Field, allow_invalid: bool) -> str:
        if allow_invalid and self.rng.random() < 0.15:
            return self.pick(
                [*_INVALID_STRINGS.get(column.type, ["x" * 101 + " "]), "NA"]
            )
        if not column.required and self.rng.random() < 0.3:
            return self.pick(["", "", "NA", "#N/A N/A", "null"])
        if column.name == "TYPE":
            return self.pick(["numeric", "numeric", "Numeric", "text"])
        if column.name == "VALUE":
            return self.pick(
                _VALID_STRINGS[schema.NUMBER] + _INVALID_STRINGS[schema.NUMBER]
            )
        texts = [
            "007",
            "none",
            " NA",
            'a,"b" \\',
            '"',
            ",",
            "😀" * 100,
            "y" + " " * 120,
        ]
        truncated_texts = [
            text if text.endswith(" ") else text[: column.limit] for text in texts
        ]
        return self.pick(_VALID_STRINGS.get(column.type, truncated_texts))
