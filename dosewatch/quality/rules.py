"""Data quality rules for records that satisfy the schema constraints but are still invalid.

Each rule is declared once and drives its violation log rows, its violation rate and its
contribution to the monthly trend, in both batch and streaming. Flagged records stay in their tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dosewatch.functions.clinical import DAYS_PER_YEAR, years_between
from dosewatch.functions.sql import literal
from dosewatch.functions.text import format_message, format_plain_decimal
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.sources.folder import TableSource
from dosewatch.sources.scratch import estimate_size

COMPLETENESS = "Completeness"
CONSISTENCY = "Consistency"
PLAUSIBILITY = "Plausibility"

IS_MEASUREMENT = "category IN ('laboratory', 'vital-signs')"
MAX_AGE_YEARS = 120
# Order matters: only a patient's first negative amount is reported.
MONEY_COLUMNS = ("income", "healthcare_expenses", "healthcare_coverage")


@dataclass(frozen=True)
class Rule:
    """A data quality check on one table, defined by SQL expressions over its rows.

    `population` selects the applicable rows, which form the denominator of the violation rate.
    `offence` is the violation condition and `description` builds the message. A rule on an event
    table can also reference the patient's `deathdate` by setting `needs_deathdate`.
    """

    name: str
    table: str
    category: str
    offence: str
    description: str
    population: str = "true"
    needs_deathdate: bool = False

    @property
    def violated(self) -> str:
        return f"(({self.population}) AND ({self.offence}))"


def stop_before_start(table: str) -> Rule:
    """Build a rule that flags records whose `stop` is earlier than their `start`."""
    return Rule(
        "stop_before_start",
        table,
        CONSISTENCY,
        population="stop IS NOT NULL",
        offence="stop < start",
        description=format_message("Stop ({stop}) is before start ({start})"),
    )


def build_range_rule(
    name: str, code: str, low: float, high: float, template: str
) -> Rule:
    """Build an inclusive range check for one test code. `template` may use {value} and {units}."""
    return Rule(
        name,
        "observations",
        PLAUSIBILITY,
        population=f"code = {literal(code)}",
        offence=f"value_numeric NOT BETWEEN {low} AND {high}",
        description=format_message(
            template,
            value=format_plain_decimal("value_numeric"),
            units="nvl(units, '')",
        ),
    )


def _first_negative_amount_sql() -> str:
    message_exprs = (
        f"IF({column} < 0, {format_message(column + ' is negative ({value})', value=column)}, NULL)"
        for column in MONEY_COLUMNS
    )
    return f"coalesce({', '.join(message_exprs)})"


# The standard rules with their names and messages. Their order determines the log's numbering.
RULES = (
    Rule(
        "missing_units_on_measurement",
        "observations",
        COMPLETENESS,
        population=IS_MEASUREMENT,
        offence="units IS NULL",
        description=format_message(
            "Lab/vital-sign observation ({code} - {description}) has no units recorded"
        ),
    ),
    Rule(
        "deathdate_before_birthdate",
        "patients",
        CONSISTENCY,
        offence="deathdate < birthdate",
        description=format_message(
            "Deathdate ({deathdate}) is before birthdate ({birthdate})"
        ),
    ),
    *map(stop_before_start, ("conditions", "medications", "careplans", "encounters")),
    Rule(
        "encounter_after_death",
        "encounters",
        CONSISTENCY,
        population="deathdate IS NOT NULL",
        offence="date(start) > deathdate",
        description=format_message(
            "Encounter start ({day}) is after patient deathdate ({deathdate})",
            day="date(start)",
        ),
        needs_deathdate=True,
    ),
    Rule(
        "negative_dollar_amount",
        "patients",
        PLAUSIBILITY,
        offence=f"least({', '.join(MONEY_COLUMNS)}) < 0",
        description=_first_negative_amount_sql(),
    ),
    Rule(
        "implausible_age_at_death",
        "patients",
        PLAUSIBILITY,
        population="deathdate IS NOT NULL",
        offence=f"datediff(deathdate, birthdate) > {MAX_AGE_YEARS * DAYS_PER_YEAR}",
        description=format_message(
            "Age at death is {age} years",
            age=f"round({years_between('birthdate', 'deathdate')}, 1)",
        ),
    ),
    build_range_rule(
        "implausible_height",
        "8302-2",
        low=0,
        high=300,
        template="Body Height value {value} {units} is outside 0-300cm",
    ),
    build_range_rule(
        "implausible_pain_severity",
        "72514-3",
        low=0,
        high=10,
        template="Pain severity value {value} is outside the 0-10 scale",
    ),
)


def select_rules(
    name: str | None = None, table: str | None = None, category: str | None = None
) -> list[Rule]:
    """Return the standard rules, optionally filtered by `name`, `table` and `category`."""
    rules = [
        rule
        for rule in RULES
        if name in (None, rule.name)
        and table in (None, rule.table)
        and category in (None, rule.category)
    ]
    if not rules:
        raise ValueError(f"No rule has {name=}, {table=} and {category=}")
    return rules


def group_rules_by_table(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """Group rules by table so that each table is scanned once for all of its rules."""
    rules_by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_table.setdefault(rule.table, []).append(rule)
    return rules_by_table


def prepare_rule_inputs(
    tables: TableSource, name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return the named table, joined with the patient's `deathdate` if any rule needs it."""
    if not any(rule.needs_deathdate for rule in rules):
        return tables[name]
    deceased = tables["patients"].filter("deathdate IS NOT NULL")
    death_dates = estimate_size(deceased.selectExpr("id AS patient_id", "deathdate"))
    return lookup_join(tables[name], death_dates, ["patient_id"], "left")


def find_violations(tables: TableSource, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule and violating record. Supports batch and streaming tables."""

    def find_table_violations(name: str, table_rules: list[Rule]) -> DataFrame:
        check_exprs = ", ".join(
            f"IF({rule.violated}, {literal(rule.name)}, NULL)" for rule in table_rules
        )
        when_clauses = " ".join(
            f"WHEN {literal(r.name)} THEN {r.description}" for r in table_rules
        )
        return (
            prepare_rule_inputs(tables, name, table_rules)
            .filter(" OR ".join(rule.violated for rule in table_rules))
            .selectExpr("*", f"explode(array({check_exprs})) AS check_name")
            .filter("check_name IS NOT NULL")
            .selectExpr(
                "check_name",
                f"{literal(name)} AS table_name",
                "string(id) AS record_id",
                f"CASE check_name {when_clauses} END AS issue_description",
            )
        )

    return union_all(
        find_table_violations(name, table_rules)
        for name, table_rules in group_rules_by_table(rules).items()
    )


def drop_invalid_rows(
    tables: TableSource, name: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the named table without the rows that violate any rule."""
    table_rules = group_rules_by_table(rules).get(name, [])
    any_violation = " OR ".join(["false", *(rule.violated for rule in table_rules)])
    valid_rows = prepare_rule_inputs(tables, name, table_rules).filter(
        f"({any_violation}) IS NOT TRUE"
    )
    return valid_rows.selectExpr(*tables[name].columns)
