"""Drug interactions: two fills of one patient that overlap in time and whose classes interact.

Two fills overlap if each starts no later than the other stops. Bounds are therefore inclusive, and
an inverted fill (stop before start) still overlaps one that spans it.

The functions take classified fills (medications with a `drug_class`) and a table of rules, so the
built-in list and curated tables share the same code path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewatch.analyses.exposure import count_exposed_products
from dosewatch.analyses.visits import join_registered_patients
from dosewatch.functions.sql import constant_table, exprs, literal
from dosewatch.operators.intervals import count_overlaps, count_spanning, join_active
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.schema import SCHEMAS
from dosewatch.sources.scratch import materialize

# Built-in drug classes and their ingredient keywords. The first matching class takes precedence.
STANDARD_CLASSES = {
    "anticoagulant": ("warfarin",),
    "antiplatelet": ("clopidogrel",),
    "NSAID": ("ibuprofen", "naproxen", "aspirin"),
    "ACE_inhibitor": ("lisinopril", "enalapril", "ramipril"),
    "benzodiazepine": ("diazepam", "lorazepam", "clonazepam"),
    "opioid": ("hydrocodone", "oxycodone", "tramadol"),
    "calcium_channel_blocker": ("verapamil",),
    "statin": ("simvastatin", "atorvastatin"),
}

# Built-in pairs of interacting classes and their associated risks.
STANDARD_INTERACTIONS = (
    ("anticoagulant", "NSAID", "Increased bleeding risk"),
    ("antiplatelet", "NSAID", "Increased bleeding risk"),
    ("ACE_inhibitor", "NSAID", "Reduced antihypertensive/renal effect"),
    ("benzodiazepine", "opioid", "Increased respiratory depression risk"),
    ("calcium_channel_blocker", "statin", "Increased myopathy/rhabdomyolysis risk"),
)

FILL_COLUMNS = ["id", "patient_id", "drug_class", "start", "stop"]
ALL_RISKS = "ALL"


def classify_standard_fills(
    medications: DataFrame, classes: Mapping[str, Sequence[str]] = STANDARD_CLASSES
) -> DataFrame:
    """Add `drug_class` by keyword match on a short list of `classes`, dropping unmatched rows."""
    when_clauses = " ".join(
        f"WHEN contains(_text, lower({literal(keyword)})) THEN array({literal(class_name)})"
        for class_name, keywords in classes.items()
        for keyword in keywords
    )
    # explode() drops unclassified rows; a filter would evaluate the keyword search twice.
    lowercased = medications.selectExpr("*", "lower(description) AS _text")
    return lowercased.selectExpr(
        "* EXCEPT (_text)", f"explode(CASE {when_clauses} END) AS drug_class"
    )


def build_standard_rules(
    spark: SparkSession, pairs: Sequence[tuple[str, str, str]] = STANDARD_INTERACTIONS
) -> DataFrame:
    """Build an `interaction_rules` DataFrame from a short list of (class, class, risk) tuples."""
    rules = (
        {
            "rule_id": rule_id,
            "class_a": class_a,
            "class_b": class_b,
            "interaction_risk": risk,
        }
        for rule_id, (class_a, class_b, risk) in enumerate(pairs, start=1)
    )
    return constant_table(spark, rules, SCHEMAS["interaction_rules"])


def join_interaction_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule that references its `drug_class`.

    Adds the rule's id and risk, its other class as `partner_class`, and flags for whether the row
    matches `class_a` (`in_a`) and `class_b` (`in_b`). Both are true for a class paired with itself.
    """
    rules_by_class = rules.selectExpr(
        "*", "explode(array_distinct(array(class_a, class_b))) AS drug_class"
    ).selectExpr(
        "drug_class",
        "rule_id",
        "interaction_risk",
        "IF(drug_class = class_a, class_b, class_a) AS partner_class",
        "drug_class = class_a AS in_a",
        "drug_class = class_b AS in_b",
    )
    return df.join(rules_by_class, "drug_class")


def find_interacting_pairs(
    earlier: DataFrame,
    later: DataFrame,
    rules: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Find interacting pairs with the first fill (by start, id) in `earlier`, the other in `later`.

    The later fill of a pair starts while the earlier one is active, so a point-in-interval join on
    patient and class matches each pair once. Fills are returned as structs of id, class and
    `extra_cols`: `a` has the lower id and `b` the higher.
    """
    fill_struct = f"struct({', '.join(['id', 'drug_class', *extra_cols])})"
    later_starts = join_interaction_rules(
        later.selectExpr(*FILL_COLUMNS, *extra_cols), rules
    ).selectExpr(
        "patient_id",
        "partner_class",
        "rule_id",
        "interaction_risk",
        "start AS later_start",
        "stop AS later_stop",
        f"{fill_struct} AS later",
    )
    earlier_intervals = earlier.selectExpr(
        "patient_id",
        "drug_class AS partner_class",
        "start",
        "stop",
        f"{fill_struct} AS earlier",
    )
    return (
        join_active(
            later_starts,
            earlier_intervals,
            ["patient_id", "partner_class"],
            "later_start",
        )
        .filter("start < later_start OR earlier.id < later.id")
        .filter("(later_stop < start) IS NOT TRUE")
        .selectExpr(
            "patient_id",
            "rule_id",
            "interaction_risk",
            "IF(earlier.id < later.id, earlier, later) AS a",
            "IF(earlier.id < later.id, later, earlier) AS b",
        )
    )


def drug_interactions(
    medications: DataFrame,
    patients: DataFrame,
    classes: Mapping[str, Sequence[str]] = STANDARD_CLASSES,
    pairs: Sequence[tuple[str, str, str]] = STANDARD_INTERACTIONS,
) -> DataFrame:
    """Return all interacting fill pairs for registered patients, ordered by risk, then patient."""
    fills = classify_standard_fills(medications, classes).selectExpr(
        *FILL_COLUMNS, "description"
    )
    fills = materialize(join_registered_patients(fills, patients, "gender"))
    rules = build_standard_rules(medications.sparkSession, pairs)
    # Materialize first, since a global sort reads its input twice.
    interactions = materialize(
        find_interacting_pairs(
            fills, fills, rules, ["description", "gender"]
        ).selectExpr(
            "patient_id",
            "a.gender",
            "a.description AS medication_a",
            "a.drug_class AS drug_class_a",
            "b.description AS medication_b",
            "b.drug_class AS drug_class_b",
            "interaction_risk",
            "b.id",
        )
    )
    # Sorting by id as well lets one patient's pairs span partitions, which limits skew.
    return interactions.orderBy("interaction_risk", "patient_id", "id").drop("id")


def interactions_from_rules(classified_fills: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and interacting fill pair, identified by medication ids."""
    fills = materialize(classified_fills.selectExpr(*FILL_COLUMNS))
    return find_interacting_pairs(fills, fills, rules).selectExpr(
        "rule_id",
        "a.id AS medication_id_a",
        "b.id AS medication_id_b",
        "patient_id",
        "a.drug_class AS drug_class_a",
        "b.drug_class AS drug_class_b",
        "interaction_risk",
    )


def count_interactions(
    classified_fills: DataFrame,
    rules: DataFrame,
    group_cols: Sequence[str] = ("interaction_risk",),
) -> DataFrame:
    """Count interacting `pairs` per patient and risk or rule, omitting groups with none.

    A sweep line counts the pairs without enumerating them. It cannot handle inverted fills (stop
    before start), which pair with the fills that span them and are counted separately.
    """
    fills = materialize(classified_fills.selectExpr(*FILL_COLUMNS))
    rule_fills = join_interaction_rules(fills, rules)
    overlaps = count_overlaps(
        rule_fills, ["patient_id", "rule_id"], side="in_a", partner="in_b"
    )
    join_keys = ["patient_id", "partner_class"]
    inverted_fills = rule_fills.filter("stop < start").selectExpr(
        "id AS inverted_id", "rule_id", *join_keys, "stop AS low", "start AS high"
    )
    partner_fills = fills.withColumnRenamed("drug_class", "partner_class")
    counts = union_all(
        [overlaps, count_spanning(inverted_fills, partner_fills, join_keys)]
    )
    risks = rules.select("rule_id", "interaction_risk")
    return (
        counts.filter("pairs > 0")
        .join(risks, "rule_id")
        .groupBy("patient_id", *group_cols)
        .agg(F.expr("sum(pairs) AS pairs"))
    )


def count_standard_interactions(
    medications: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count the rows that `drug_interactions` would return per patient and risk, as `pairs`."""
    rules = build_standard_rules(medications.sparkSession)
    counts = count_interactions(classify_standard_fills(medications), rules)
    return counts.join(patients.selectExpr("id AS patient_id"), "patient_id")


def summarize_interactions(counts: DataFrame) -> DataFrame:
    """Aggregate pairs and distinct patients per risk, always including a grand total row."""
    risk_expr = f"explode(array(interaction_risk, '{ALL_RISKS}')) AS interaction_risk"
    default_total = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        f"'{ALL_RISKS}' AS interaction_risk", "0 AS pairs"
    )
    return (
        union_all([counts.selectExpr("patient_id", "pairs", risk_expr), default_total])
        .groupBy("interaction_risk")
        .agg(*exprs("sum(pairs) AS pairs", "count(DISTINCT patient_id) AS patients"))
    )


def visits_during_interactions(
    visits: DataFrame, classified_fills: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find visits that began with both classes of a rule active, under different product codes.

    `code_pairs` is the number of such unordered code pairs, derived from the number of codes that
    match each side of the rule and the number that match both.
    """
    # Codes are counted per class. Only those whose descriptions match several are grouped by code.
    code_flags = classified_fills.groupBy("code").agg(
        F.expr("min(drug_class) != max(drug_class) AS mixed")
    )
    mixed_codes = code_flags.filter("mixed").selectExpr("code", "code AS mixed_code")
    group_key_expr = "struct(drug_class, mixed_code) AS kind"
    fills = lookup_join(classified_fills, mixed_codes, ["code"], "left").selectExpr(
        "id", "patient_id", "encounter_id", "code", "start", "stop", group_key_expr
    )
    exposures = count_exposed_products(visits, materialize(fills), ["kind"]).select(
        "*", "kind.*"
    )
    group_cols = [
        "encounter_id",
        "rule_id",
        "patient_id",
        "encounter_start",
        "interaction_risk",
    ]
    return (
        join_interaction_rules(exposures, rules)
        .groupBy(*group_cols, "mixed_code")
        .agg(
            *exprs(
                "sum(IF(in_a, products, 0)) AS a",
                "sum(IF(in_b, products, 0)) AS b",
                "mixed_code IS NOT NULL OR bool_and(in_a AND in_b) AS same_codes",
            )
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "sum(a) AS a",
                "sum(b) AS b",
                "sum(IF(same_codes, least(a, b), 0)) AS ab",
            )
        )
        .selectExpr(*group_cols, "a * b - ab * (ab + 1) div 2 AS code_pairs")
        .filter("code_pairs > 0")
    )
