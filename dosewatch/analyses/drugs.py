"""Drug product metadata: classes, ingredients, code families and the class hierarchy.

A drug has a different code for each dose and form, so it is classified by the ingredient keywords
in its description. If several keywords match, the lowest priority value determines the class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.operators.components import connected_components
from dosewatch.operators.hierarchy import find_ancestors
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.keywords import match_keywords
from dosewatch.sources.scratch import materialize, materialize_with_size


def with_drug_class(
    medications: DataFrame, drug_keywords: DataFrame, keep_unclassified: bool = False
) -> DataFrame:
    """Add `drug_class` to each row. Keyword matching runs only on distinct descriptions."""
    matches = _match_drug_keywords(medications, drug_keywords).groupBy("description")
    class_lookup = matches.agg(F.expr("min_by(drug_class, priority) AS drug_class"))
    join_type = "left" if keep_unclassified else "inner"
    return lookup_join(medications, class_lookup, ["description"], join_type)


def codes_per_ingredient(medications: DataFrame, drug_keywords: DataFrame) -> DataFrame:
    """Count the fills, codes, descriptions and patients matched by each keyword.

    `winning_fills` counts the fills for which the keyword determines the drug class.
    """
    matches = materialize_with_size(
        _match_drug_keywords(medications, drug_keywords).selectExpr(
            "description",
            "priority",
            "priority = min(priority) OVER (PARTITION BY description) AS wins",
        )
    )

    def aggregate_by_keyword(df: DataFrame, *agg_exprs: str) -> DataFrame:
        matched = lookup_join(df, matches, ["description"])
        return matched.groupBy("priority").agg(*exprs(*agg_exprs))

    product_counts = aggregate_by_keyword(
        medications.groupBy("description", "code").count(),
        "sum(count) AS fills",
        "count(DISTINCT code) AS codes",
        "count(DISTINCT description) AS descriptions",
        "sum(IF(wins, count, 0)) AS winning_fills",
    )
    patient_counts = aggregate_by_keyword(
        medications.select("id", "patient_id", "description"),
        "count(DISTINCT patient_id) AS patients",
    )
    count_cols = ["fills", "codes", "descriptions", "patients", "winning_fills"]
    return (
        drug_keywords.join(
            product_counts.join(patient_counts, "priority"), "priority", "left"
        )
        .select("priority", "keyword", "drug_class", *count_cols)
        .fillna(0, count_cols)
    )


def roll_up_drug_classes(classified: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Count fills and distinct patients per drug class, including all descendant classes."""
    edges = drug_classes.selectExpr("drug_class AS node", "parent_class AS parent")
    members = find_ancestors(edges).selectExpr(
        "node AS member", "ancestor AS drug_class"
    )
    fill_counts = classified.groupBy(
        "patient_id", F.expr("drug_class AS member")
    ).count()
    totals = (
        fill_counts.join(members, "member")
        .groupBy("drug_class")
        .agg(
            *exprs(
                "sum(IF(member = drug_class, count, 0)) AS own_fills",
                "sum(count) AS total_fills",
                "count(DISTINCT patient_id) AS total_patients",
            )
        )
    )
    member_counts = members.groupBy("drug_class").agg(
        F.expr("count(*) AS member_classes")
    )
    return member_counts.join(totals, "drug_class", "left").fillna(0)


def group_code_families(medications: DataFrame) -> DataFrame:
    """Group codes into families: connected components of codes linked by a shared description."""
    code_descriptions = medications.selectExpr("code AS node", "description").distinct()
    edges = materialize(
        code_descriptions.selectExpr("node", "lower(trim(description)) AS link")
    )
    family_lookup = materialize_with_size(
        edges.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS code",
            "nvl(component, node) AS family_code",
            "nvl(component_size, 1) AS family_codes",
        )
    )
    fills = lookup_join(
        medications.select("id", "code", "patient_id"), family_lookup, ["code"]
    )
    family_counts = fills.groupBy("family_code").agg(
        *exprs(
            "count(*) AS family_fills", "count(DISTINCT patient_id) AS family_patients"
        )
    )
    families = family_lookup.rows.join(family_counts, "family_code")
    return families.select(
        *family_lookup.rows.columns, "family_fills", "family_patients"
    )


def _match_drug_keywords(medications: DataFrame, drug_keywords: DataFrame) -> DataFrame:
    descriptions = medications.select("description").distinct()
    return match_keywords(descriptions, "description", drug_keywords, "keyword")
