"""Signal detection on acute visits: disproportionality and frequent drug class combinations."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.exposure import count_exposures
from dosewatch.operators.itemsets import find_frequent_itemsets
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import materialize


def drug_event_signals(
    visits: DataFrame, classified_fills: DataFrame, min_reports: int = 3
) -> DataFrame:
    """Compute a 2x2 contingency table per class and visit reason, with reporting and odds ratios.

    `visits` requires a `reasondescription`. Among visits where it is non-null, `a` have both the
    reason and an exposure to the class, `b` only the exposure, `c` only the reason and `d` neither.
    """
    visits = visits.withColumnRenamed("reasondescription", "reason").filter(
        "reason IS NOT NULL"
    )
    exposures = count_exposures(visits, classified_fills, per=["drug_class"])
    joint_counts = materialize(
        exposures.groupBy("drug_class", "reason").agg(F.expr("count(*) AS a"))
    )
    class_totals = joint_counts.groupBy("drug_class").agg(
        F.expr("sum(a) AS with_class")
    )
    reason_totals = visits.groupBy("reason").agg(F.expr("count(*) AS with_reason"))
    return (
        lookup_join(
            joint_counts.filter(f"a >= {min_reports}"), class_totals, ["drug_class"]
        )
        .join(reason_totals, "reason")
        .withColumn("visits", visits.selectExpr("count(*)").scalar())
        .selectExpr(
            "drug_class",
            "reason",
            "a",
            "with_class - a AS b",
            "with_reason - a AS c",
            "visits - with_class - with_reason + a AS d",
        )
        .selectExpr(
            "*",
            "try_divide(a / (a + b), try_divide(c, c + d)) AS reporting_ratio",
            "try_divide(double(a) * d, double(b) * c) AS odds_ratio",
        )
    )


def frequent_combinations(
    visits: DataFrame,
    classified_fills: DataFrame,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find frequent itemsets of two or more drug classes that were active at the same visit.

    Support is a fraction of the patients with a visit. An itemset needs at least two patients.
    """
    patient_count = visits.select("patient_id").distinct().count()
    baskets = (
        count_exposures(visits, classified_fills, per=["drug_class"])
        .groupBy(F.expr("patient_id AS owner"), "encounter_id")
        .agg(F.expr("sort_array(collect_list(drug_class)) AS items"))
    )
    itemsets = find_frequent_itemsets(
        baskets, max(2, math.ceil(patient_count * min_support))
    )
    return itemsets.filter("size(itemset) > 1").selectExpr(
        "array_join(itemset, '+') AS combination",
        "size(itemset) AS class_count",
        "holders",
        f"try_divide(holders, {patient_count}) AS support",
    )
