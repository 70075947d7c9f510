"""Suggest keywords and classes for products the curated keyword list misses, for manual review.

Drugs in the same class tend to share an ingredient name suffix (-pril, -statin) and have similar
indications. The suffix, or stem, is the stronger signal, so it takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.analyses.drugs import with_drug_class
from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.sources.scratch import materialize

MIN_STEM_LENGTH = 4

_WORD_PATTERN = literal(r"(\p{L}{4,}+)")
_WORD_BEFORE_DOSE_PATTERN = literal(r"(?<!\p{L})(\p{L}{4,}+)\s++\d[\d.]*+\s*+[\p{L}%]")


def suggest_classes(
    medications: DataFrame, drug_keywords: DataFrame, drug_classes: DataFrame
) -> DataFrame:
    """Return one row per unclassified description, ordered by descending fill count.

    `basis` is the evidence for `suggested_class`: a `known_stem` shared with that class's keywords,
    a `new_stem` shared only with other unclassified ingredients (suggesting a new class), or
    similar `indications`. `closest_class` and `similarity` always report the indication match.
    """
    usage = materialize(medications.groupBy("description", "reasoncode").count())
    usage = materialize(with_drug_class(usage, drug_keywords, keep_unclassified=True))
    products = materialize(_with_ingredient(usage))
    candidates = products.join(
        _suggest_by_stem(products, drug_keywords), "keyword", "left"
    ).join(_suggest_by_indication(usage), "description", "left")
    suggestions = candidates.selectExpr(
        "*", "coalesce(stem_class, closest_class) AS drug_class"
    )
    known_classes = drug_classes.selectExpr(
        "drug_class", "parent_class", "true AS listed"
    )
    return (
        lookup_join(suggestions, known_classes, ["drug_class"], "left")
        .selectExpr(
            "description AS medication",
            "fills",
            "keyword AS suggested_keyword",
            "drug_class AS suggested_class",
            "drug_class IS NOT NULL AND listed IS NULL AS is_new_class",
            "parent_class",
            "coalesce(basis, IF(closest_class IS NULL, NULL, 'indications')) AS basis",
            "stem",
            "closest_class",
            "similarity",
        )
        .orderBy(F.desc("fills"), "medication")
    )


def _with_ingredient(usage: DataFrame) -> DataFrame:
    """Return each unclassified description with its `fills` and most likely ingredient (`keyword`).

    Use the longest word that precedes a dose. Fall back to the longest word that appears in no
    classified product, which excludes dose forms.
    """
    products = usage.groupBy("description", "drug_class").agg(
        F.expr("sum(count) AS fills")
    )
    words = products.selectExpr(
        "*",
        f"explode(array_distinct(regexp_extract_all(lower(description), {_WORD_PATTERN}))) AS word",
    )
    known_words = (
        words.filter("drug_class IS NOT NULL")
        .selectExpr("word", "true AS known")
        .distinct()
    )
    precedes_dose = f"array_contains(regexp_extract_all(lower(description), {_WORD_BEFORE_DOSE_PATTERN}), word)"
    ingredients = (
        lookup_join(words.filter("drug_class IS NULL"), known_words, ["word"], "left")
        .filter(f"{precedes_dose} OR known IS NULL")
        .groupBy("description")
        .agg(
            F.expr(f"max(struct({precedes_dose}, length(word), word)).word AS keyword")
        )
    )
    unclassified = products.filter("drug_class IS NULL").drop("drug_class")
    return unclassified.join(ingredients, "description", "left")


def _suggest_by_stem(products: DataFrame, drug_keywords: DataFrame) -> DataFrame:
    """Return the best suffix match for each new `keyword` as `stem_class`, `stem` and `basis`."""
    new_stems = _explode_stems(products.select("keyword").distinct())
    known_stems = (
        _explode_stems(
            drug_keywords.selectExpr(
                "lower(keyword) AS keyword", "drug_class AS stem_class"
            )
        )
        .groupBy("stem", "stem_class")
        .agg(*exprs("count(DISTINCT keyword) AS votes", "'known_stem' AS basis"))
    )
    shared_stems = new_stems.groupBy("stem").count().filter("count > 1")
    shared_stems = shared_stems.selectExpr(
        "stem",
        "concat(stem, '_group') AS stem_class",
        "count AS votes",
        "'new_stem' AS basis",
    )
    ranking_key = (
        "struct(basis = 'known_stem', votes, length(stem), stem_class, stem, basis)"
    )
    return (
        lookup_join(new_stems, union_all([known_stems, shared_stems]), ["stem"])
        .groupBy("keyword")
        .agg(F.expr(f"max({ranking_key}) AS best"))
        .select("keyword", "best.stem_class", "best.stem", "best.basis")
    )


def _explode_stems(keywords: DataFrame) -> DataFrame:
    suffixes_expr = f"transform(sequence({MIN_STEM_LENGTH}, length(keyword)), n -> right(keyword, n))"
    eligible_keywords = keywords.filter(f"length(keyword) >= {MIN_STEM_LENGTH}")
    return eligible_keywords.selectExpr("*", f"explode({suffixes_expr}) AS stem")


def _suggest_by_indication(usage: DataFrame) -> DataFrame:
    """Find each unclassified description's closest class by cosine similarity of reason code counts."""

    def build_unit_vectors(df: DataFrame, key_col: str, weight_col: str) -> DataFrame:
        grouped = df.filter("reasoncode IS NOT NULL").groupBy(key_col, "reasoncode")
        norm_expr = f"sqrt(sum(pow(fills, 2)) OVER (PARTITION BY {key_col}))"
        return grouped.agg(F.expr("sum(count) AS fills")).selectExpr(
            key_col, "reasoncode", f"fills / {norm_expr} AS {weight_col}"
        )

    product_vectors = build_unit_vectors(
        usage.filter("drug_class IS NULL"), "description", "of_product"
    )
    class_vectors = build_unit_vectors(
        usage.filter("drug_class IS NOT NULL"), "drug_class", "of_class"
    )
    return (
        lookup_join(product_vectors, class_vectors, ["reasoncode"])
        .groupBy("description", F.expr("drug_class AS closest_class"))
        .agg(F.expr("sum(of_product * of_class) AS similarity"))
        .groupBy("description")
        .agg(F.expr("max(struct(similarity, closest_class)) AS best"))
        .select("description", "best.*")
    )
