"""Segment patients by diagnosis using k-means clustering.

Each patient is represented by an L2-normalised binary vector of their diagnosis codes. Patients
with the same code set share a hash (`mix`) and are clustered as one weighted point.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs, literal
from dosewatch.operators.joins import lookup_join
from dosewatch.sources.scratch import materialize

_MAX_VOCAB_SIZE = 2**31 - 1


def segment_patients(
    conditions: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each diagnosed patient's `segment` and squared `distance` from its centroid."""
    codes = conditions.groupBy("patient_id").agg(
        F.expr("sort_array(collect_set(code)) AS codes")
    )
    patients = materialize(codes.selectExpr("*", "sha1(to_json(codes)) AS mix"))
    code_sets = materialize(
        patients.groupBy("mix", "codes").agg(F.expr("count(*) AS patients"))
    )
    # Skip clustering if there are enough segments for each code set to have its own.
    skip_kmeans = code_sets.count() <= num_segments
    clustered = (
        code_sets.selectExpr("*", "0 AS segment")
        if skip_kmeans
        else _cluster(code_sets, num_segments, seed)
    )
    assignments = fill_empty_segments(clustered, num_segments)
    patient_segments = lookup_join(
        patients.drop("codes"), _distances(assignments), ["mix"]
    )
    return patient_segments.select("patient_id", "segment", "distance")


def _cluster(code_sets: DataFrame, num_segments: int, seed: int) -> DataFrame:
    stages = [
        CountVectorizer(
            inputCol="codes", outputCol="has", binary=True, vocabSize=_MAX_VOCAB_SIZE
        ),
        Normalizer(inputCol="has", outputCol="features"),
        KMeans(
            k=num_segments,
            seed=seed,
            weightCol="patients",
            predictionCol="segment",
            tol=5e-3,
        ),
    ]
    model = Pipeline(stages=stages).fit(code_sets)
    return materialize(model.transform(code_sets).select(*code_sets.columns, "segment"))


def fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Fill segments left empty by k-means with code sets from segments that have more than one."""
    rank_expr = (
        "row_number() OVER (PARTITION BY segment ORDER BY patients DESC, mix) AS rank"
    )
    top_rows = (
        assignments.selectExpr(rank_expr, "mix", "segment")
        .filter(f"rank <= {num_segments}")
        .collect()
    )
    empty_segments = sorted(
        set(range(num_segments)) - {row.segment for row in top_rows}
    )
    candidate_ids = [row.mix for row in sorted(top_rows) if row.rank > 1]
    when_clauses = " ".join(
        f"WHEN {literal(set_id)} THEN {segment}"
        for set_id, segment in zip(candidate_ids, empty_segments)
    )
    if not when_clauses:
        return assignments
    return assignments.withColumn(
        "segment", F.expr(f"CASE mix {when_clauses} ELSE segment END")
    )


def _distances(assignments: DataFrame) -> DataFrame:
    """Compute each code set's squared distance from its segment's centroid.

    Centroids are recomputed from the final assignments because the k-means centres are approximate.
    """
    entries = assignments.selectExpr("*", "1 / sqrt(size(codes)) AS entry").selectExpr(
        "* EXCEPT (codes)", "explode(codes) AS code"
    )
    segment_window = "OVER (PARTITION BY segment)"
    # Each patient's squared entries sum to 1, so `shares` sums to the segment size.
    centroids = (
        entries.groupBy("segment", "code")
        .agg(
            *exprs(
                "sum(patients * entry) AS total",
                "sum(patients * entry * entry) AS shares",
            )
        )
        .selectExpr("segment", "code", f"total / sum(shares) {segment_window} AS mean")
        .selectExpr("*", f"sum(mean * mean) {segment_window} AS squared_norm")
    )
    distance_expr = (
        "greatest(1 - 2 * sum(entry * mean) + max(squared_norm), 0D) AS distance"
    )
    joined = lookup_join(entries, centroids, ["segment", "code"])
    return joined.groupBy("mix", "segment").agg(F.expr(distance_expr))
