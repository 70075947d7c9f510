"""Population-level analyses: comorbidities and duplicate patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.operators.components import connected_components
from dosewatch.operators.itemsets import count_pairs
from dosewatch.operators.joins import lookup_join, union_all
from dosewatch.sources.scratch import materialize

UNKNOWN_ZIP = "00000"


def comorbidity_pairs(conditions: DataFrame, min_patients: int = 3) -> DataFrame:
    """Return pairs of diagnosis codes that co-occur in patients, with their lift."""
    diagnoses = materialize(conditions.select("patient_id", "code").distinct())
    prevalence = materialize(
        diagnoses.groupBy("code").count().filter(f"count >= {min_patients}")
    )
    # Infrequent codes cannot form a reported pair. The number of distinct codes bounds array size.
    code_sets = (
        lookup_join(diagnoses, prevalence, ["code"], "left_semi")
        .groupBy("patient_id")
        .agg(F.expr("sort_array(collect_list(code)) AS items"))
    )
    pairs = count_pairs(code_sets).filter(f"together >= {min_patients}")
    for code_col, count_col in (("item_a", "patients_a"), ("item_b", "patients_b")):
        pairs = lookup_join(pairs, prevalence.toDF(code_col, count_col), [code_col])
    patient_count = diagnoses.selectExpr("count(DISTINCT patient_id)").scalar()
    return pairs.withColumn("population", patient_count).selectExpr(
        "item_a AS code_a",
        "item_b AS code_b",
        "together AS patients_both",
        "patients_a",
        "patients_b",
        "double(together) * population / (double(patients_a) * patients_b) AS lift",
    )


def cluster_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Cluster likely duplicate patient records; an unmatched record forms a singleton cluster.

    Records are linked if they match on gender and on either birthdate and zip code, or coordinates.
    """
    birth_zip_keys = patients.filter(f"zip != '{UNKNOWN_ZIP}'").select(
        "id", "gender", "birthdate", "zip"
    )
    coordinate_keys = patients.select("id", "gender", "lat", "lon").dropna()
    links = union_all([birth_zip_keys, coordinate_keys]).selectExpr(
        "id AS node", "struct(gender, birthdate, zip, lat, lon) AS link"
    )
    clusters = connected_components(links).withColumnRenamed("node", "id")
    return patients.join(clusters, "id", "left").selectExpr(
        "id AS patient_id",
        "nvl(component, id) AS cluster_id",
        "nvl(component_size, 1) AS cluster_size",
    )
