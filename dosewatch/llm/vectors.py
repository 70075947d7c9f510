"""Validation, sampling and linear algebra helpers shared by the embedding operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewatch.llm.arrays import as_matrix
from dosewatch.llm.tables import sample_by_hash
from dosewatch.sources.scratch import SizedTable, materialize_with_size

# Spark sorts NaN above infinity, so one comparison rules out both.
_IS_VALID_VECTOR = """vec_id IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""


def filter_valid_vectors(
    embeddings: DataFrame, *extra_exprs: str, dimension: int | None = None
) -> SizedTable:
    """Return (`id`, `vector`, `extra_exprs`) for the valid rows of (`vec_id`, `embedding`).

    A valid row has a non-null id and a finite, non-zero vector of length `dimension` (by default,
    the most common length). Rows are deduplicated by id, keeping the vector that sorts highest.
    """
    valid_df = embeddings.filter(_IS_VALID_VECTOR)
    if dimension is None:
        (dimension,) = valid_df.selectExpr(
            "coalesce(mode(size(embedding), true), 0)"
        ).first()
    df = valid_df.filter(f"size(embedding) = {dimension}")
    df = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector", *extra_exprs)
    order_by = ", ".join(f"{name} DESC" for name in df.columns[1:])
    rank = F.expr(f"row_number() OVER (PARTITION BY id ORDER BY {order_by})")
    return materialize_with_size(
        df.withColumn("rank", rank).filter("rank = 1").drop("rank")
    )


def sample_vectors(vectors: SizedTable, limit: int, seed: int) -> dict[str, np.ndarray]:
    """Collect a seeded sample of up to `limit` rows, sorted by id, with `vector` as a matrix."""
    sample = (
        sample_by_hash(vectors.rows, limit, "id", seed, vectors.count)
        .toArrow()
        .sort_by("id")
    )
    return {
        name: as_matrix(values) if name == "vector" else values.to_numpy()
        for name, values in zip(sample.column_names, sample.columns)
    }


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squares cannot overflow. Preserves cosine similarity."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    vectors = rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
