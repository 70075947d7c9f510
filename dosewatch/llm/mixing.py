"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Each source is first repeated for as many full epochs as its target allows. Filling the remainder is
a subset-sum problem over the source's histogram of document lengths, so the solver sees one row per
distinct length regardless of the document count. The solver picks how many documents of each length
to select, and a seeded hash determines which ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewatch.functions.sql import exprs
from dosewatch.llm.tables import unique_column_name
from dosewatch.sources.scratch import materialize, materialize_with_size

WORD_COUNT_SQL = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

# Documents with the same source and length are ranked in this many separate hash buckets.
_NUM_BUCKETS = 4096
_PLAN_JOIN_KEYS = ("doc_id", "source", "text_hash")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_repeats: float = 1.0,
    size: str = WORD_COUNT_SQL,
    exact_budget: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row of (`doc_id`, `source`, `text`) go into the mix.

    `weights` either maps source names to weights (unlisted sources get 0), or is a sequence cycled
    over the sources in code point order, nulls last. `total_share` of all tokens is allocated to
    the sources by weight. Each `target` is capped at `max_repeats` times the `source_size`, and
    the excess is redistributed by weight. `size` is the SQL expression for a document's token
    count. The last `exact_budget` tokens of each target are filled by dynamic programming: exactly
    if the lengths allow, otherwise as closely as possible. The result is deterministic for a given
    input and seed, regardless of partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and get no copies. Every
    row counts as a document, even if its id is null or duplicated. Other columns are ignored, and
    empty input gives empty output.
    """
    doc_sizes = materialize(
        docs.selectExpr(
            "doc_id",
            "source",
            "xxhash64(text) AS text_hash",
            f"greatest({size}, 0L) AS size",
        )
    )
    # Wrap the source in a struct to make the join key null-safe.
    keyed = doc_sizes.selectExpr(
        "*", "struct(source) AS key", f"xxhash64({seed}L, doc_id, text_hash) AS draw"
    ).withColumn("lot", F.expr(f"pmod(draw, {_NUM_BUCKETS})"))
    histogram = materialize(
        keyed.groupBy("key", "size").agg(F.expr("count(*) AS documents"))
    )
    sources = histogram.groupBy("key").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    targets = _allocate_token_budgets(
        sources.withColumn("weight", _source_weight_column(weights)),
        total_share,
        max_repeats,
    )
    quotas = materialize_with_size(
        _compute_quotas(histogram.join(targets, "key"), exact_budget, seed)
    )
    ranked = _rank_within_length(keyed).join(quotas.for_join(), ["key", "size"])
    copies_sql = "IF(size = 0, 0, epochs + int(rank <= quota))"
    return ranked.selectExpr(
        *_PLAN_JOIN_KEYS, "size", "source_size", "target", f"{copies_sql} AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, keeping all columns.

    Rows with the same id, source and text are interchangeable: one is used for all their copies.
    """
    key_col, copies_col, rows_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "rows")
    )
    copy_counts = materialize_with_size(
        plan.groupBy(F.struct(*_PLAN_JOIN_KEYS).alias(key_col))
        .agg(*exprs(f"sum(copies) AS {copies_col}", f"count(*) AS {rows_col}"))
        .filter(f"{copies_col} > 0")
        .selectExpr(f"{key_col}.*", copies_col, rows_col)
    )
    keyed = docs.withColumn(
        key_col, F.expr("struct(doc_id, source, xxhash64(text) AS text_hash)")
    )
    lookup = copy_counts.for_join().select(
        F.struct(*_PLAN_JOIN_KEYS).alias(key_col), copies_col, rows_col
    )
    selected = keyed.join(lookup.filter(f"{rows_col} = 1"), key_col)
    if not copy_counts.rows.filter(f"{rows_col} > 1").isEmpty():
        selected = selected.union(
            keyed.join(lookup.filter(f"{rows_col} > 1"), key_col).dropDuplicates(
                [key_col]
            )
        )
    return selected.withColumn(
        rows_col, F.expr(f"explode(sequence(1, {copies_col}))")
    ).drop(key_col, copies_col, rows_col)


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    reserve: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Choose how many of the `counts` documents of each positive length best fill `budget`.

    Most of the budget is filled by sampling the same fraction of every length, which preserves the
    source's length distribution. Up to `reserve` tokens, or twice the maximum length if that is
    larger, are left to `nearest_subset_sum`.
    """
    reserve = max(reserve, 2 * int(lengths.max(initial=0)))
    fraction = max(budget - reserve, 0) / max(int(lengths @ counts), 1)
    selected = np.floor(counts * fraction).astype(np.int64)
    remaining = budget - int(lengths @ selected)
    # Round up in a random order biased towards the largest fractional remainders.
    for index in np.argsort(rng.random(len(lengths)) - (counts * fraction - selected)):
        if remaining > reserve and selected[index] < counts[index]:
            selected[index] += 1
            remaining -= int(lengths[index])
    order = rng.permutation(len(lengths))
    selected[order] += nearest_subset_sum(
        lengths[order], (counts - selected)[order], remaining
    )
    return selected


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts per length whose total is closest to `budget`; ties go to the lower total.

    This is a bounded knapsack with binary splitting: each count is split into chunks of 1, 2, 4
    and so on. Each sum stores only the chunk that first reached it, so memory is O(budget).
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int64)
    chunks = []
    for index, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        remaining = min(count, 2 * budget // length)
        chunk_size = 1
        while remaining and not reachable[budget]:
            chunk_size = min(chunk_size, remaining)
            weight = chunk_size * length
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums], backpointers[new_sums] = True, len(chunks)
            chunks.append((index, chunk_size, weight))
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, chunk_size, weight = chunks[backpointers[total]]
        selected[index] += chunk_size
        total -= weight
    return selected


def _source_weight_column(
    weights: Mapping[str | None, float] | Sequence[float],
) -> Column:
    if isinstance(weights, Mapping):
        source = F.col("key.source")
        cases = (
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = F.expr(
        f"(row_number() OVER (ORDER BY key.source NULLS LAST) - 1) % {len(weights)}"
    )
    return F.get(F.lit([float(value) for value in weights]), weight_index)


def _allocate_token_budgets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Allocate each source's token `target` by water-filling, given one row per source.

    Sources reach their caps in order of cap-to-weight ratio. Capping all sources before a given one
    yields a level (tokens per unit weight) for the rest. The highest such level is the one at which
    none of the rest exceeds its cap.
    """
    with_caps = sources.selectExpr(
        "*", f"IF(weight > 0, {max_repeats}D * source_size, 0) AS cap"
    )
    window_sql = "ORDER BY try_divide(cap, weight), key ROWS BETWEEN"
    total_sql = f"{total_share}D * sum(source_size) OVER ()"
    preceding_cap_sql = (
        f"coalesce(sum(cap) OVER ({window_sql} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    )
    preceding_weight_sql = f"coalesce(sum(weight) OVER ({window_sql} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    level_sql = f"try_divide({total_sql} - {preceding_cap_sql}, sum(weight) OVER () - {preceding_weight_sql})"
    return with_caps.selectExpr("*", f"{level_sql} AS level").selectExpr(
        "key", "source_size", "least(cap, weight * max(level) OVER ()) AS target"
    )


def _compute_quotas(histogram: DataFrame, exact_budget: int, seed: int) -> DataFrame:
    """Add each source's number of full `epochs` and the `quota` of extra documents per length."""
    budgets = histogram.selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        f"shiftrightunsigned(xxhash64({seed}L, key), 1) AS seed",
        "CAST(NULL AS long) AS quota",
    )

    def fit_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        first_row = source.slice(0, 1).to_pylist()[0]
        budget = round(
            first_row["target"] - first_row["epochs"] * first_row["source_size"]
        )
        lengths = source["size"].to_numpy()
        counts = source["documents"].to_numpy()
        quota = np.zeros(len(source), np.int64)
        rng = np.random.default_rng(first_row["seed"])
        nonempty = lengths > 0
        quota[nonempty] = fit_budget(
            lengths[nonempty], counts[nonempty], budget, exact_budget, rng
        )
        return source.drop_columns("quota").append_column("quota", pa.array(quota))

    return (
        budgets.groupBy("key")
        .applyInArrow(fit_source_quotas, budgets.schema.toNullable())
        .drop("seed")
    )


def _rank_within_length(keyed: DataFrame) -> DataFrame:
    """Rank the documents of each source and length by seeded hash, bucket by bucket."""
    bucket_counts = keyed.groupBy("key", "size", "lot").agg(
        F.expr("count(*) AS members")
    )
    offset_sql = (
        "sum(members) OVER (PARTITION BY key, size ORDER BY lot) - members AS before"
    )
    local_rank_sql = (
        "row_number() OVER (PARTITION BY key, size, lot ORDER BY draw, doc_id)"
    )
    bucket_offsets = bucket_counts.selectExpr("key", "size", "lot", offset_sql)
    return keyed.join(bucket_offsets, ["key", "size", "lot"]).selectExpr(
        "*", f"before + {local_rank_sql} AS rank"
    )
