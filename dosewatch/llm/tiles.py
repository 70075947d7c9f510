"""Pairwise comparison of the rows within each group, in tasks of bounded size.

A row is a query (`asks`), a candidate (`offers`), or both. A group with too many of either is split
into a grid of tiles, so that every query-candidate pair falls in exactly one tile. Each tile is
compared in memory and returns only its results: pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosewatch.functions.sql import exprs
from dosewatch.llm.arrays import run_bounds
from dosewatch.sources.scratch import materialize_with_size

Tile = Mapping[str, np.ndarray]
Decoders = Mapping[str, Callable[[pa.Array], np.ndarray]]


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    compare: Callable[[Tile], Sequence[np.ndarray] | None],
    schema: str,
    decoders: Decoders,
    payload: DataFrame | None = None,
    row_weight: str = "1",
) -> DataFrame:
    """Run `compare` on tiles of up to roughly `block_rows` queries and `block_rows` candidates.

    `df` must have non-null `keys`, an `id` that is unique within its group, and the flags `asks`
    and `offers`. `compare` receives the columns as arrays (`decoders` override the default
    conversion) and returns the columns of `schema`, or None. `payload` holds extra columns to join
    on `id`. If rows vary in size, `row_weight` is a SQL expression for how many rows each counts as.
    """
    tile_keys = [*keys, "ask_block", "offer_block"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, tile_keys):
            columns = {
                name: decoders.get(name, _to_numpy)(batch[name])
                for name in batch.schema.names
            }
            tiles = (
                {name: values[start:stop] for name, values in columns.items()}
                for start, stop in pairwise(bounds.tolist())
            )
            results = (
                compare(t) for t in tiles if t["asks"].any() and t["offers"].any()
            )
            if matches := list(filter(None, results)):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*matches))), schema=arrow_schema
                )

    tiled = _assign_tiles(df, keys, block_rows, row_weight)
    tiled = tiled if payload is None else tiled.join(payload, "id")
    return repartition_and_sort(tiled, tile_keys).mapInArrow(compare_partition, schema)


def repartition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make each group's rows contiguous within one partition, as `rebatch_by_group` requires."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to group boundaries, each with the offsets of its groups.

    For millions of tiny groups, this is far cheaper than one call from Spark per group.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = run_bounds(*(_to_numpy(batch[key]) for key in keys))[:-1]
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), bounds
        pending = [batch.slice(bounds[-1])] if len(bounds) else []
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _assign_tiles(
    df: DataFrame, keys: Sequence[str], block_rows: int, row_weight: str
) -> DataFrame:
    grids = df.groupBy(*keys).agg(
        *exprs(
            f"greatest(1, ceil(sum(IF(asks, {row_weight}, 0)) / {block_rows})) AS ask_blocks",
            f"greatest(1, ceil(sum(IF(offers, {row_weight}, 0)) / {block_rows})) AS offer_blocks",
        )
    )
    oversized = materialize_with_size(grids.where("ask_blocks > 1 OR offer_blocks > 1"))
    query_lambda = "b -> (pmod(xxhash64(id), ask_blocks), b + 0, true, false)"
    candidate_lambda = "b -> (b + 0, pmod(xxhash64(id), offer_blocks), false, true)"
    tiles_expr = f"""IF(ask_blocks IS NULL, array((0L, 0L, asks IS TRUE, offers IS TRUE)), concat(
        IF(asks, transform(sequence(0L, offer_blocks - 1), {query_lambda}), array()),
        IF(offers, transform(sequence(0L, ask_blocks - 1), {candidate_lambda}), array())))"""
    return df.join(oversized.for_join(), list(keys), "left").selectExpr(
        *(name for name in df.columns if name not in ("asks", "offers")),
        f"inline({tiles_expr}) AS (ask_block, offer_block, asks, offers)",
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
