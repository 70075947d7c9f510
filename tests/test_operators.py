"""Tests for the generic operators against brute-force results, with and without skew handling."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dosewatch.operators import intervals, ordered, skew
from dosewatch.operators.components import connected_components
from dosewatch.operators.hierarchy import find_ancestors
from dosewatch.operators.itemsets import count_pairs, find_frequent_itemsets
from dosewatch.operators.joins import lookup_join
from dosewatch.operators.keywords import match_keywords
from dosewatch.operators.medians import exact_median
from dosewatch.operators.spans import merge_spans
from dosewatch.sources.scratch import materialize, materialize_with_size
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    configured,
    day,
    make_df,
    physical_plan,
)

SKEWED_KEYS = ["hot"] * 6 + ["warm"] * 2 + ["a", "b"]
INTERVALS_SCHEMA = "id bigint, key string, start bigint, stop bigint"
POINTS_SCHEMA = "point bigint, key string, time bigint"


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture
def spans(rng):
    starts = [rng.randrange(30) for _ in range(120)]
    stops = [
        rng.choice([None, start - 3, start - 1, start, start + 2, start + 9])
        for start in starts
    ]
    return [
        (n, rng.choice(SKEWED_KEYS), *bounds)
        for n, bounds in enumerate(zip(starts, stops))
    ]


@pytest.fixture
def points(rng):
    return [
        (n, rng.choice([*SKEWED_KEYS, "lonely"]), rng.randrange(-2, 40))
        for n in range(90)
    ]


def is_point_in_interval(point, span) -> bool:
    (_, key, time), (_, span_key, start, stop) = point, span
    return key == span_key and start <= time and (stop is None or time <= stop)


@pytest.mark.parametrize("descending", [False, True])
def test_with_running_aggregates(spark, either_way, rng, descending):
    keys = [*SKEWED_KEYS, None, None]
    rows = [
        (rng.choice(keys), n // 7, n, rng.choice([None, n % 11])) for n in range(150)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3], reverse=descending):
        preceding = values_by_key[row[0]]
        non_null = [value for value in preceding if value is not None]
        previous = preceding[-1] if preceding else None
        extremes = max(non_null, default=None), min(non_null, default=None)
        expected.append((*row, sum(non_null), *extremes, previous))
        preceding.append(row[3])
    result_df = ordered.with_running_aggregates(
        make_df(
            spark,
            "key string, time bigint, id bigint, v bigint",
            rng.sample(rows, len(rows)),
        ),
        ["key"],
        ["time", "id"],
        descending=descending,
        total=ordered.total("v"),
        high=ordered.running_max("v"),
        low=ordered.running_min("v"),
        last=ordered.previous_value("v"),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, either_way, points, spans, forward):
    def find_as_of_match(key, time):
        key_records = [
            (start, n, stop) for n, span_key, start, stop in spans if span_key == key
        ]
        candidates = [record for record in key_records if (record[0] > time) == forward]
        return (min if forward else max)(candidates, default=(None, None, None))

    left_df = make_df(spark, POINTS_SCHEMA, points)
    right_df = make_df(spark, INTERVALS_SCHEMA, spans)
    result_df = ordered.as_of_join(
        left_df, right_df, ["key"], "time", ["start", "id"], forward
    )
    assert_same_rows(
        result_df, [(*point, *find_as_of_match(*point[1:])) for point in points]
    )


def test_join_active(spark, either_way, points, spans):
    input_dfs = make_df(spark, POINTS_SCHEMA, points), make_df(
        spark, INTERVALS_SCHEMA, spans
    )
    joined_df = intervals.join_active(*input_dfs, ["key"], "time")
    expected = [
        (point[0], span[0])
        for point in points
        for span in spans
        if is_point_in_interval(point, span)
    ]
    assert_same_rows(joined_df.select("point", "id"), expected)


def test_count_active(spark, either_way, points, spans):
    input_dfs = make_df(spark, POINTS_SCHEMA, points), make_df(
        spark, INTERVALS_SCHEMA, spans
    )
    expected = [
        (*point, sum(is_point_in_interval(point, span) for span in spans))
        for point in points
    ]
    assert_same_rows(
        intervals.count_active(*input_dfs, ["key"], "time", "active"), expected
    )


def test_count_points(spark, either_way, points, spans):
    valid_spans = [span for span in spans if span[3] is None or span[2] <= span[3]]
    times_by_span = {
        span[0]: [point[2] for point in points if is_point_in_interval(point, span)]
        for span in valid_spans
    }
    input_dfs = make_df(spark, INTERVALS_SCHEMA, spans), make_df(
        spark, POINTS_SCHEMA, points
    )
    expected = [
        (n, len(times), min(times, default=None)) for n, times in times_by_span.items()
    ]
    assert_same_rows(
        intervals.count_points(*input_dfs, ["key"], "time", by=["id"]), expected
    )


def test_count_spanning(spark, either_way, rng):
    # Use timestamps that differ only in their low, middle or high bits.
    offsets = [0, 1, 255, 256, 257, 2**16, 2**32 - 1, 2**32, 2**47, -(2**55)]
    times = [
        day(0) + timedelta(microseconds=a + b) for a in offsets for b in offsets[:-1]
    ]
    ranges = [
        (n, rng.choice(SKEWED_KEYS), *sorted(rng.sample(times, 2))) for n in range(30)
    ]
    stops = rng.choices([*times, *[None] * 9], k=100)
    spans = [
        (n, rng.choice(SKEWED_KEYS), rng.choice(times), stop)
        for n, stop in enumerate(stops)
    ]
    counts_df = intervals.count_spanning(
        make_df(
            spark,
            "range int, key string, low timestamp_ntz, high timestamp_ntz",
            ranges,
        ),
        make_df(
            spark, "id int, key string, start timestamp_ntz, stop timestamp_ntz", spans
        ),
        ["key"],
    )
    expected = Counter(
        n
        for n, key, *bounds in ranges
        for span in spans
        if all(is_point_in_interval((n, key, bound), span) for bound in bounds)
    )
    assert_same_rows(counts_df.groupBy("range").sum("pairs"), expected.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, points, how):
    facts_df = make_df(
        spark, POINTS_SCHEMA, points + [(n, None, 0) for n in range(100, 130)]
    )
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    with configured(spark, LARGE_INPUT_CONF):
        salted_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_df)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how).collect())


def test_with_row_number_handles_counter_gaps(spark, either_way):
    rng, expected = random.Random(0), []
    for key in ("a", "b", None):
        lines = sorted(rng.sample(range(-20, 200), 60))
        sort_keys = [
            (file, line) for file in (None, 2, 10) for line in (None, *lines, 2**40)
        ]
        expected += [
            (key, *sort_key, row_number)
            for row_number, sort_key in enumerate(sort_keys)
        ]
    df = make_df(
        spark, "key string, file int, line bigint", rng.sample(expected, len(expected))
    )
    numbered_df = ordered.with_row_number(
        df, ["key"], ["file", "line"], "n", ends_in_counter=True
    )
    assert_same_rows(numbered_df, expected)


def test_skewed_key_with_tied_times_is_split_into_balanced_slices(spark):
    df = spark.range(90_000).selectExpr(
        "id", "IF(id < 30000, -1, id) AS key", "0 AS time"
    )
    skew_profile = skew.detect_skew(df, ["key"], ["time", "id"], rows_per_slice=1_000)
    slice_sizes_df = skew_profile.slices().place(df).groupBy("key", skew.SLICE).count()
    assert skew_profile.groups.count() == 1
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


def test_slice_size_is_bounded_with_many_groups_and_boundaries(spark):
    df = spark.range(800_000).selectExpr("id", "IF(id < 500000, -1, id % 1500) AS key")
    slices = skew.detect_skew(df, ["key"], ["id"], rows_per_slice=32).slices()
    grouped = slices.place(df).groupBy("key", skew.SLICE)
    slice_stats = sorted(grouped.agg(F.min("id"), F.max("id"), F.count("*")).collect())
    assert len(slices.levels) == 3 and len(slice_stats) > 20_000
    assert max(row[-1] for row in slice_stats) < 80
    assert all(
        a[3] < b[2] for a, b in zip(slice_stats, slice_stats[1:]) if a.key == b.key
    )


def test_highly_compressible_table_is_sliced_and_not_broadcast(spark):
    df = materialize(spark.range(1_000_000).selectExpr("'shared' AS key", "0 AS time"))
    assert (
        not materialize_with_size(df).fits_broadcast
        and materialize_with_size(df.distinct()).fits_broadcast
    )
    assert skew.detect_skew(df, ["key"]).most_slices > 40


def test_top_k_rows_are_ranked_in_order(spark):
    df = make_df(
        spark, "name string, score int", [("b", 2), ("a", 2), ("c", 9), ("d", 1)]
    )
    top_rows = ordered.top_k_rows(df, 3, "-score", "name").collect()
    assert top_rows == [(1, "c", 9), (2, "a", 2), (3, "b", 2)]


@pytest.mark.parametrize("max_step", [1, 4])
def test_merge_spans(spark, rng, max_step):
    offsets = [
        (rng.choice(SKEWED_KEYS), rng.randrange(300), rng.choice([0, 1, 5, 20]))
        for _ in range(60)
    ]
    origin, expected = date(2020, 1, 1), []
    for key in set(SKEWED_KEYS):
        days = sorted(
            {start + d for k, start, n in offsets if k == key for d in range(n + 1)}
        )
        runs = [[days[0]]]
        for previous_day, current_day in zip(days, days[1:]):
            runs += [[]] * (current_day - previous_day > max_step)
            runs[-1].append(current_day)
        for run in runs:
            row_count = sum(k == key and start in run for k, start, _ in offsets)
            bounds = origin + timedelta(run[0]), origin + timedelta(run[-1])
            expected.append((key, *bounds, row_count, len(run)))
    input_rows = [
        (key, origin + timedelta(a), origin + timedelta(a + n)) for key, a, n in offsets
    ]
    df = make_df(spark, "key string, first_day date, last_day date", input_rows)
    assert_same_rows(merge_spans(df, ["key"], max_step), expected)


def test_exact_median(spark, either_way, rng):
    histogram = [
        (rng.choice(SKEWED_KEYS), rng.randrange(50) / 4, rng.randint(1, 3))
        for _ in range(90)
    ]
    histogram += [("even", 1.0, 2), ("even", 4.0, 2), ("huge", 1.7e308, 2)]
    values = defaultdict(list)
    for key, value, frequency in histogram:
        values[key] += [value / 2] * frequency
    expected = [
        (key, 2 * statistics.median(halves), len(halves))
        for key, halves in values.items()
    ]
    df = make_df(spark, "key string, value double, n bigint", histogram)
    assert_same_rows(exact_median(df, ["key"], "value", "n", "median"), expected)


def test_connected_components_on_chain_and_star_graphs(spark, rng):
    chain = rng.sample(range(1000, 1200), 200)
    links = [
        (node, f"step {n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "star") for node in range(5, 305)] + [
        (1, None),
        (2, None),
        (3, "alone"),
    ]
    expected = [(node, 1000, 200) for node in chain] + [
        (node, 5, 300) for node in range(5, 305)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "node int, link string", links)), expected
    )


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {n: n + 1 for n in range(20)} | {
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        34: 34,
        35: None,
    }
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents.keys() - chain:
            chain.append(parents[chain[-1]])
        expected += [(node, ancestor) for ancestor in chain]
    assert_same_rows(
        find_ancestors(make_df(spark, "node int, parent int", parents.items())),
        expected,
    )


def test_count_pairs_across_tiles(spark, rng):
    baskets = [
        sorted(rng.sample("abcdefghijk", rng.choice([0, 1, 2, 3, 7, 11])))
        for _ in range(40)
    ]
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts_df = count_pairs(
        make_df(spark, "items array<string>", zip(baskets)), tile_items=3
    )
    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])


def test_itemset_support_requires_same_basket_and_counts_distinct_owners(spark):
    baskets = [
        (1, "abc"),
        (1, "abc"),
        (1, "ad"),
        (2, "abc"),
        (2, "d"),
        (3, "ab"),
        (3, "cd"),
    ]
    df = make_df(
        spark, "owner int, items array<string>", [(o, list(i)) for o, i in baskets]
    )
    actual = {
        "".join(items): support
        for items, support in find_frequent_itemsets(df, 2).collect()
    }
    assert actual == {
        "a": 3,
        "b": 3,
        "c": 3,
        "d": 3,
        "ab": 3,
        "ac": 2,
        "bc": 2,
        "abc": 2,
    }


def test_match_keywords(spark):
    texts = ["", "a", "ABAB", "x" * 3_000 + "Éclair", "1.5% gel", "125 gel", "a😀b"]
    keywords = ["", "a", "ab", "bab", "abba", "éCLAIR", "1.5%", "_", "😀b"]
    matches_df = match_keywords(
        make_df(spark, "t string", zip(texts)),
        "t",
        make_df(spark, "k string", zip(keywords)),
        "k",
    )
    assert_same_rows(
        matches_df, [(t, k) for t in texts for k in keywords if k.lower() in t.lower()]
    )
