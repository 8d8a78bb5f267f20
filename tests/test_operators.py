"""Test generic operators against brute-force results on their default and large-scale paths."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from stampbook.operators.calendar import build_calendar, with_effective_date
from stampbook.operators.components import connected_components
from stampbook.operators.cooccurrence import count_cooccurrences
from stampbook.operators.hierarchy import find_ancestors, find_root_paths
from stampbook.operators.id_sets import IdRanges, build_bitmap, anti_join_bitmap
from stampbook.operators.joins import (
    BROADCAST_BYTES_SETTING,
    LEFT_DRIVEN_JOINS,
    Lookup,
    salted_join,
)
from stampbook.operators.quantiles import compute_medians
from stampbook.operators.sessions import merge_sessions
from stampbook.operators.similarity import find_similar_sets
from stampbook.operators.skew import build_hot_key_condition
from stampbook.operators.stacking import union_tables
from stampbook.operators.windows import with_previous_value, with_running_totals
from tests.comparison import assert_same_rows, get_query_plan
from tests.tables import session_settings


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 12 partitions, split evenly between key 0, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 6000, 1, 12).withColumn("key", key)


def test_hot_key_condition_matches_frequent_keys_including_null(skewed, large_scale):
    hot_keys_df = (
        skewed.where(build_hot_key_condition(skewed, ["key"])).select("key").distinct()
    )
    assert_same_rows(hot_keys_df, [(0,), (None,)])
    assert build_hot_key_condition(skewed, ["id"]) is None


@pytest.mark.parametrize("how", LEFT_DRIVEN_JOINS)
def test_salted_join_matches_unsalted_join(spark, skewed, large_scale, how):
    rows = [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (-1, "e")]
    right_df = spark.createDataFrame(rows, "key bigint, label string")
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, large_scale):
    joined_df = salted_join(skewed, spark.range(1).toDF("key"), ["key"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_salted_join_rejects_join_types_that_return_replicated_rows(skewed):
    with pytest.raises(ValueError, match="Join type"):
        salted_join(skewed, skewed, ["key"], "full")


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, large_scale):
    def get_join_plan(label_length):
        labels_df = (
            spark.range(10)
            .toDF("key")
            .withColumn("label", F.repeat(F.lit("x"), label_length))
        )
        return get_query_plan(Lookup.measure(labels_df, ["key"]).attach(skewed))

    with session_settings(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        assert "BroadcastHashJoin" in get_join_plan(1)
        assert "BroadcastHashJoin" not in get_join_plan(1000)


@pytest.mark.parametrize("slices", ["at div 7", "CASE WHEN key = 0 THEN at div 7 END"])
def test_sliced_windows_match_unsliced_windows(spark, rng, slices):
    rows = [
        (rng.choice([0, 0, 1, 2]), rng.randrange(60), value)
        for value in range(-50, 150)
    ]
    df = spark.createDataFrame(rows, "key int, at int, value int")

    totals_df = with_running_totals(
        df, ["key"], ["at"], F.expr(slices), {"sum": F.col("value")}
    )
    expected_totals = [
        sum(v for k, a, v in rows if k == key and a <= at) for key, at, _ in rows
    ]
    assert_same_rows(
        totals_df, [(*row, total) for row, total in zip(rows, expected_totals)]
    )

    steps_df = df.withColumn("step", F.struct("at", "value"))
    lagged_df = with_previous_value(steps_df, ["key"], "step", F.expr(slices), "before")
    row_pairs = pairwise([(None, None, None), *sorted(rows)])
    expected = [
        (row[2], prev[2] if prev[0] == row[0] else None) for prev, row in row_pairs
    ]
    assert_same_rows(lagged_df.select("value", "before.value"), expected)


def test_id_ranges_cover_ids_and_bitmap_membership_is_exact(spark):
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1, *range(10**6, 10**9, 10**7)]
    absent_ids = [-64, -2, 1, 65, 2**63 - 2, 10**6 + 1]
    known_df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    probe_df = spark.createDataFrame(
        [(n,) for n in [*ids, *absent_ids, 10**15]], "id bigint"
    )
    id_ranges = IdRanges.of(known_df, "id")
    assert id_ranges.count == len(ids) and len(id_ranges.ranges) == 16
    assert known_df.where(id_ranges.cover("id")).count() == len(ids)
    assert (10**15,) not in probe_df.where(id_ranges.cover("id")).collect()
    unmatched_df = anti_join_bitmap(
        probe_df, F.col("id"), id_ranges.part_of(build_bitmap(known_df, F.col("id")))
    )
    assert_same_rows(unmatched_df, [(n,) for n in [*absent_ids, 10**15]])


def test_medians_are_exact(spark, rng):
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(1000)],
        "narrow": [2 + rng.random() * 1e-9 for _ in range(501)],
        "ties": [1.0] * 50 + [9.0] * 50,
        "extremes": [-1.7e308, -0.0, 0.0, 1e-300, 1.7e308],
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("unknown", None)], "key string, value double")
    medians = dict(compute_medians(df, ["key"], "value").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_calendar_includes_both_bounds_and_is_empty_for_reversed_range(spark):
    assert build_calendar(spark, date(2024, 2, 28), date(2024, 3, 1)).count() == 3
    assert build_calendar(spark, date(2024, 3, 1), date(2024, 2, 28)).count() == 0


def test_effective_date_is_latest_start_on_or_before_each_day(spark):
    calendar_df = build_calendar(spark, date(2024, 1, 1), date(2024, 1, 6))
    starts_df = spark.createDataFrame(
        [(date(2024, 1, day),) for day in (2, 4, 4)], "start date"
    )
    result_df = with_effective_date(calendar_df, F.col("day"), starts_df).select(
        F.day("day"), F.day("start")
    )
    assert dict(result_df.collect()) == {1: None, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4}


def test_union_casts_conflicting_types_to_string(spark):
    first_df = spark.createDataFrame([(2**53 + 1, 1)], "card bigint, n int")
    second_df = spark.createDataFrame(
        [(2, 0.5, "x")], "n bigint, card double, `a.b` string"
    )
    union_df = union_tables([first_df, second_df])
    assert union_df.dtypes == [("card", "string"), ("n", "bigint"), ("a.b", "string")]
    assert_same_rows(union_df, [("9007199254740993", 1, None), ("0.5", 2, "x")])


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, rng, large_scale
):
    nodes = rng.sample(range(-(10**17), 10**17), 900)
    chain = nodes[:600]
    star = nodes[600:890]
    cycle = nodes[890:899]
    singleton = nodes[899:]
    star_edges = [(star[0], neighbor) for neighbor in star]
    edges = [
        *pairwise(chain),
        *star_edges,
        *pairwise(cycle * 2),
        *pairwise(singleton * 2),
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = connected_components(edges_df)
    groups = (chain, star, cycle, singleton)
    assert_same_rows(
        result_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


def test_root_paths_handle_deep_hierarchies_cycles_and_orphans(spark):
    chain_edges = [(0, None), *[(node + 1, node) for node in range(150)]]
    invalid_edges = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        (-5, -4),
        (-6, -99),
        (-7, -6),
    ]
    result_df = find_root_paths(
        spark.createDataFrame(chain_edges + invalid_edges, "node bigint, parent bigint")
    )
    expected = [(node, "rooted", list(range(node + 1))) for node, _ in chain_edges]
    expected += [
        (node, "cycle" if node > -6 else "orphan", None) for node, _ in invalid_edges
    ]
    assert_same_rows(result_df, expected)


def test_ancestors_handle_multiple_parents_and_cycles(spark, rng):
    edges = [
        (node, rng.choice([None, *range(40)])) for node in [*range(40), *range(15)]
    ]
    edges += [(node + 1, node) for node in range(39, 70)]
    expected = {(node, node) for node, _ in edges}
    for _ in edges:
        expected |= {
            (start, parent)
            for start, ancestor in expected
            for node, parent in edges
            if node == ancestor
        }
    result_df = find_ancestors(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert_same_rows(result_df, [pair for pair in expected if pair[1] is not None])


@pytest.mark.parametrize("min_count", [1, 3, 5])
def test_cooccurrence_counts_match_brute_force(spark, rng, min_count):
    sets = [rng.sample(range(50), rng.choice([1, 2, 3, 4, 9, 20])) for _ in range(80)]
    sets += [list(range(70))] * 2 + [list(range(10, 75)), []] + sets[:10]
    sets_df = spark.createDataFrame([(items,) for items in sets], "items array<bigint>")
    item_counts = Counter(item for items in sets for item in items)
    pair_counts = Counter(
        pair for items in sets for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(sets))
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert_same_rows(count_cooccurrences(sets_df, min_count, tile_items=4), expected)


def test_cooccurrence_counts_large_set_without_generating_all_pairs(spark):
    last_item = F.when(F.col("id") == 0, 300_000).otherwise(2)
    sets_df = spark.range(5).select(F.sequence(F.lit(1), last_item).alias("items"))
    assert_same_rows(count_cooccurrences(sets_df, min_count=5), [(1, 2, 5, 5, 5, 5)])


def test_similarity_is_estimated_for_sets_larger_than_sketch_size(spark):
    start_by_owner = {1: 0, 2: 0, 3: 20_000, 4: 40_000, 5: 95_000, 6: 500_000}
    member_col = F.explode(
        F.array_append(F.sequence("start", F.col("start") + 59_999), -1)
    )
    owners_df = spark.createDataFrame(
        list(start_by_owner.items()), "owner int, start int"
    )
    similar_pairs = find_similar_sets(
        owners_df.withColumn("member", member_col), 0.15
    ).collect()
    expected = {
        (1, 2): 1,
        (1, 3): 0.5,
        (2, 3): 0.5,
        (3, 4): 0.5,
        (1, 4): 0.2,
        (2, 4): 0.2,
    }
    assert {pair[:2]: pair.similarity for pair in similar_pairs} == pytest.approx(
        expected, abs=0.03
    )
    assert {pair[2:4] for pair in similar_pairs} == {(60_001, 60_001)}


def test_incremental_session_merge_matches_single_pass(spark, rng):
    offsets = [
        timedelta(minutes=10 * rng.randrange(300), microseconds=n % 2)
        for n in range(300)
    ]
    events = sorted(
        (rng.randrange(2), datetime(1969, 12, 31) + offset) for offset in offsets
    )
    sessions = defaultdict(list)
    for key, event_time in events:
        if not sessions[key] or event_time - sessions[key][-1][-1] > timedelta(
            minutes=30
        ):
            sessions[key].append([])
        sessions[key][-1].append(event_time)
    expected = [
        (key, session[0], session[-1], len(session))
        for key in sessions
        for session in sessions[key]
    ]

    schema = "key int, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint"
    intervals = [(key, event_time, event_time, 1) for key, event_time in events]
    batch_dfs = [spark.createDataFrame(intervals[i::3], schema) for i in range(3)]
    session_dfs = [merge_sessions(batch_df, ["key"], 30) for batch_df in batch_dfs]
    assert_same_rows(merge_sessions(union_tables(session_dfs), ["key"], 30), expected)


def test_stored_lookup_joins_on_struct_key_above_broadcast_limit(spark, large_scale):
    key = F.struct(
        F.least("id", F.lit(3)).alias("number"), F.lit("a").alias("text")
    ).alias("key")
    lookup = Lookup.store(
        spark.range(2, 4).select(key, F.col("id").alias("found")), ["key"]
    )
    joined_df = lookup.attach(spark.range(500).select(key))
    assert not lookup.is_small
    assert_same_rows(joined_df.groupBy("found").count(), [(None, 2), (2, 1), (3, 497)])
