"""Tests for the generic operators against naive reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from assayline.operators import ordered
from assayline.operators.chains import resolve_chains
from assayline.operators.histories import map_histories
from assayline.operators.ordered import OrderedGroups
from assayline.operators.rows import get_latest_per_key, get_latest_per_step
from assayline.operators.skew import (
    HOT_GROUP_ROWS,
    find_hot_groups,
    join_lookup,
    join_salted,
    prune_hot_groups,
)
from assayline.operators.timeline import Timeline, estimate_from_neighbours
from assayline.operators.upsert import (
    AmbiguousMergeError,
    raise_on_conflicts,
    split_by_keys,
    upsert,
    upsert_small_source,
)
from tests.support import assert_rows_equal, make_df, session_settings, collect_tuples

KEY_VALUE_SCHEMA = "key string, value int"
STEP_TIMELINE = Timeline(("key",), "step")


@pytest.fixture(params=["plain", "split"])
def any_plan(request, spark):
    """Run a test with default settings, then with hot groups split and automatic broadcast joins disabled."""
    large_table_settings = {
        HOT_GROUP_ROWS: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, large_table_settings if request.param == "split" else {}
    ):
        yield request.param


def make_skewed_rows(seed):
    """Generate rows with two hot keys (one of them null), long runs of null values and many exact duplicates."""
    rng = random.Random(seed)
    keys = rng.choices(["hot", None, "a", "b", "c"], [45, 25, 10, 10, 10], k=400)
    rows = [
        (key, step, None if 90 < step < 250 else rng.choice([None, 1, 2, 3]))
        for step, key in enumerate(keys)
    ]
    rows += [("hot", 1000, 7)] * 150 + [("hot", None, 9), ("hot", 1001, None)]
    rng.shuffle(rows)
    return rows


def test_window_measures_match_reference_implementation(spark, any_plan):
    rows, expected = make_skewed_rows(1), []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1]),
        )
        values = [value for _, _, value in group]
        for index, row in enumerate(group):
            preceding, following = values[:index][::-1], values[index + 1 :]
            lag_lead_values = [
                (preceding + [None])[0],
                (preceding + [None] * 12)[11],
                (following + [None])[0],
            ]
            nearest_non_null = [
                next((value for value in frame if value is not None), None)
                for frame in (preceding, following)
            ]
            expected.append(
                (
                    *row,
                    *lag_lead_values,
                    *nearest_non_null,
                    values[: index + 1].count(2),
                    values.count(2),
                )
            )

    is_two = F.col("value") == 2
    groups = OrderedGroups.of_any_size(
        make_df(spark, rows, "key string, step int, value int"), ["key"], ["step"]
    )
    measured = groups.measure(
        one_back=ordered.lag("value"),
        twelve_back=ordered.lag("value", 12),
        following=ordered.lead("value"),
        earlier=ordered.previous_non_null("value"),
        later=ordered.next_non_null("value"),
    ).measure(so_far=ordered.running_count(is_two), in_all=ordered.total_count(is_two))
    assert (groups.blocks is not None) == (any_plan == "split")
    assert_rows_equal(measured.rows(), expected)


def test_duplicate_rows_are_split_into_balanced_blocks(spark):
    duplicates_df = spark.range(80_000, numPartitions=16).select(
        F.lit("hot").alias("key"), F.lit(1).alias("step")
    )
    with session_settings(spark, {HOT_GROUP_ROWS: 10_000}):
        blocks_df = OrderedGroups.of_any_size(duplicates_df, ["key"], ["step"]).blocks
    sizes = [size for _, size in blocks_df.groupBy("_block").count().collect()]
    assert sum(sizes) == 80_000 and max(sizes) <= 20_000


def test_only_skewed_groups_above_threshold_are_hot(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 20).alias("key")
    )
    assert find_hot_groups(df, ["key"]) is None
    with session_settings(spark, {HOT_GROUP_ROWS: 1000}):
        assert collect_tuples(df.filter(find_hot_groups(df, ["key"])).distinct()) == [
            (-1,)
        ]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_and_salted_joins_match_plain_join(spark, any_plan, how):
    df = make_df(spark, make_skewed_rows(2), "key string, step int, value int")
    lookup_df = make_df(
        spark,
        [("hot", 1), ("a", None), (None, 3), (None, 4), ("other", 5)],
        "key string, found int",
    )
    expected = collect_tuples(df.join(lookup_df, "key", how))
    assert_rows_equal(join_lookup(df, lookup_df, ["key"], how), expected)
    assert_rows_equal(
        join_salted(
            df, lookup_df, "key", how, max_bytes=0 if any_plan == "split" else 9000
        ),
        expected,
    )


def test_upsert_updates_all_duplicates_and_does_not_match_null_keys(spark, any_plan):
    target_df = make_df(
        spark,
        [("a", 1), ("a", 2)] * 20 + [("b", 2)] * 20 + [(None, 9), ("d", 4)],
        KEY_VALUE_SCHEMA,
    )
    source_df = make_df(
        spark, [("a", 10), ("c", 3), ("c", 3), (None, 8), ("d", None)], KEY_VALUE_SCHEMA
    )
    raise_on_conflicts(target_df, source_df, ["key"])
    expected = (
        [("a", 10)] * 40
        + [("b", 2)] * 20
        + [("c", 3), ("c", 3), (None, 9), (None, 8), ("d", None)]
    )
    assert_rows_equal(
        upsert(target_df, source_df.select("value", "key"), ["key"]), expected
    )


@pytest.mark.parametrize("merge", [upsert, upsert_small_source])
def test_upsert_matches_row_by_row_merge(spark, any_plan, merge):
    """Cover hot keys across source and target, including matched keys, unmatched keys and keys containing nulls."""
    rng = random.Random(6)
    schema = "value int, key string, step int"
    keys = [(key, step) for key in ("a", "b", "", None) for step in (*range(12), None)]
    target_keys = rng.choices(keys, k=50) + [("a", 0), ("gone", 1), ("b", None)] * 60
    source_keys = [*{*rng.sample(keys, 25), ("a", 0)}] + [
        ("new", 1),
        ("b", None),
        (None, None),
    ] * 60
    target_rows, source_rows = (
        [(rng.choice([None, 1, 2]), *key) for key in side_keys]
        for side_keys in (target_keys, source_keys)
    )

    matches = {
        row[1:]: row
        for row in source_rows
        if None not in row[1:] and row[1:] in target_keys
    }
    expected = [matches.get(row[1:], row) for row in target_rows] + [
        row for row in source_rows if row[1:] not in matches
    ]
    assert_rows_equal(
        merge(
            make_df(spark, target_rows, schema),
            make_df(spark, source_rows, schema),
            ["key", "step"],
        ),
        expected,
    )


def test_raises_when_multiple_source_rows_match_target_key(spark):
    with pytest.raises(
        AmbiguousMergeError, match="2 source rows match the stored key key=a"
    ):
        raise_on_conflicts(
            make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA),
            make_df(spark, [("a", 10), ("a", 10)], KEY_VALUE_SCHEMA),
            ["key"],
        )


@pytest.mark.parametrize("is_small", [False, True])
def test_split_by_keys_uses_null_safe_equality(spark, any_plan, is_small):
    target_df = make_df(
        spark, [("a", 1)] * 20 + [("b", 2)] * 20 + [(None, 9)], KEY_VALUE_SCHEMA
    )
    source_rows = [("a", 5), ("a", 6), (None, 8)]
    matched_df, unmatched_df = split_by_keys(
        target_df, make_df(spark, source_rows, KEY_VALUE_SCHEMA), ["key"], is_small
    )
    assert_rows_equal(matched_df, [("a", 1)] * 20 + [(None, 9)])
    assert_rows_equal(unmatched_df, [("b", 2)] * 20)


def test_prune_hot_groups_preserves_latest_row_per_step(spark, any_plan):
    rng = random.Random(8)
    keys = rng.choices(["hot", None, *"abcdefghij"], [35, 35, *[3] * 10], k=600)
    rows = [(key, rng.randrange(6), rng.choice([None, -1, 0, 1, 2])) for key in keys]
    expected = {
        row[:2]: row
        for row in sorted(rows, key=lambda row: (row[2] is not None, row[2]))
    }

    df = make_df(spark, rows, "key string, step int, age int")
    pruned_df = prune_hot_groups(
        df, ["key"], lambda hot_df: get_latest_per_key(hot_df, ["key", "step"], ["age"])
    )
    assert (pruned_df.filter("key = 'hot' OR key IS NULL").count() == 12) == (
        any_plan == "split"
    )
    assert_rows_equal(
        get_latest_per_step(pruned_df, ["key"], "step", ["age"]), expected.values()
    )


def running_totals(steps, values):
    return zip(steps[1:], list(accumulate(values))[1:])


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_histories_are_complete_and_ordered_across_arrow_batches(spark, batch_rows):
    lengths = {"long": 30, "single": 1, None: 7, "": 2} | {
        f"k{length}": length for length in range(3, 15)
    }
    rows = [
        (key, step, step)
        for key, length in lengths.items()
        for step in reversed(range(length))
    ]
    df = make_df(spark, rows, "key string, step int, value int")
    totals_df = map_histories(
        df, STEP_TIMELINE, ["step", "value"], running_totals, "step int, total int"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_rows_equal(
            totals_df,
            [(key, step, step * (step + 1) // 2) for key, step, _ in rows if step],
        )


def test_get_latest_per_key_treats_null_as_oldest(spark):
    df = make_df(
        spark, [("a", None), ("a", -5), ("a", -5), (None, None)], KEY_VALUE_SCHEMA
    )
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["value"]), [("a", -5), (None, None)]
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("midpoint", [None, 100, 250, 250, 400, None]),
        ("linear", [None, 100, 200, 300, 400, None]),
        ("carry_forward", [None, 100, 100, 100, 400, 400]),
    ],
)
def test_fill_methods(spark, method, expected):
    values = [None, 100.0, None, None, 400.0, None]
    df = make_df(
        spark,
        [("a", *pair) for pair in enumerate(values)],
        "key string, step int, value double",
    )
    neighbours_df = df.withColumn("near", STEP_TIMELINE.neighbours("value"))
    filled_df = neighbours_df.select(
        "step", F.coalesce("value", estimate_from_neighbours(F.col("near"), method))
    )
    assert sorted(collect_tuples(filled_df)) == list(enumerate(expected))


def test_densify_fills_range_even_when_rows_fall_outside_it(spark):
    df = make_df(
        spark,
        [("in", 2), ("in", 9), ("early", -7), ("late", 8)],
        "key string, step int",
    )
    origins = {"in": 2, "early": -7, "late": 8}
    expected = [
        (key, step, origin) for key, origin in origins.items() for step in (1, 2, 3)
    ]
    assert_rows_equal(STEP_TIMELINE.densify(df, "origin", (1, 3)), expected)


def test_as_of_join_takes_latest_event_even_if_null(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", 2), ("a", 4), ("a", 6), ("b", 9)],
        "key string, step int",
    )
    events_df = make_df(
        spark,
        [("a", 2, "x"), ("a", 5, None), ("c", 1, "z")],
        "key string, step int, event string",
    )
    expected = [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 4, "x"),
        ("a", 6, None),
        ("b", 9, None),
    ]
    assert_rows_equal(STEP_TIMELINE.join_as_of(df, events_df, ["event"]), expected)


def test_resolve_chains_matches_naive_traversal(spark):
    rng = random.Random(4)
    successors = {node: node + 1 for node in range(700)} | {700: None}
    successors |= {
        node: rng.choice([None, 5000, *range(1000, 1060)]) for node in range(1000, 1060)
    }
    successors |= {2000 + index: 2000 + (index + 1) % 64 for index in range(64)} | {
        3000: 3000
    }

    def traverse(node):
        for hops in range(len(successors)):
            if node not in successors:
                return "dangling", None, None
            if successors[node] is None:
                return "ends", node, hops
            node = successors[node]
        return "loop", None, None

    resolved_df = resolve_chains(
        make_df(spark, successors.items(), "node int, successor int"),
        "node",
        "successor",
    )
    assert_rows_equal(resolved_df, [(node, *traverse(node)) for node in successors])
