"""Tests for deduplication, join, merge and ranking operators, checked against plain Python results."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, greatest, lit

from tests.comparing import bag, collect_as_map, values
from tests.shop import AFTER, BEFORE
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import keep_first, keep_latest
from tillhouse.operators.frames import create_local_df, with_zero_counts
from tillhouse.operators.joins import (
    BITMAP_BITS,
    MAX_KEY_RANGES,
    KeyFilter,
    flag_orphans,
    skew_join,
    look_up,
    split_by_keys,
)
from tillhouse.operators.merge import multiset_difference, merge
from tillhouse.operators.ranking import number_rows, top_n_per_group, uniform_sample
from tillhouse.operators.series import fill_missing_days, rolling_mean


def test_keep_first_breaks_ties_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, None, 1),
        (1, "\U0001d49c", 1),
        (1, "\uff21", 2),
        (1, "\uff21", None),
        (None, "b", 1),
        (None, "a", 9),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = keep_first(
            create_local_df(spark, input_rows, "key int, text string, number int"),
            "key",
        )
        assert bag(deduplicated_df) == Counter([(1, "\uff21", 2), (None, "a", 9)])


def test_keep_latest_treats_null_timestamp_as_latest(spark):
    versions_df = create_local_df(
        spark,
        [(1, BEFORE), (1, AFTER), (2, AFTER), (2, None)],
        "id int, modified_at timestamp",
    )
    assert collect_as_map(keep_latest(versions_df, "id"), "id", "modified_at") == {
        1: AFTER,
        2: None,
    }


@pytest.mark.parametrize(
    ("keys", "data_type"), [((-1, 0, 2**62), "long"), (("a", "A", "a "), "string")]
)
def test_joins_match_equal_keys_but_not_null_keys(spark, keys, data_type):
    left_df = create_local_df(
        spark, [(key,) for key in (*keys, keys[0], None)], f"key {data_type}"
    )
    right_df = create_local_df(
        spark, [(keys[0], "x"), (None, "y")], f"id {data_type}, mark string"
    )
    assert bag(skew_join(left_df, "key", right_df, "id")) == {(keys[0], "x"): 2}
    assert bag(look_up(left_df, "key", right_df.union(right_df), "id")) == {
        (keys[0],): 2
    }
    flagged_df = flag_orphans(left_df, "key", right_df, "id", "missing")
    assert bag(flagged_df) == {
        (keys[0], False): 2,
        (keys[1], True): 1,
        (keys[2], True): 1,
        (None, True): 1,
    }


@pytest.mark.parametrize("bits", [61, 1021, BITMAP_BITS])
def test_key_bitmap_has_no_false_negatives_at_any_size(spark, bits):
    df = spark.range(-5000, 5000).union(create_local_df(spark, [(None,)], "id long"))
    lookup_keys = set(random.Random(0).sample(range(-5000, 5000), 200))
    candidates_df, unmatched_df = split_by_keys(
        df, "id", create_local_df(spark, zip(lookup_keys), "key long"), "key", bits
    )
    assert bag(candidates_df) + bag(unmatched_df) == bag(df)
    assert lookup_keys <= set(values(candidates_df, "id"))
    if bits == BITMAP_BITS:
        assert candidates_df.count() < 2 * len(lookup_keys)


def test_contiguous_id_range_larger_than_bitmap_does_not_saturate_it(spark):
    history_df = spark.range(2_000_000)
    latest_df = spark.range(1_900_000, 2_000_000)
    candidates_df, _ = split_by_keys(history_df, "id", latest_df, "id", bits=16_381)
    assert candidates_df.filter("id >= 1900000").count() == latest_df.count()
    assert candidates_df.count() < 2 * latest_df.count()


def test_key_ranges_exclude_largest_gaps_across_full_int64_range(spark):
    ids = [-(2**63), 2**63 - 1, *(2**power for power in range(0, 60, 2))]
    key_filter = KeyFilter(create_local_df(spark, zip([*ids, None]), "id long"), "id")
    assert len(key_filter.spans) == MAX_KEY_RANGES and key_filter.spans[1] == (1, 2**32)
    assert values(
        key_filter.narrow(
            create_local_df(spark, zip([*ids, 2**41, None]), "key long"), "key"
        ),
        "key",
    ) == sorted(ids)
    assert key_filter.overlaps(2**40, 2**41) and not key_filter.overlaps(2**39, 2**40)


def test_merge_reports_action_for_each_key(spark):
    schema = "id long, value string, born int"
    existing = [
        (1, "same", 1),
        (2, "old", 1),
        (3, None, 1),
        (4, "set", 1),
        (5, None, 1),
        (6, "alone", 1),
    ]
    incoming = [
        (1, "same", 2),
        (2, "new", 2),
        (3, "set", 2),
        (4, None, 2),
        (5, None, 2),
        (7, None, 2),
    ]
    target_df = create_local_df(spark, existing, schema)
    batch_df = create_local_df(spark, incoming, schema)
    expected = [
        (1, "same", 1, "unchanged"),
        (2, "new", 1, "updated"),
        (3, "set", 1, "updated"),
        (4, None, 1, "updated"),
        (5, None, 1, "unchanged"),
        (6, "alone", 1, "kept"),
        (7, None, 2, "inserted"),
    ]
    merged_df = merge(target_df, batch_df, ["id"], preserve=["born"])
    assert bag(merged_df) == Counter(expected)
    assert set(
        values(merge(merged_df.drop("action"), batch_df, ["id"], ["born"]), "action")
    ) == {"kept", "unchanged"}


def test_multiset_difference_counts_duplicates_and_is_null_safe(spark):
    left_df = create_local_df(spark, zip(["a", "a", "a", None, "b"]), "value string")
    right_df = create_local_df(spark, zip(["a", None, "b", "b", ""]), "value string")
    assert set(bag(multiset_difference(left_df, right_df))) == {
        ("a", "left", 2),
        ("b", "right", 1),
        ("", "right", 1),
    }
    assert multiset_difference(left_df, left_df).isEmpty()


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 3000, numPartitions=5).withColumn(
        "tied", greatest(col("id") % 7, lit(4))
    )
    numbered_df, row_count = number_rows(df, [desc("tied"), "id"], "number")
    sorted_ids = sorted(range(3000), key=lambda value: (-max(value % 7, 4), value))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert row_count == 3000
    assert collect_as_map(numbered_df, "number", "id") == dict(enumerate(sorted_ids, 1))


def test_top_n_per_group(spark):
    top_n_df = top_n_per_group(
        spark.range(10).withColumn("odd", col("id") % 2), "odd", [desc("id")], 2
    )
    assert collect_as_map(top_n_df, "id", "position") == {9: 1, 7: 2, 8: 1, 6: 2}


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def sample_ids(num_partitions: int, seed: int, size: int = 500) -> list[int]:
        return values(
            uniform_sample(
                spark.range(0, 20_000, 1, num_partitions), ["id"], size, seed
            ),
            "id",
        )

    assert sample_ids(1, seed=1) == sample_ids(7, seed=1) != sample_ids(7, seed=2)
    assert len(set(sample_ids(3, seed=1))) == 500
    assert sample_ids(3, seed=1, size=30_000) == list(range(20_000))


def test_missing_days_are_filled_and_included_in_rolling_mean(spark):
    daily_sales_df = create_local_df(
        spark, [(date(2020, 2, 28), 6), (date(2020, 3, 2), 3)], "day date, sales int"
    )
    filled_df = fill_missing_days(daily_sales_df, "day").withColumn(
        "mean", rolling_mean("sales", "day", 3)
    )
    assert [row[1:] for row in sorted(bag(filled_df))] == [
        (6, 6.0),
        (0, 3.0),
        (0, 2.0),
        (3, 1.0),
    ]


def test_missing_groups_get_zero_counts(spark):
    counts_df = create_local_df(spark, [("a", 1), ("a", 2)], "name string, n long")
    groups_df = create_local_df(spark, zip("ab"), "name string")
    assert collect_as_map(with_zero_counts(counts_df, groups_df), "name", "n") == {
        "a": 3,
        "b": 0,
    }


@pytest.mark.parametrize(
    "tuning",
    [
        pytest.param({}, id="one task"),
        pytest.param(
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"}, id="many tasks"
        ),
        pytest.param(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"},
            id="more edges than a task holds",
        ),
    ],
)
def test_connected_components_on_chain_star_and_random_graphs(spark, settings, tuning):
    settings(tuning)
    rng = random.Random(3)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        create_local_df(spark, edges * 2, "one long, other long"), "one", "other"
    )
    assert collect_as_map(result_df, "node", "component") == {
        n: min(nodes) for n, nodes in components.items() if n != min(nodes)
    }
