"""Compare the distributed operators with brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursepulse.operators import graphs, groups, joins, ordered
from coursepulse.operators.baskets import find_cooccurring_pairs
from coursepulse.session import overridden
from tests.comparing import collect_sorted_rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(20)]), second, rng.randint(-50, 50))
        for second in rng.sample(range(-3000, 3000), 600)
    ]
    return spark.createDataFrame(rows, "key bigint, second bigint, value bigint")


@pytest.fixture(params=["time", "range"])
def sliced(request, spark, series):
    if request.param == "time":
        return ordered.slice_by_time(series, F.timestamp_seconds("second"), 60)
    with overridden(spark, NO_COALESCING):
        sliced_df = ordered.sliced_by_range(series, ["key", "second"])
    assert sliced_df.where("key = 0").select("_slice").distinct().count() > 2
    return sliced_df


def test_with_previous_matches_lag_across_slices(series, sliced):
    actual_df = ordered.with_previous(sliced, ["key"], ["second"])
    expected_col = F.lag("second").over(Window.partitionBy("key").orderBy("second"))
    assert collect_sorted_rows(
        actual_df.select(*series.columns, "previous.second")
    ) == collect_sorted_rows(series.select("*", expected_col))


def test_row_numbering_splits_hot_key_into_bounded_slices(spark):
    df = spark.range(600_000).selectExpr("0 as key", "id")
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        sliced_df = ordered.sliced_by_range(df, ["key", F.desc("id")])
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect()) == 65_536
    )
    numbered_df = ordered.with_running_sums(
        sliced_df, ["key"], [F.desc("id")], place=F.lit(1)
    )
    assert numbered_df.where("place + id = 600000").count() == 600_000


def test_filter_within_gap_matches_lag_filter_across_slices(series):
    timestamped_df = series.withColumn("time", F.timestamp_seconds("second"))
    actual_df = ordered.filter_within_gap(
        timestamped_df, ["key"], ["time", "second"], within_s=15
    )
    previous_second = (
        F.lag("second")
        .over(Window.partitionBy("key").orderBy("second"))
        .alias("before")
    )
    expected_df = series.select("*", previous_second).where("second - before <= 15")
    assert (
        collect_sorted_rows(actual_df.select(*series.columns, "previous.second"))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_running_sums_accumulate_across_slices(series, sliced):
    actual_df = ordered.with_running_sums(
        sliced, ["key"], ["second"], sum=F.col("value"), n=F.lit(1)
    )
    key_window = Window.partitionBy("key")
    expected_df = series.select(
        "*",
        F.sum("value").over(key_window.orderBy("second")),
        F.sum("value").over(key_window),
        F.row_number().over(key_window.orderBy("second")),
    )
    assert collect_sorted_rows(
        actual_df.select(*series.columns, "sum", "sum_total", "n")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("tied_seconds", [1, 20])
def test_preceding_max_spans_slices_and_excludes_ties(series, tied_seconds):
    timestamped_df = series.withColumn(
        "time", F.timestamp_seconds(F.floor(F.col("second") / tied_seconds))
    )
    timestamped_df = timestamped_df.withColumn(
        "value", F.col("value") + F.col("second")
    )
    sliced_df = ordered.slice_by_time(timestamped_df, "time", 60)
    actual_df = ordered.with_preceding_max(sliced_df, "time", "value", "mark")
    preceding_window = Window.orderBy(F.unix_seconds("time")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        timestamped_df.select("*", F.max("value").over(preceding_window))
    )


def test_ties_share_a_rank(series):
    actual_df = groups.with_rank(series, "value", ["key"]).select(
        *series.columns, "place"
    )
    expected_col = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        series.select("*", expected_col)
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 200_001)], "name string, times bigint"
    )
    repeated_df = groups.repeat_rows(df, "times", "number").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = repeated_df.groupBy("name").agg(
        F.count("*"),
        F.count_distinct("number"),
        F.max("number"),
        F.count_distinct("task") > 1,
    )
    assert collect_sorted_rows(summary_df) == [
        ("b", 1, 1, 1, False),
        ("c", 200_001, 200_001, 200_001, True),
    ]


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [*pairwise(chain), *[(2050, node) for node in range(2000, 2100)], (7, 7)]
    edges += [(rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    actual_df = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(actual_df) == expected


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 40)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 200: 200, 300: None}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]

    actual_df = graphs.find_ancestors(
        spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_cooccurrence_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(7)
    baskets = defaultdict(
        set, {0: set(range(700)), 1: set(range(200, 500)), 2: {1, 2}, 3: {1, 2}}
    )
    for _ in range(600):
        baskets[rng.randrange(4, 150)].add(rng.choice([*range(25), *range(690, 715)]))
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    owner_items = [(owner, item) for owner, items in baskets.items() for item in items]

    actual_df = find_cooccurring_pairs(
        spark.createDataFrame(owner_items, "owner bigint, item bigint")
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_basket_with_all_items_is_not_exploded_into_pairs(spark):
    full_basket_df = spark.range(500_000).selectExpr("0L as owner", "id as item")
    owner_items_df = full_basket_df.union(
        spark.createDataFrame([(1, 5), (1, 6)], full_basket_df.schema)
    )
    assert collect_sorted_rows(find_cooccurring_pairs(owner_items_df)) == [(5, 6, 2)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000)
    keys_df = spark.range(0, 600_000, 3)
    filtered_df = joins.bloom_prefilter(df, keys_df, ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 3 = 0)", "count_if(id % 3 > 0)"
    ).first()
    assert true_positives == 100_000 and false_positives < 100
