"""Test skew-resistant distributed operations against naive reference implementations."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from orderloom.distributed.components import connected_components
from orderloom.distributed.jobs import run_concurrently
from orderloom.distributed.joins import find_hot_keys, prefilter_lookup, salted_join
from orderloom.distributed.medians import LARGE_GROUP_OPTION, group_medians
from orderloom.distributed.ranking import rank_rows, select_rows_at_ranks
from orderloom.distributed.series import fill_gaps
from orderloom.distributed.sizing import is_small
from orderloom.registry import QUERIES
from orderloom.sources.literals import create_literal_df
from orderloom.sources.staging import stage
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_definition_as_pandas,
)
from tests.conftest import session_options

FIXED_PARTITIONS_CONFIG = {"spark.sql.adaptive.enabled": "false"}


def table(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def largest_partition_share(df):
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = [
        row[1]
        for row in by_partition.agg(count("*"), F.max(F.hash(*df.columns))).collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    return spark.range(30_000, numPartitions=8).select("id", key.alias("key"))


def test_input_of_unknown_size_is_not_small(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int"))


def test_hot_keys_are_detected_by_sampling(spark, at_scale):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    assert set(find_hot_keys(spark.range(600_000).select(key.alias("key")), "key")) == {
        -1,
        None,
    }


def test_salted_join_balances_partitions(spark, skewed, at_scale):
    lookup_df = spark.range(-1, 30_000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    with session_options(spark, FIXED_PARTITIONS_CONFIG):
        assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(
                salted_join(skewed, lookup_df, "key", "left", scatter_by="id")
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [
        ({1: 9, None: 5}, {}),
        ({}, {2: 40, None: 3}),
        ({1: 30, 3: 2}, {1: 4, 2: 7, 4: 1}),
    ],
)
def test_salted_join_matches_unsalted_join(spark, at_scale, how, hot_left, hot_right):
    left_df = table(
        spark, enumerate([1] * 30 + [2, 2, 3, 3, 5, None, None]), "a int, key int"
    )
    right_df = table(
        spark, enumerate([2] * 30 + [1, 1, 4, 5, None]), "b int, key int"
    ).repartition(5)
    joined_df = salted_join(
        left_df, right_df, "key", how, hot_left=hot_left, hot_right=hot_right
    )
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key", how).collect())


def test_large_lookup_is_prefiltered_only_for_small_batches(spark):
    lookup_df = spark.range(5_000_000)
    assert (
        prefilter_lookup(lookup_df, spark.range(3).union(spark.range(2)), "id").count()
        == 3
    )
    assert prefilter_lookup(lookup_df, spark.range(4_000_000), "id") is lookup_df


@pytest.mark.parametrize("n_rows", [0, 1, 2_000])
def test_ranks_match_global_sort(spark, either_scale, n_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), rng.choice([1, 1, 1, n]), f"id{n}") for n in range(n_rows)
    ]
    groups = [sorted(row for row in rows if row[0] == name) for name in "ab"]
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, 1)
    ]
    staged_df = stage(
        table(spark, rows, "team string, value int, id string").repartition(4)
    )
    assert_same_rows(
        rank_rows(staged_df, ["team"], ["value", "id"]).collect(), expected
    )

    boundary_df = select_rows_at_ranks(
        staged_df, ["team"], ["value", "id"], lambda size: [lit(1), size]
    )
    first_rows = [(*row, 0) for row in expected if row[3] == 1]
    last_rows = [(*row, 1) for row in expected if row[3] == row[4]]
    assert_same_rows(boundary_df.collect(), first_rows + last_rows)


def test_ranking_tied_values_balances_partitions(spark, at_scale):
    tied_df = spark.range(30_000).withColumn("value", lit(1))
    with session_options(spark, FIXED_PARTITIONS_CONFIG):
        assert largest_partition_share(rank_rows(tied_df, [], ["value", "id"])) < 0.3


@pytest.mark.parametrize("broadcast_limit", ["-1", "20k", "1g"])
def test_medians_of_large_groups_are_exact(spark, broadcast_limit):
    rng = random.Random(5)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(20_000)],
        "sorted": [float(n) for n in range(3_001)],
        "split": [1.0] * 500 + [3.0] * 500,
        "tied": [2.5] * 900 + [rng.uniform(-1e300, 1e300) for _ in range(600)],
        "sparse": [None] * 500 + [1.0, 2.0, 4.0, 9.0],
        "void": [None] * 500,
        "small": [7.0, None, 8.0],
        **{f"size{n}": [rng.random() for _ in range(n)] for n in range(135, 150)},
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    staged_df = stage(table(spark, rows, "key string, value double").repartition(7))
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        medians_df = group_medians(
            staged_df, "key", ["value"], count("*"), large_group_rows=100
        )
        actual = medians_df.collect()
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (key, statistics.median(non_null) if non_null else None, len(values))
        )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_median_queries_are_exact_above_large_group_threshold(
    spark, unruly_shop, at_scale
):
    def compute_medians(pdf, key):
        groups = pdf.dropna(subset=["lat", "lng"], how="all").groupby(key)
        return [
            (name, *np.nanmedian(group[["lat", "lng"]], axis=0))
            for name, group in groups
        ]

    query_names = ["zip_centroids", "geo_sales", "zip_point_spread"]
    with session_options(spark, {LARGE_GROUP_OPTION: "20"}):
        results = run_concurrently(
            spark, lambda name: QUERIES[name](spark, unruly_shop), query_names
        )
    centroids = compute_medians(
        run_definition_as_pandas(unruly_shop, "address_points"),
        "geolocation_zip_code_prefix",
    )
    assert_same_rows(results["zip_centroids"].dropna().collect(), centroids)
    states_df = (
        results["geo_sales"].select("customer_state", "avg_lat", "avg_lng").dropna()
    )
    sales_pdf = run_definition_as_pandas(unruly_shop, "fact_orders").query(
        "is_valid_sale"
    )
    assert_same_rows(states_df.collect(), compute_medians(sales_pdf, "customer_state"))
    assert_matches_definition(
        results["zip_point_spread"], unruly_shop, "zip_point_spread"
    )


def test_gaps_are_filled_within_each_group(spark):
    series_df = table(
        spark, [("a", 2, 5), ("a", 4, 7), ("b", 5, 1)], "name string, day int, n int"
    )
    filled_df = fill_gaps(
        series_df, ["name"], "day", first=lit(1), last=lit(5), zero=["n"]
    )
    assert [row.n for row in sorted(filled_df.collect())] == [
        0,
        5,
        0,
        7,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_connected_components_match_breadth_first_search(spark, either_scale):
    rng = random.Random(9)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_500, leaf) for leaf in range(1_000, 1_300)),
        *(
            (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200))
            for _ in range(150)
        ),
        (9_000, 9_000),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        frontier = {start} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - roots.keys()
    components_df = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    assert_same_rows(components_df.collect(), roots.items() - {(9_000, 9_000)})


def test_concurrent_jobs_return_results_by_key_and_propagate_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 5]) == {
        3: 3,
        5: 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
