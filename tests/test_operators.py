import math
import random
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, repeat, spark_partition_id

from freightmart.concurrency import run_concurrently
from freightmart.operators import joins
from freightmart.operators.codegen import split_generated_code
from freightmart.operators.graphs import connected_components, shortest_paths
from freightmart.operators.groups import first_per_group, mark_repeats
from freightmart.operators.numbering import (
    assign_surrogate_keys,
    with_row_number,
    with_running_total,
)
from freightmart.operators.quantiles import exact_percentile, with_cumulative_counts
from tests import brute_force
from tests.builders import make_df, largest_partition_share, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have a null key and the rest have unique keys."""
    return spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")


def test_first_per_group_treats_null_as_a_key(skewed):
    deduplicated_df = first_per_group(skewed, ["key"], [desc("id")])
    assert deduplicated_df.count() == 10_001
    assert collect_sorted_rows(deduplicated_df.filter("key IS NULL"), "id") == [
        (19_998,)
    ]


def test_mark_repeats_distributes_hot_key_across_partitions(skewed, as_if_huge):
    marked_df = mark_repeats(
        skewed, ["key"], F.max("id").alias("last"), spread_by=["id"]
    )
    assert collect_sorted_rows(marked_df.groupBy("last").count()) == [
        (None, 10_000),
        (19_998, 10_000),
    ]
    assert largest_partition_share(marked_df) < 0.25


@pytest.mark.parametrize(
    ("how", "count"),
    [("inner", 10_001), ("left", 20_000), ("left_semi", 10_001), ("left_anti", 9999)],
)
def test_salted_lookup_join_matches_broadcast_join(spark, skewed, request, how, count):
    lookup_df = make_df(
        spark, "key long, label string", [(None, "hot"), (1, "one"), (2, "unused")]
    )
    broadcast_rows = collect_sorted_rows(
        joins.join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    )
    request.getfixturevalue("as_if_huge")
    salted_df = joins.join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert len(broadcast_rows) == count
    assert collect_sorted_rows(salted_df) == broadcast_rows
    assert largest_partition_share(salted_df) < 0.25


def test_only_hot_keys_are_selected_for_salting(spark, skewed):
    assert collect_sorted_rows(joins.find_hot_keys(skewed.groupBy("key").count())) == [
        (None, 32)
    ]


def test_broadcast_size_is_measured_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(100).select(repeat(col("id").cast("string"), 100))
    )


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, as_if_huge
):
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(0).sample(range(-50_000, 50_000), 3000)
    ]
    df = make_df(spark, "amount decimal(12,2)", [(amount,) for amount in amounts])
    ranked_df = with_running_total(
        df, [desc("amount")], "amount", number="rank", total="total"
    )
    amounts.sort(reverse=True)
    assert collect_sorted_rows(ranked_df, "rank", "amount", "total") == list(
        zip(range(1, 3001), amounts, accumulate(amounts))
    )
    assert collect_sorted_rows(
        with_row_number(df, ["amount"], "place"), "place", "amount"
    ) == list(enumerate(amounts[::-1], 1))


def test_surrogate_keys_start_after_max_existing_key(spark):
    new_df = make_df(spark, "name string", [("b",), ("a",)])
    for existing_rows, first_key in ([], 1), ([(3,), (7,)], 8):
        keyed_df = assign_surrogate_keys(
            new_df, make_df(spark, "key long", existing_rows), "key", ["name"]
        )
        assert collect_sorted_rows(keyed_df) == [("a", first_key), ("b", first_key + 1)]


@pytest.mark.parametrize("bucket_width", [None, 7])
def test_percentiles_are_exact(spark, bucket_width):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-40, 40) for _ in range(size))
        for size in (1, 2, 20, 21, 500)
    }
    df = make_df(
        spark,
        "size int, value int",
        [(size, value) for size, values in groups.items() for value in values],
    )
    counts_df = with_cumulative_counts(
        df.groupBy("size", "value").count(), ["size"], "value", bucket_width
    )
    actual_df = counts_df.groupBy("size").agg(
        *(
            exact_percentile("value", percent).alias(str(percent))
            for percent in (50, 95)
        )
    )
    assert collect_sorted_rows(actual_df) == [
        (size, *(values[math.ceil(size * percent / 100) - 1] for percent in (50, 95)))
        for size, values in groups.items()
    ]


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    ]
    edges = chain_edges + star_edges + random_edges + star_edges[:3]
    actual_df = connected_components(make_df(spark, "node long, neighbour long", edges))
    components = brute_force.components(edges)
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    rng = random.Random(0)
    lengths = {
        (rng.randrange(40), rng.randrange(40)): rng.randrange(30, 60) for _ in range(40)
    }
    lengths |= dict.fromkeys(pairwise(range(40)), 1) | {(0, 2): 2, (50, 51): 9}
    edges_df = make_df(
        spark,
        "source int, target int, length long",
        [(*pair, km) for pair, km in lengths.items()],
    )
    expected = brute_force.all_shortest_paths(lengths)
    assert max(hops for _, hops in expected.values()) > 32
    assert collect_sorted_rows(shortest_paths(edges_df)) == sorted(
        (*pair, *path_cost) for pair, path_cost in expected.items()
    )


def test_split_generated_code_preserves_partitioning(spark):
    df = split_generated_code(spark.range(0, 100, numPartitions=20))
    assert collect_sorted_rows(df.groupBy(spark_partition_id()).count()) == [
        (index, 5) for index in range(20)
    ]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
