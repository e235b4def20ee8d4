"""Tests for approximate and graph-based reports. Other reports are checked against their reference SQL."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP

import pytest
from pyspark.sql.functions import col, when
from freightmart.reports import customers, queries
from tests import brute_force
from tests.builders import dimensions, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_facts_with_natural_keys(data_dir, entity):
    natural_keys = {
        row[f"{entity}_key"]: row[f"{entity}_id"]
        for row in brute_force.read_table_rows(data_dir, f"dim_{entity}")
    }
    facts = brute_force.read_table_rows(data_dir, "fact_shipment")
    return [
        (natural_keys[fact[f"{entity}_key"]], fact)
        for fact in facts
        if fact[f"{entity}_key"] in natural_keys
    ]


def test_approx_distinct_customers_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    groups = defaultdict(list)
    for warehouse, fact in pair_facts_with_natural_keys(data_dir, "warehouse"):
        if fact["customer_id"] is not None and fact["date_key"]:
            month = fact["date_key"].replace(day=1)
            for group in (
                ("month", warehouse, month),
                ("warehouse", warehouse, None),
                ("total", None, None),
            ):
                groups[group].append(fact["customer_id"])
    actual = queries.approx_distinct_customers(spark, data_dir).collect()
    assert {row[:3]: row.total_shipments for row in actual} == {
        group: len(ids) for group, ids in groups.items()
    }
    for row in actual:
        assert row.approx_customers == pytest.approx(
            len(set(groups[row[:3]])), rel=0.05
        )


def test_customer_sketches_are_within_tolerance_at_high_cardinality(spark):
    facts_df = spark.range(400_000).selectExpr(
        "1L AS warehouse_key",
        "date_add(DATE '2026-01-01', int(id % 59)) AS date_key",
        "string(id DIV 2) AS customer_id",
    )
    estimates_df = customers.estimate_distinct_customers(
        customers.build_customer_sketches(facts_df, dimensions(spark)[0])
    )
    assert estimates_df.filter(
        "rollup_level = 'total'"
    ).first().approx_customers == pytest.approx(200_000, rel=0.03)


def test_approx_cost_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = defaultdict(list)
    for carrier, fact in pair_facts_with_natural_keys(data_dir, "carrier"):
        if fact["freight_cost_usd"] is not None:
            groups[carrier, fact["service_level"]].append(fact["freight_cost_usd"])
    actual = queries.approx_cost_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.total_shipments for row in actual} == {
        group: len(costs) for group, costs in groups.items()
    }
    for row in actual:
        costs = sorted(groups[row[:2]])
        rank_tolerance = 0.005 * len(costs) + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            min_rank = bisect_left(costs, estimate) + 1
            max_rank = bisect_right(costs, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(costs)
                <= max_rank + rank_tolerance
            )


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    counts = Counter(
        row["customer_id"]
        for row in brute_force.read_feed_rows(data_dir)
        if row["customer_id"] is not None
    )
    actual = queries.approx_heavy_customers(spark, data_dir).collect()
    assert {
        customer_id
        for customer_id, count in counts.items()
        if count >= 0.01 * counts.total()
    } <= {row[0] for row in actual}
    for customer_id, estimate, total in actual:
        assert total == counts.total()
        assert counts[customer_id] >= 0.009 * total
        assert estimate == pytest.approx(counts[customer_id], abs=0.001 * total)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    customer_id = (
        when(bucket < 100, "heavy")
        .when(bucket < 189, "nearly")
        .otherwise(col("id").cast("string"))
    )
    actual = collect_sorted_rows(
        customers.find_frequent_customers(
            spark.range(500_000).select(customer_id.alias("customer_id"))
        )
    )
    assert actual == [("heavy", pytest.approx(5000, abs=500), 500_000)]


def test_shortest_lane_routes_match_brute_force(spark, data_dir):
    lanes = {}
    for row in brute_force.read_feed_rows(data_dir):
        lane = (row["origin_city"], row["destination_city"])
        distance = brute_force.parse_number(row["distance_km"])
        km = int(distance.to_integral_value(ROUND_HALF_UP)) if distance else 0
        if None not in lane and lane[0] != lane[1] and 1 <= km <= 100_000:
            lanes[lane] = min(km, lanes.get(lane, km))
    expected = sorted(
        (*pair, *path_cost, lanes.get(pair))
        for pair, path_cost in brute_force.all_shortest_paths(lanes).items()
    )
    assert (
        collect_sorted_rows(queries.shortest_lane_routes(spark, data_dir)) == expected
    )


def test_linked_groups_match_connected_components_of_shipment_order_graph(
    spark, data_dir
):
    edges = [
        (
            ("shipment", row["shipment_id"]),
            ("order", row["order_id"]) if row["order_id"] else None,
        )
        for row in brute_force.read_feed_rows(data_dir)
        if row["shipment_id"] is not None
    ]
    expected = []
    for component in brute_force.components(
        (shipment, order or shipment) for shipment, order in edges
    ):
        shipments = [
            node_id for node_type, node_id in component if node_type == "shipment"
        ]
        expected += [
            (node_id, min(shipments), len(shipments), len(component) - len(shipments))
            for node_id in shipments
        ]
    assert collect_sorted_rows(
        queries.linked_shipment_groups(spark, data_dir)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_customers,
        queries.approx_cost_percentiles,
        queries.approx_heavy_customers,
        queries.shortest_lane_routes,
        queries.linked_shipment_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
