"""End-to-end data skew tests: half of the rows share one hot key, and broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from freightmart.billing.audits import suspected_double_billing
from freightmart.feed import filter_by_source_files
from freightmart.quality.constraints import check_primary_key
from freightmart.quality.rules import tag_verdicts
from freightmart.reports.orders import group_linked_shipments
from tests.builders import (
    dimensions,
    make_facts,
    make_feed,
    make_headers,
    largest_partition_share,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

ROW_COUNT = 20_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 2


def replicate_row(template_df, **expressions):
    """Replicate a row ``ROW_COUNT`` times, overriding columns with SQL expressions that can use row number ``n``."""
    numbered_df = template_df.withColumn("n", explode(sequence(lit(1), lit(ROW_COUNT))))
    return numbered_df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    ).drop("n")


def test_tag_verdicts_avoids_skew_with_many_missing_ids_in_one_file(spark):
    feed = replicate_row(
        make_feed(spark, {}),
        line_no="bigint(n)",
        shipment_id="IF(n % 2 = 0, 'NULL', string(n))",
    )
    tagged_df = tag_verdicts(
        filter_by_source_files(feed, make_headers(spark, "shipments_a.csv")),
        *dimensions(spark),
    )
    assert collect_sorted_rows(tagged_df.groupBy("verdict").count()) == [
        ("clean", ROW_COUNT - HOT_KEY_ROW_COUNT + 1),
        ("duplicate", HOT_KEY_ROW_COUNT - 1),
    ]
    assert largest_partition_share(tagged_df) < 0.25


def test_primary_key_check_avoids_skew_with_one_id_in_many_files(spark):
    candidates = replicate_row(
        make_feed(spark, {}),
        source_file="format_string('%05d.csv', n)",
        shipment_id="IF(n % 2 = 0, 'HOT', string(n))",
    )
    violations = check_primary_key(candidates, make_facts(spark, {"shipment_id": "1"}))
    assert collect_sorted_rows(violations.groupBy("violation", "held_by").count()) == [
        ("already_loaded", "shipments_old.csv", 1),
        ("repeated_across_files", "00002.csv", HOT_KEY_ROW_COUNT - 1),
    ]
    assert largest_partition_share(violations) < 0.25


def test_shipment_grouping_avoids_skew_with_many_shipments_in_one_order(spark):
    feed = replicate_row(
        make_feed(spark, {}),
        line_no="bigint(n)",
        shipment_id="string(n)",
        order_id="IF(n % 2 = 0, 'HOT', string(n))",
    )
    groups = group_linked_shipments(feed)
    assert collect_sorted_rows(groups.groupBy("group_shipments").count()) == [
        (1, ROW_COUNT - HOT_KEY_ROW_COUNT),
        (HOT_KEY_ROW_COUNT, HOT_KEY_ROW_COUNT),
    ]
    assert largest_partition_share(groups) < 0.25


def test_double_billing_audit_avoids_skew_with_many_identical_bookings(spark):
    facts = replicate_row(
        make_facts(spark, {}),
        shipment_id="format_string('%05d', n)",
        customer_id="IF(n % 2 = 0, 'HOT', string(n))",
    )
    flagged_df = suspected_double_billing(facts)
    expected_pairs = [(f"{i:05}", f"{i - 2:05}") for i in range(4, ROW_COUNT + 1, 2)]
    assert (
        collect_sorted_rows(flagged_df, "shipment_id", "earlier_shipment_id")
        == expected_pairs
    )
    assert largest_partition_share(flagged_df) < 0.25
