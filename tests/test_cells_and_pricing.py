from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from freightmart.billing.audits import freight_tariff_audit
from freightmart.billing.pricing import price_rows
from freightmart.functions.cells import (
    MISSING_TOKENS,
    parse_boolean,
    parse_decimal,
    parse_timestamp,
    nullify_missing_values,
)
from freightmart.settings import Pricing, Tariff
from tests.builders import make_feed, make_df, collect_sorted_rows


def parse_cells(spark, parser, raw_values):
    return dict(
        make_df(spark, "cell string", [(text,) for text in raw_values])
        .select("cell", parser("cell"))
        .collect()
    )


def test_only_exact_missing_tokens_become_null(spark):
    non_missing = [" ", "na", "Null", " NA", "none", "0"]
    df = make_df(
        spark, "cell string", [(text,) for text in [*MISSING_TOKENS, *non_missing]]
    )
    assert collect_sorted_rows(nullify_missing_values(df, ["cell"]).dropna()) == [
        (text,) for text in sorted(non_missing)
    ]


def test_parse_decimal_requires_strict_format(spark):
    valid_values = ["0", "-0.004", "007", "999999999999999.999999"]
    invalid_values = [
        "1e3",
        "+1",
        ".5",
        "1.",
        "1,5",
        " 1",
        "1\n",
        "1.1234567",
        "1" * 16,
        "Infinity",
        "١",
    ]
    expected = {text: Decimal(text) for text in valid_values} | dict.fromkeys(
        invalid_values
    )
    assert parse_cells(spark, parse_decimal, expected) == expected


def test_parse_timestamp_requires_valid_date_and_time(spark):
    valid_values = ["2024-02-29", "2026-07-01 23:59:59", "2026-03-08T02:30:00"]
    invalid_values = [
        "2026-02-29",
        "2026-7-1",
        "2026",
        "2026-07-01 24:00:00",
        "2026-07-01 10:00",
        "0000-01-01",
        "soon",
    ]
    expected = {
        text: datetime.fromisoformat(text) for text in valid_values
    } | dict.fromkeys(invalid_values)
    assert parse_cells(spark, parse_timestamp, expected) == expected


def test_parse_boolean_is_case_insensitive(spark):
    expected = {"True": True, "FALSE": False, "true ": None, "1": None}
    assert parse_cells(spark, parse_boolean, expected) == expected


def test_default_pricing(spark):
    cases = [
        (None, "1000", ("INR", False, "1000.00", "12.71")),
        ("inr", "1000", ("INR", False, "1000.00", "12.71")),
        ("USD", "1000", ("USD", False, "1000.00", "1080.00")),
        ("EUR", "1000", ("EUR", False, "1000.00", "11.02")),
        ("GBP", "1000", ("GBP", True, "1000.00", "12.71")),
        (" USD", "1000", (" USD", True, "1000.00", "12.71")),
        ("EUR", "100.27", ("EUR", False, "100.27", "1.10")),
        ("INR", "-100", ("INR", False, "-100.00", "-1.27")),
        ("INR", None, ("INR", False, None, None)),
        ("INR", "9999999999.995", ("INR", False, None, None)),
    ]
    feed = make_feed(
        spark,
        *({"currency_code": code, "shipping_cost": cost} for code, cost, _ in cases),
    )
    priced_df = price_rows(feed).orderBy("line_no")
    actual_df = priced_df.selectExpr(
        "currency",
        "used_fallback",
        "string(freight_cost_local)",
        "string(freight_cost_usd)",
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        expected for _, _, expected in cases
    ]


@pytest.mark.parametrize(
    ("currency", "rate"), [("INR", 85.0), ("EUR", 98.0), ("USD", 1.0)]
)
def test_pricing_matches_floating_point_reference(spark, currency, rate):
    costs = spark.range(200_000).selectExpr("id", "string(id * 0.01) AS shipping_cost")
    costs = costs.withColumn("currency_code", lit(currency))
    cents = (
        price_rows(costs)
        .orderBy("id")
        .selectExpr("bigint(freight_cost_usd * 100)")
        .toArrow()
        .column(0)
    )
    surcharged_costs = [
        (cost * Decimal("0.0108")).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for cost in range(200_000)
    ]
    assert np.array_equal(
        cents.to_numpy(), np.rint(np.array(surcharged_costs, dtype=float) / rate * 100)
    )


def test_rates_fallback_and_surcharge_are_configurable(spark):
    pricing = Pricing(
        {"GBP": Decimal("0.8"), "USD": Decimal(1)},
        "GBP",
        "USD",
        fuel_surcharge=Decimal("0.1"),
    )
    priced_df = price_rows(make_feed(spark, {}, {"currency_code": "INR"}), pricing)
    expected = [("GBP", False, 1375), ("INR", True, 1100)]
    assert (
        collect_sorted_rows(priced_df, "currency", "used_fallback", "freight_cost_usd")
        == expected
    )


def test_missing_currency_column_uses_default_currency(spark):
    assert collect_sorted_rows(
        price_rows(make_feed(spark, {}).drop("currency_code")), "currency"
    ) == [("INR",)]


def test_pricing_rejects_missing_or_zero_rates():
    with pytest.raises(ValueError, match="no rate"):
        Pricing(fallback_currency="GBP")
    with pytest.raises(ValueError, match="above zero"):
        Pricing({"INR": Decimal(0)})


def test_tariff_audit_allows_deviation_equal_to_tolerance(spark):
    feed = make_feed(
        spark, *({"shipping_cost": cost} for cost in ("110", "110.01", "90", "89.99"))
    )
    flagged_df = freight_tariff_audit(
        feed, Tariff(Decimal(0), Decimal(0), Decimal(1)), Decimal("0.1")
    )
    assert collect_sorted_rows(flagged_df, "difference") == [
        (Decimal("-10.01"),),
        (Decimal("10.01"),),
    ]
