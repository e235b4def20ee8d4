"""Audits of carrier billing and shipment pricing."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    upper,
    when,
    xxhash64,
)

from freightmart.billing.pricing import (
    normalized_currency_code,
    is_default_currency,
    to_usd,
    fixed_exchange_rate,
    cost_with_surcharge,
)
from freightmart.feed import get_latest_shipments
from freightmart.functions.cells import parse_decimal
from freightmart.operators.codegen import filter_without_pushdown
from freightmart.operators.groups import mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.operators.numbering import with_row_number
from freightmart.settings import DEFAULT_PRICING, DEFAULT_TARIFF, Pricing, Tariff
from freightmart.sources.scratch import stage

_BOOKING_MATCH_COLUMNS = (
    "customer_id",
    "destination_code",
    "weight_kg",
    "freight_cost_local",
    "currency_code",
)


def audit_usd_pricing(
    facts: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Return facts whose stored USD cost differs from the recomputed cost, with the likely cause.

    ``fallback_rate`` means the stored amount matches a conversion at the fallback currency's rate, which
    happens when the rate service is down during a load.
    """
    cost = cost_with_surcharge(col("freight_cost_local"), pricing)
    stored_usd = col("freight_cost_usd")
    expected_usd = col("expected_usd")
    fallback_usd = to_usd(
        cost, fixed_exchange_rate(lit(pricing.fallback_currency), pricing)
    )
    cause = (
        when(stored_usd.isNull() | expected_usd.isNull(), "null_mismatch")
        .when(stored_usd == fallback_usd, "fallback_rate")
        .otherwise("other")
    )
    return (
        facts.withColumn(
            "expected_usd",
            to_usd(
                cost, fixed_exchange_rate(normalized_currency_code(pricing), pricing)
            ),
        )
        .filter(~stored_usd.eqNullSafe(expected_usd))
        .select(
            "shipment_id",
            "currency_code",
            stored_usd.alias("stored_usd"),
            expected_usd,
            cause.alias("cause"),
        )
    )


def reprice_at_daily_rates(
    facts: DataFrame, quotes: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Reprice each fact in USD at its currency's latest quote on or before its date, or null if none exists.

    Each quote is forward-filled daily until the next one, up to the latest quote date across all currencies.
    This turns the as-of lookup into an equi-join on currency and day and avoids sorting the facts.
    """
    quotes = (
        quotes.filter(col("units_per_usd") > 0)
        .groupBy(upper("currency_code").alias("currency"), "rate_date")
        .agg(
            F.max(struct("fetched_at", "units_per_usd"))["units_per_usd"].alias(
                "units_per_usd"
            )
        )
    )
    max_rate_date = lit(quotes.agg(F.max("rate_date")).first()[0]).cast("date")
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = (
        quotes.withColumn(
            "last_day", coalesce(date_sub(next_rate_date, 1), max_rate_date)
        )
        .withColumn("day", explode(sequence("rate_date", "last_day")))
        .drop("last_day")
    )
    lookup_date = when(col("date_key") > max_rate_date, max_rate_date).otherwise(
        col("date_key")
    )
    keyed_facts = facts.withColumns(
        {"currency": normalized_currency_code(pricing), "day": lookup_date}
    )
    # Limit the dividend's precision to 13 so the quotient retains enough scale to round to the correct cent.
    cost = cost_with_surcharge(col("freight_cost_local"), pricing).cast("decimal(13,2)")
    repriced_usd = (cost / col("units_per_usd")).cast("decimal(22,2)")
    return join_lookup(
        keyed_facts,
        stage(daily_rates),
        ["currency", "day"],
        "left",
        spread_by=["shipment_id"],
    ).select(
        "shipment_id",
        "rate_date",
        "units_per_usd",
        repriced_usd.alias("repriced_usd"),
        (repriced_usd - col("freight_cost_usd"))
        .cast("decimal(22,2)")
        .alias("difference_usd"),
    )


def list_price(
    weight_kg: Column, distance_km: Column, tariff: Tariff = DEFAULT_TARIFF
) -> Column:
    """Compute a shipment's list price from the tariff."""
    return (
        lit(tariff.base_fee)
        + lit(tariff.per_kg) * weight_kg
        + lit(tariff.per_km) * distance_km
    )


def freight_tariff_audit(
    feed: DataFrame,
    tariff: Tariff = DEFAULT_TARIFF,
    allowed_deviation: Decimal = Decimal("0.25"),
) -> DataFrame:
    """Return shipments whose latest billed cost deviates from the list price by more than the allowed fraction.

    Only shipments billed in the default currency, with a valid weight, distance and cost, are checked.
    """
    numeric_columns = "weight_kg", "distance_km", "shipping_cost"
    weight, distance, cost = map(col, numeric_columns)
    cost_comparison = (
        get_latest_shipments(feed)
        .filter(is_default_currency())
        .withColumns({name: parse_decimal(name) for name in numeric_columns})
        .withColumn("billed_cost", cost.cast("decimal(22,2)"))
        .withColumn(
            "list_cost", list_price(weight, distance, tariff).cast("decimal(22,2)")
        )
        .withColumn(
            "difference", (col("billed_cost") - col("list_cost")).cast("decimal(22,2)")
        )
    )
    exceeds_tolerance = F.abs("difference") > col("list_cost") * lit(allowed_deviation)
    flagged = filter_without_pushdown(
        cost_comparison, (weight >= 0) & (distance > 0) & (cost > 0) & exceeds_tolerance
    )
    return flagged.select(
        "shipment_id", "carrier", "billed_cost", "list_cost", "difference"
    )


def suspected_double_billing(facts: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Return facts that duplicate an earlier booking under a new id, each with its closest preceding match.

    Bookings match if they share customer, destination, weight, cost and currency within ``max_days_apart`` days.
    Only bookings that occur more than once are sorted. They get a global row number and are self-joined to
    the previous row, so a large group of identical bookings does not skew a single task.
    """
    bookings = facts.select(
        "shipment_id", "date_key", "freight_cost_usd", *_BOOKING_MATCH_COLUMNS
    )
    bookings = bookings.dropna(subset=[*_BOOKING_MATCH_COLUMNS, "date_key"]).withColumn(
        "fingerprint", xxhash64(*_BOOKING_MATCH_COLUMNS)
    )
    with_counts = mark_repeats(
        bookings, ["fingerprint"], count("*").alias("copies"), spread_by=["shipment_id"]
    )
    duplicates = stage(with_counts.filter(col("copies").isNotNull()))
    ranked = with_row_number(
        duplicates,
        ["fingerprint", *_BOOKING_MATCH_COLUMNS, "date_key", "shipment_id"],
        "place",
    )
    previous_bookings = ranked.select(
        *_BOOKING_MATCH_COLUMNS,
        (col("place") + 1).alias("place"),
        col("shipment_id").alias("earlier_shipment_id"),
        col("date_key").alias("earlier_day"),
    )
    return (
        ranked.join(previous_bookings, ["place", *_BOOKING_MATCH_COLUMNS])
        .withColumn("days_apart", datediff("date_key", "earlier_day"))
        .filter(col("days_apart") <= max_days_apart)
        .select(
            "shipment_id",
            "earlier_shipment_id",
            "days_apart",
            "customer_id",
            "freight_cost_usd",
        )
    )
