"""Transformations that convert billed costs to USD.

Each step adds columns without modifying the raw values, so rejected rows can be reported as received.
Missing values must already be normalized to null.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, rint, upper, when

from freightmart.functions.cells import parse_decimal
from freightmart.settings import DEFAULT_PRICING, Pricing


def normalized_currency_code(pricing: Pricing = DEFAULT_PRICING) -> Column:
    """Return ``currency_code`` in upper case, or the default currency if null. Whitespace is not trimmed."""
    return coalesce(upper("currency_code"), lit(pricing.default_currency))


def is_default_currency(pricing: Pricing = DEFAULT_PRICING) -> Column:
    return normalized_currency_code(pricing) == pricing.default_currency


def fixed_exchange_rate(currency: Column, pricing: Pricing) -> Column:
    """Return the currency's fixed exchange rate, defaulting to the fallback currency's rate."""
    rates = create_map(
        *(
            lit(item)
            for code, rate in pricing.rates.items()
            for item in (code, float(rate))
        )
    )
    return coalesce(
        rates[currency], lit(float(pricing.rates[pricing.fallback_currency]))
    )


def cost_with_surcharge(cost: Column, pricing: Pricing) -> Column:
    """Add the fuel surcharge to a decimal cost and round to two places, with ties away from zero (HALF_UP)."""
    return F.round(cost * lit(1 + pricing.fuel_surcharge), 2)


def to_usd(cost: Column, rate: Column) -> Column:
    """Divide the cost by the exchange rate and round to the nearest cent.

    Uses doubles and HALF_EVEN rounding for consistency with existing facts. Exact division would differ
    by a cent on some costs: 108.29 at rate 98 must give 1.10, not 1.11.
    """
    cents = rint(cost.cast("double") / rate * 100).try_cast("long")
    return (cents.try_cast("decimal(14,0)") * lit(Decimal("0.01"))).cast(
        "decimal(14,2)"
    )


def normalize_currency(
    rows: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Add ``currency``, the normalized currency code used for pricing and storage."""
    has_code = "currency_code" in rows.columns
    return rows.withColumn(
        "currency",
        (
            normalized_currency_code(pricing)
            if has_code
            else lit(pricing.default_currency)
        ),
    )


def lookup_exchange_rate(
    rows: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Add the ``exchange_rate`` for ``currency`` and a ``used_fallback`` flag for currencies with no fixed rate."""
    currency = col("currency")
    return rows.withColumns(
        {
            "exchange_rate": fixed_exchange_rate(currency, pricing),
            "used_fallback": ~currency.isin(*pricing.rates),
        }
    )


def apply_fuel_surcharge(
    rows: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Add ``freight_cost_local`` (excluding the surcharge) and ``surcharged_cost``.

    Both are null if ``shipping_cost`` is missing, cannot be parsed or overflows the decimal type.
    """
    cost = col("_cost")
    local_cost = cost.try_cast("decimal(12,2)")
    surcharged_cost = when(
        local_cost.isNotNull(),
        cost_with_surcharge(cost, pricing).try_cast("decimal(14,2)"),
    )
    return (
        rows.withColumn("_cost", parse_decimal("shipping_cost"))
        .withColumns(
            {"freight_cost_local": local_cost, "surcharged_cost": surcharged_cost}
        )
        .drop("_cost")
    )


def convert_to_usd(rows: DataFrame) -> DataFrame:
    """Add ``freight_cost_usd``, which includes the surcharge."""
    return rows.withColumn(
        "freight_cost_usd", to_usd(col("surcharged_cost"), col("exchange_rate"))
    )


def price_rows(rows: DataFrame, pricing: Pricing = DEFAULT_PRICING) -> DataFrame:
    """Apply all pricing steps in order."""
    return (
        rows.transform(normalize_currency, pricing)
        .transform(lookup_exchange_rate, pricing)
        .transform(apply_fuel_surcharge, pricing)
        .transform(convert_to_usd)
    )
