"""DuckDB SQL equivalents of the billing queries."""

from freightmart.shared_sql import WITH_FEED, exchange_rate, to_usd

PRICE_SHIPMENTS = f"""{WITH_FEED}
SELECT source_file, line_no, currency AS currency_code,
       CAST({exchange_rate("currency")} AS DECIMAL(18,6)) AS exchange_rate,
       currency NOT IN ('INR', 'USD', 'EUR') AS used_fallback,
       TRY_CAST(round(cost, 2) AS DECIMAL(12,2)) AS freight_cost_local,
       if(freight_cost_local IS NULL, NULL, TRY_CAST(round(cost * 1.08, 2) AS DECIMAL(14,2))) AS surcharged_cost,
       if(freight_cost_local IS NULL, NULL, usd) AS freight_cost_usd
FROM typed
"""

AUDIT_USD_PRICING = f"""
SELECT shipment_id, currency_code, freight_cost_usd AS stored_usd,
       {to_usd("freight_cost_local", exchange_rate("currency_code"))} AS expected_usd,
       CASE WHEN stored_usd IS NULL OR expected_usd IS NULL THEN 'null_mismatch'
            WHEN stored_usd = {to_usd("freight_cost_local", "85")} THEN 'fallback_rate'
            ELSE 'other' END AS cause
FROM fact_shipment
WHERE stored_usd IS DISTINCT FROM expected_usd
"""

REPRICE_AT_DAILY_RATES = """
WITH quotes AS (
    SELECT upper(currency_code) AS code, rate_date, units_per_usd FROM exchange_rates WHERE units_per_usd > 0
    QUALIFY row_number() OVER (PARTITION BY code, rate_date ORDER BY fetched_at DESC, units_per_usd DESC) = 1
), quoted AS (
    SELECT shipment_id, freight_cost_usd, rate_date, units_per_usd,
           CAST(round(freight_cost_local * 1.08, 2) * 100 AS HUGEINT) AS cents,
           CAST(CAST(units_per_usd AS DECIMAL(30,6)) * 1000000 AS HUGEINT) AS millionths
    FROM fact_shipment
    LEFT JOIN quotes ON code = coalesce(upper(currency_code), 'INR') AND rate_date <= date_key
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY rate_date DESC) = 1
)
SELECT shipment_id, rate_date, units_per_usd,
       CAST(sign(cents) * ((abs(cents) * 2000000 + millionths) // (2 * millionths)) * 0.01 AS DECIMAL(22,2))
           AS repriced_usd,
       CAST(repriced_usd - freight_cost_usd AS DECIMAL(22,2)) AS difference_usd
FROM quoted
"""

FREIGHT_TARIFF_AUDIT = f"""{WITH_FEED}
SELECT shipment_id, carrier,
       CAST(round(cost, 2) AS DECIMAL(22,2)) AS billed_cost,
       CAST(round(80 + 12 * weight + 1.8 * distance, 2) AS DECIMAL(22,2)) AS list_cost,
       CAST(billed_cost - list_cost AS DECIMAL(22,2)) AS difference
FROM latest
WHERE currency = 'INR' AND weight >= 0 AND distance > 0 AND cost > 0 AND abs(difference) * 4 > list_cost
"""

SUSPECTED_DOUBLE_BILLING = """
SELECT later.shipment_id, earlier.shipment_id AS earlier_shipment_id,
       CAST(later.date_key - earlier.date_key AS INT) AS days_apart, customer_id, later.freight_cost_usd
FROM fact_shipment later
JOIN fact_shipment earlier USING (customer_id, destination_code, weight_kg, freight_cost_local, currency_code)
WHERE days_apart BETWEEN 1 AND 3 OR days_apart = 0 AND earlier.shipment_id < later.shipment_id
QUALIFY row_number() OVER (PARTITION BY later.shipment_id ORDER BY earlier.date_key DESC, earlier.shipment_id DESC) = 1
"""
