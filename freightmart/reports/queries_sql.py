"""Reference implementations of the reports in DuckDB SQL."""

from freightmart.shared_sql import USD_TOTAL, WITH_FEED, month, percentage, lookup_as_of

_MONTH = month("date_key")
_TOTALS = f"count(*) AS total_shipments, {USD_TOTAL} AS total_freight_cost_usd"
_EXCEPTIONS = "count(*) FILTER (exception_flag)"
_FACT_WAREHOUSE_JOIN = "fact_shipment JOIN dim_warehouse USING (warehouse_key)"
_FACT_WAREHOUSE_CARRIER_JOIN = (
    f"{_FACT_WAREHOUSE_JOIN} JOIN dim_carrier USING (carrier_key)"
)

WAREHOUSE_MONTHLY_COST = f"""
SELECT warehouse_name, {_MONTH} AS month, {_TOTALS}
FROM {_FACT_WAREHOUSE_JOIN}
GROUP BY ALL
ORDER BY month NULLS LAST, total_shipments DESC, warehouse_name
"""

TOP_CARRIERS = f"""
SELECT carrier_name, {_TOTALS}
FROM fact_shipment JOIN dim_carrier USING (carrier_key)
GROUP BY ALL
ORDER BY total_shipments DESC, carrier_name
"""

WAREHOUSE_EXCEPTION_RATE = f"""
SELECT warehouse_name, count(*) AS total_shipments, {_EXCEPTIONS} AS exception_count,
       {percentage("exception_count", "total_shipments", 5)} AS exception_rate_percentage
FROM {_FACT_WAREHOUSE_JOIN}
GROUP BY warehouse_name
"""

MONTHLY_SUMMARY = f"""
SELECT {_MONTH} AS shipment_month, count(*) AS current_month_volume, {USD_TOTAL} AS current_month_cost
FROM fact_shipment
GROUP BY ALL
"""

MONTH_OVER_MONTH_GROWTH = f"""
SELECT * EXCLUDE (current_month_cost),
       lag(current_month_volume) OVER (ORDER BY shipment_month NULLS LAST) AS previous_month_volume,
       {percentage("current_month_volume - previous_month_volume", "previous_month_volume", 18)}
           AS volume_growth_percentage
FROM ({MONTHLY_SUMMARY})
"""

DQ_BREAKDOWN = """
SELECT row_number() OVER (ORDER BY run_timestamp DESC NULLS FIRST, source_file DESC NULLS LAST, run_id DESC)
           AS report_line,
       source_file, CAST(COLUMNS('^rows_') AS BIGINT), run_timestamp
FROM dq_run_summary
ORDER BY report_line
"""

SHIPMENT_STAR_EXTRACT = f"""
SELECT shipment_id, date_key, dayname(date_key) AS day_of_week, isodow(date_key) > 5 AS is_weekend,
       warehouse_name, region, carrier_name, service_tier, customer_id, destination_code, weight_kg,
       freight_cost_usd, exception_flag
FROM {_FACT_WAREHOUSE_CARRIER_JOIN}
"""

REGION_COST_ROLLUP = f"""
WITH facts AS (SELECT *, {_MONTH} AS month FROM {_FACT_WAREHOUSE_JOIN})
SELECT 'month' AS rollup_level, region, warehouse_name, month, {_TOTALS} FROM facts GROUP BY ALL
UNION ALL SELECT 'warehouse', region, warehouse_name, NULL, {_TOTALS} FROM facts GROUP BY ALL
UNION ALL SELECT 'region', region, NULL, NULL, {_TOTALS} FROM facts GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, {_TOTALS} FROM facts HAVING count(*) > 0
"""

WAREHOUSE_MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT warehouse_id, {_MONTH} AS shipment_month, count(*) AS volume
    FROM {_FACT_WAREHOUSE_JOIN} WHERE date_key IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       lag(m.volume) OVER (PARTITION BY m.warehouse_id ORDER BY m.shipment_month) AS previous_volume,
       {percentage("m.volume - previous_volume", "previous_volume", 18)} AS growth_percentage,
       y.volume AS year_ago_volume,
       {percentage("m.volume - y.volume", "y.volume", 18)} AS year_growth_percentage
FROM months m
LEFT JOIN months y ON y.warehouse_id = m.warehouse_id AND y.shipment_month + INTERVAL 1 YEAR = m.shipment_month
"""

WAREHOUSE_SILENT_DAYS = f"""
SELECT warehouse_id, date_key + 1 AS first_day,
       lead(date_key) OVER (PARTITION BY warehouse_id ORDER BY date_key) - 1 AS last_day,
       CAST(last_day - date_key AS INT) AS silent_days
FROM {_FACT_WAREHOUSE_JOIN}
WHERE year(date_key) IN (2025, 2026)
QUALIFY silent_days > 0
"""

WEEKDAY_VOLUME_PROFILE = f"""
WITH facts AS (
    SELECT * FROM {_FACT_WAREHOUSE_JOIN} WHERE year(date_key) IN (2025, 2026)
), days AS (
    SELECT warehouse_id,
           unnest((SELECT generate_series(min(date_key), max(date_key), INTERVAL 1 DAY) FROM facts)) AS day
    FROM (SELECT DISTINCT warehouse_id FROM facts)
), weekdays AS (
    SELECT warehouse_id,
           unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_of_week
    FROM (SELECT DISTINCT warehouse_id FROM facts)
)
SELECT w.warehouse_id, day_of_week, day_of_week IN ('Saturday', 'Sunday') AS is_weekend,
       count(DISTINCT day) AS calendar_days, count(shipment_id) AS total_shipments, {_EXCEPTIONS} AS exception_count,
       total_shipments / nullif(calendar_days, 0) AS shipments_per_day
FROM weekdays w
LEFT JOIN days d ON d.warehouse_id = w.warehouse_id AND dayname(day) = day_of_week
LEFT JOIN facts f ON f.warehouse_id = w.warehouse_id AND date_key = day
GROUP BY w.warehouse_id, day_of_week
"""

CARRIER_TIER_MONTHLY_COST = f"""
SELECT tier AS service_tier, {_MONTH} AS month, count(*) AS total_shipments, {_EXCEPTIONS} AS exception_count,
       {USD_TOTAL} AS total_freight_cost_usd
FROM (SELECT f.*, {lookup_as_of("carrier", "c.carrier_id", "date_key", "service_tier")} AS tier
      FROM fact_shipment f LEFT JOIN dim_carrier c USING (carrier_key))
GROUP BY ALL
"""

CARRIER_SCORECARD = f"""
SELECT carrier_id, {_MONTH} AS month, count(*) AS total_shipments, count(DISTINCT customer_id) AS customers,
       {percentage(_EXCEPTIONS, "count(*)", 5)} AS exception_rate_percentage,
       list(freight_cost_usd ORDER BY freight_cost_usd NULLS LAST)[(count(freight_cost_usd) + 1) // 2]
           AS median_cost_usd,
       sum(freight_cost_usd) FILTER (weight_kg > 0)
           / sum(weight_kg) FILTER (weight_kg > 0 AND freight_cost_usd IS NOT NULL) AS usd_per_kg
FROM fact_shipment JOIN dim_carrier USING (carrier_key)
WHERE date_key IS NOT NULL
GROUP BY ALL
"""

TOP_CARRIERS_PER_WAREHOUSE = f"""
SELECT warehouse_name, month,
       CAST(row_number() OVER (peers ORDER BY total_shipments DESC, carrier_name) AS INT) AS carrier_rank,
       carrier_name, total_shipments, total_freight_cost_usd,
       {percentage("total_shipments", "sum(total_shipments) OVER peers", 5)} AS share_percentage
FROM (SELECT warehouse_name, {_MONTH} AS month, carrier_name, {_TOTALS}
      FROM {_FACT_WAREHOUSE_CARRIER_JOIN} WHERE date_key IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY warehouse_name, month)
QUALIFY carrier_rank <= 3
"""

ROLLING_EXCEPTION_RATE = f"""
SELECT DISTINCT warehouse_id, carrier_id, date_key,
       count(*) OVER (PARTITION BY warehouse_id, carrier_id, date_key) AS day_shipments,
       count(*) OVER recent AS window_shipments,
       {_EXCEPTIONS} OVER recent AS window_exceptions,
       {percentage("window_exceptions", "window_shipments", 5)} AS exception_rate_percentage
FROM {_FACT_WAREHOUSE_CARRIER_JOIN}
WHERE date_key IS NOT NULL
WINDOW recent AS (PARTITION BY warehouse_id, carrier_id ORDER BY date_key RANGE INTERVAL 27 DAYS PRECEDING)
"""

CUSTOMER_SPEND_RANKING = f"""
SELECT *, row_number() OVER ranking AS spend_rank,
       CAST(sum(spend_usd) OVER ranking AS DECIMAL(22,2)) AS running_spend_usd,
       running_spend_usd / nullif(sum(spend_usd) OVER (), 0) AS running_share
FROM (SELECT customer_id, count(*) AS total_shipments, coalesce({USD_TOTAL}, 0) AS spend_usd
      FROM fact_shipment WHERE customer_id IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY spend_usd DESC, customer_id)
"""

LANE_COST_SUMMARY = f"""{WITH_FEED}
SELECT origin_city, destination_city, carrier, count(*) AS shipments, count(*) FILTER (undelivered) AS exception_count,
       sum(cost) FILTER (is_rated) / sum(distance) FILTER (is_rated) AS inr_per_km
FROM (SELECT *, cost > 0 AND distance > 0 AND currency = 'INR' AS is_rated FROM latest)
WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL AND carrier IS NOT NULL
GROUP BY ALL
"""

ORDER_FULFILMENT = f"""{WITH_FEED}
SELECT order_id, count(*) AS shipments, count(*) FILTER (NOT undelivered) AS delivered,
       count(DISTINCT carrier) AS carriers,
       CASE delivered WHEN shipments THEN 'complete' WHEN 0 THEN 'none' ELSE 'partial' END AS fulfilment,
       min(day) AS first_day, max(day) AS last_day
FROM latest
WHERE order_id IS NOT NULL
GROUP BY order_id
"""
