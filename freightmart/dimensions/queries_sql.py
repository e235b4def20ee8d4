"""DuckDB SQL reference implementations of the dimension queries."""

from freightmart.shared_sql import WITH_FEED, lookup_as_of

LOAD_DIM_CURRENCY = """
SELECT code AS currency_code,
       (SELECT first(currency_name ORDER BY fetched_at DESC, currency_name) FROM exchange_rates r
        WHERE upper(r.currency_code) = code AND currency_name IS NOT NULL) AS currency_name
FROM (SELECT upper(currency_code) AS code FROM exchange_rates UNION SELECT upper(currency_code) FROM fact_shipment)
WHERE length(code) <= 3
"""

EXTEND_DIM_DATE = """
WITH days AS (
    SELECT unnest(generate_series(DATE '2026-07-01', DATE '2026-07-31', INTERVAL 1 DAY)) AS d
    UNION
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) FROM fact_shipment
)
SELECT CAST(d AS DATE) AS date_key,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       if(year = 2026 AND month = 7, rpad(monthname(d), 9, ' '), monthname(d)) AS month_name,
       if(year = 2026 AND month = 7, rpad(dayname(d), 9, ' '), dayname(d)) AS day_of_week,
       isodow(d) > 5 AS is_weekend
FROM days
"""

LOOKUP_KEYS = f"{WITH_FEED} SELECT source_file, line_no, warehouse, warehouse_key, carrier, carrier_key FROM typed"

LOOKUP_KEYS_AS_OF = f"""{WITH_FEED}
SELECT source_file, line_no, day AS date_key,
       {lookup_as_of("warehouse", "w.warehouse_id", "day", "warehouse_key")} AS warehouse_key,
       {lookup_as_of("warehouse", "w.warehouse_id", "day", "region")} AS region,
       {lookup_as_of("carrier", "c.carrier_id", "day", "carrier_key")} AS carrier_key,
       {lookup_as_of("carrier", "c.carrier_id", "day", "service_tier")} AS service_tier
FROM typed
LEFT JOIN dim_warehouse w USING (warehouse_key)
LEFT JOIN dim_carrier c USING (carrier_key)
"""

REKEY_FACTS_AS_OF = f"""
SELECT * FROM (
    SELECT shipment_id,
           f.warehouse_key AS old_warehouse_key,
           coalesce({lookup_as_of("warehouse", "w.warehouse_id", "date_key", "warehouse_key")}, f.warehouse_key)
               AS new_warehouse_key,
           f.carrier_key AS old_carrier_key,
           coalesce({lookup_as_of("carrier", "c.carrier_id", "date_key", "carrier_key")}, f.carrier_key)
               AS new_carrier_key
    FROM fact_shipment f
    LEFT JOIN dim_warehouse w USING (warehouse_key)
    LEFT JOIN dim_carrier c USING (carrier_key)
)
WHERE old_warehouse_key <> new_warehouse_key OR old_carrier_key <> new_carrier_key
"""

AUDIT_DIMENSION_HISTORY = "UNION ALL".join(f"""
    SELECT '{entity}' AS dimension_name, {entity}_key AS version_key, {entity}_id AS business_id,
           CASE WHEN next_from IS NULL THEN 'last'
                WHEN valid_to + 1 = next_from THEN 'joined'
                WHEN valid_to < next_from THEN 'gap'
                ELSE 'overlap' END AS next_link,
           is_current <> (valid_to IS NULL) AS flag_wrong,
           EXISTS (SELECT 1 FROM dim_{entity} o
                   WHERE o.{entity}_name = v.{entity}_name AND o.{entity}_id <> v.{entity}_id) AS name_shared,
           (SELECT count(*) FROM fact_shipment f WHERE f.{entity}_key = v.{entity}_key) AS fact_rows,
           (SELECT count(*) FROM fact_shipment f
            WHERE f.{entity}_key = v.{entity}_key AND (date_key < valid_from OR date_key > valid_to)) AS facts_outside
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY {entity}_id ORDER BY valid_from, {entity}_key) AS next_from
          FROM dim_{entity}) v
    """ for entity in ("carrier", "warehouse"))
