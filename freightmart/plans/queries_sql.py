"""DuckDB reference queries for the batch job results."""

from freightmart.reports import queries_sql as reports
from freightmart.shared_sql import (
    CELLS,
    FACT_COLUMNS,
    USD_TOTAL,
    WITH_FEED,
    parse_timestamp,
    month,
)

PROJECT_FACT = (
    f"{WITH_FEED} SELECT {FACT_COLUMNS} FROM tagged WHERE verdict = 'clean' AND fits"
)

FEED_TO_WAREHOUSE_REPORT = f"""{WITH_FEED}
SELECT warehouse_name, {month("date_key")} AS month, count(*) AS total_shipments, {USD_TOTAL} AS total_freight_cost_usd
FROM (SELECT * FROM storable QUALIFY source_file = min(source_file) OVER (PARTITION BY shipment_id))
JOIN dim_warehouse USING (warehouse_key)
GROUP BY ALL
"""

LOAD_SKIPPING_BAD_ROWS = f"""{WITH_FEED}
SELECT source_file, line_no, shipment_id,
       CASE WHEN verdict = 'duplicate' THEN 'duplicate'
            WHEN verdict IN ('missing_customer', 'bad_weight') THEN 'rejected'
            WHEN verdict = 'unknown_master' THEN 'quarantined'
            WHEN NOT fits THEN 'unfit'
            WHEN shipment_id IN (SELECT shipment_id FROM committed) THEN 'id_taken'
            WHEN source_file > min(source_file) FILTER (verdict = 'clean' AND fits) OVER (PARTITION BY shipment_id)
                THEN 'id_taken'
            ELSE 'loaded' END AS outcome
FROM tagged SEMI JOIN pending USING (source_file)
"""

UPSERT_SHIPMENT_CORRECTIONS = f"""{WITH_FEED}, winners AS (
    SELECT * FROM storable QUALIFY source_file = max(source_file) OVER (PARTITION BY shipment_id)
), merged AS (
    SELECT *, if(shipment_id IN (SELECT shipment_id FROM fact_shipment), 'updated', 'inserted') AS merge_action
    FROM winners
    UNION ALL
    SELECT *, 'kept' FROM fact_shipment ANTI JOIN winners USING (shipment_id)
)
SELECT shipment_id, merge_action, date_key, customer_id, weight_kg, currency_code, freight_cost_usd, exception_flag,
       source_file
FROM merged
"""

RELOAD_RESENT_FILES = f"""{WITH_FEED}, resent AS (
    SELECT source_file FROM accepted EXCEPT SELECT source_file FROM pending
), old_facts AS (
    SELECT * FROM fact_shipment SEMI JOIN resent USING (source_file)
), new_facts AS (
    SELECT * FROM storable s SEMI JOIN resent USING (source_file)
    LEFT JOIN (SELECT shipment_id, source_file AS home FROM old_facts) USING (shipment_id)
    WHERE home IS NOT NULL OR shipment_id NOT IN (SELECT shipment_id FROM fact_shipment)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY source_file IS DISTINCT FROM home, source_file) = 1
)
SELECT source_file, shipment_id,
       CASE WHEN o.shipment_id IS NULL THEN 'added' WHEN n.shipment_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.weight_kg AS old_weight_kg, n.weight_kg AS new_weight_kg,
       o.freight_cost_local AS old_cost_local, n.freight_cost_local AS new_cost_local,
       o.exception_flag AS old_exception_flag, n.exception_flag AS new_exception_flag
FROM old_facts o FULL JOIN new_facts n USING (source_file, shipment_id)
WHERE old_weight_kg IS DISTINCT FROM new_weight_kg
   OR old_cost_local IS DISTINCT FROM new_cost_local
   OR old_exception_flag IS DISTINCT FROM new_exception_flag
"""

PUBLISH_REPORTS = "UNION ALL".join(f"""
    SELECT '{name}' AS report, count(*) AS row_count, CAST(coalesce(sum({control_expr}), 0) AS BIGINT) AS control_total
    FROM ({query})
    """ for name, query, control_expr in ())

APPEND_FACTS_TO_DATABASE = f"""
SELECT file_name, count(shipment_id) AS fact_rows, count(*) FILTER (exception_flag) AS exception_count,
       {USD_TOTAL} AS total_freight_cost_usd, max(ship_timestamp) AS last_ship_timestamp
FROM processed_files LEFT JOIN fact_shipment ON source_file = file_name
GROUP BY file_name
"""

EXPORT_DAILY_CSV = f"""
SELECT file_name, count(*) AS row_count, CAST(sum(length(cells)) AS BIGINT) AS cell_characters
FROM (
    SELECT 'shipments_' || coalesce(strftime({parse_timestamp("shipment_date")}, '%Y_%m_%d'), 'undated') || '.csv' AS file_name,
           concat({", ".join(CELLS[:13])}) AS cells
    FROM shipment_feed
    UNION ALL
    SELECT 'carriers.csv', concat(carrier_id, carrier_name, service_tier, valid_from, valid_to, is_current)
    FROM carrier_master
    UNION ALL
    SELECT 'warehouses.csv', concat(warehouse_id, warehouse_name, region, valid_from, is_current)
    FROM warehouse_master
)
GROUP BY file_name
"""

INJECT_FEED_DEFECTS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS row_no,
           count(*) OVER (PARTITION BY source_file) AS file_rows,
           (dense_rank() OVER (ORDER BY source_file) - 1) % 15 + 1 AS defect
    FROM shipment_feed
)
SELECT source_file, row_no, shipment_id,
       if(defect = 5 OR defect = 2 AND row_no <= 20, NULL, customer_id) AS customer_id,
       status,
       CASE WHEN defect <> 3 THEN currency_code WHEN row_no > 21 THEN 'INR' WHEN row_no > 11 THEN 'Inr' ELSE 'inr' END
           AS currency_code,
       CASE WHEN defect <> 4 THEN exception_flag WHEN row_no <= 16 OR status = 'Delivered' THEN 'False' ELSE 'True' END
           AS exception_flag,
       defect = 5 AS customer_dropped
FROM (SELECT * FROM numbered
      UNION ALL
      SELECT * REPLACE (row_no + file_rows AS row_no) FROM numbered WHERE defect = 1 AND row_no <= 10)
"""

# String columns of each migrated table.
_TEXT_COLUMNS = {
    "fact_shipment": """shipment_id, customer_id, destination_code, service_level, currency_code, source_file,
                        load_batch_id""",
    "dim_carrier": "carrier_id, carrier_name, service_tier",
    "dim_warehouse": "warehouse_id, warehouse_name, region",
    "processed_files": "file_name",
    "dq_run_summary": "source_file",
    "shipment_quarantine": "shipment_id, reason, raw_row, source_file",
}

MIGRATE_STAR_TO_CATALOG = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, {month("date_key") if name == "fact_shipment" else "NULL::DATE"} AS month,
           count(*) AS sql_rows, count(*) AS file_rows,
           CAST(coalesce(sum(len(cells) - list_count(cells)), 0) AS BIGINT) AS null_values,
           CAST(coalesce(sum(length(concat({text_columns}))), 0) AS BIGINT) AS text_characters
    FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM {name})
    {"GROUP BY month" if name == "fact_shipment" else ""}
    """ for name, text_columns in _TEXT_COLUMNS.items())

REPLICATE_STAR_TO_DATABASE = f"""
WITH sent AS (
    SELECT *, {month("date_key")} AS month
    FROM fact_shipment LEFT JOIN dim_warehouse USING (warehouse_key) LEFT JOIN dim_carrier USING (carrier_key)
    WHERE source_file IN (SELECT file_name FROM processed_files)
      AND (warehouse_key IS NULL OR warehouse_id IS NOT NULL)
      AND (carrier_key IS NULL OR carrier_id IS NOT NULL)
      AND (date_key IS NULL OR year(date_key) IN (2025, 2026))
), by_warehouse AS (
    SELECT * FROM sent WHERE warehouse_key IS NOT NULL
)
SELECT 'fact_shipment' AS object_name, count(*) AS row_count, {USD_TOTAL} AS total_freight_cost_usd FROM sent
UNION ALL SELECT 'warehouse_monthly_cost', count(DISTINCT (warehouse_name, month)), {USD_TOTAL} FROM by_warehouse
UNION ALL SELECT 'warehouse_exception_rate', count(DISTINCT warehouse_name), {USD_TOTAL} FROM by_warehouse
UNION ALL SELECT 'top_carriers', count(DISTINCT carrier_name), {USD_TOTAL} FROM sent WHERE carrier_key IS NOT NULL
UNION ALL SELECT 'month_over_month_growth', count(DISTINCT [month]), {USD_TOTAL} FROM sent
UNION ALL SELECT 'dq_breakdown', count(*), NULL FROM dq_run_summary
UNION ALL SELECT 'dq_run_summary', count(*), NULL FROM dq_run_summary
UNION ALL SELECT 'dim_carrier', count(*), NULL FROM dim_carrier
UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM dim_warehouse
UNION ALL SELECT 'processed_files', count(*), NULL FROM processed_files
UNION ALL SELECT 'shipment_quarantine', count(*), NULL FROM shipment_quarantine
UNION ALL SELECT 'dim_date', 730, NULL
UNION ALL
SELECT 'dim_currency', count(DISTINCT upper(currency_code)), NULL FROM exchange_rates WHERE length(currency_code) <= 3
"""

ROLL_BACK_LOADS = f"""
SELECT file_name, is_undone,
       (SELECT count(*) FROM fact_shipment WHERE source_file = file_name AND is_undone) AS facts_removed,
       (SELECT count(*) FROM dq_run_summary WHERE source_file = file_name AND is_undone) AS audit_rows_removed,
       (SELECT count(*) FROM shipment_quarantine WHERE source_file = file_name AND is_undone)
           AS quarantine_rows_removed,
       (SELECT count(*) FROM fact_shipment WHERE source_file = file_name AND NOT is_undone) AS facts_left,
       (SELECT {USD_TOTAL} FROM fact_shipment WHERE source_file = file_name AND is_undone) AS cost_removed_usd
FROM (SELECT file_name, coalesce(processed_at >= TIMESTAMP '2026-06-01', false) AS is_undone FROM processed_files)
"""
