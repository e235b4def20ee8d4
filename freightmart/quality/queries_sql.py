"""DuckDB SQL equivalents of the data quality queries."""

from freightmart.shared_sql import (
    AUDIT_COUNTS,
    CELLS,
    REQUIRED,
    VALID_CARRIERS,
    VALID_WAREHOUSES,
    WITH_FEED,
    null_if_missing,
)

DISCOVER_PENDING_FILES = f"""{WITH_FEED}
SELECT file_name, row_number() OVER (ORDER BY file_name) AS load_order,
       replace(file_name, '.csv', '') AS load_batch_id, arrived_at
FROM shipment_files ANTI JOIN processed_files USING (file_name)
"""

CHECK_REQUIRED_COLUMNS = f"""{WITH_FEED}
SELECT file_name, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       CAST(len(lacking) AS INT) AS missing_count, len(lacking) = 0 AS is_accepted
FROM (SELECT file_name, [name FOR name IN {REQUIRED} IF NOT list_contains(names, name)] AS lacking FROM shipment_files)
"""

HEADER_DRIFT_REPORT = f"""{WITH_FEED}, layouts AS (
    SELECT header, names, {CELLS[:13]} AS standard, count(DISTINCT file_name) AS file_count,
           count(line_no) AS row_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM shipment_files LEFT JOIN shipment_feed ON source_file = file_name
    GROUP BY header, names
), compared AS (
    SELECT *,
           list_distinct([name FOR name IN names IF NOT list_contains(standard, name)]) AS added,
           [name FOR name IN standard IF NOT list_contains(names, name)] AS dropped,
           [list_position(names, name) FOR name IN standard IF list_contains(names, name)] AS places
    FROM layouts
)
SELECT header, file_count, row_count, first_seen, last_seen,
       coalesce(array_to_string(list_sort(added), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort(dropped), ','), '') AS dropped_columns,
       places <> list_sort(places) AS is_reordered
FROM compared
"""

REMOVE_DUPLICATE_SHIPMENTS = f"""{WITH_FEED}
SELECT source_file, line_no, {", ".join(CELLS)} FROM tagged WHERE verdict <> 'duplicate'
"""

REMOVE_MISSING_CUSTOMER = (
    f"{WITH_FEED} SELECT * FROM cells WHERE customer_id IS NOT NULL"
)

REMOVE_NEGATIVE_WEIGHT = f"{WITH_FEED} SELECT source_file, line_no, {', '.join(CELLS)} FROM typed WHERE weight >= 0"

VALIDATE_MASTER_DATA = f"""{WITH_FEED}
SELECT source_file, line_no, {", ".join(CELLS)}, warehouse_key, carrier_key
FROM typed
WHERE warehouse_key IS NOT NULL AND carrier_key IS NOT NULL
"""

TAG_ROW_VERDICTS = f"""{WITH_FEED}
SELECT source_file, line_no, shipment_id, verdict, first_line_no FROM tagged SEMI JOIN accepted USING (source_file)
"""

DQ_SUMMARY = f"""{WITH_FEED}
SELECT source_file, {AUDIT_COUNTS} FROM accepted LEFT JOIN tagged USING (source_file) GROUP BY source_file
"""

QUARANTINE_UNKNOWN_MASTERS = f"""{WITH_FEED}
SELECT source_file, line_no, shipment_id, warehouse, carrier,
       CASE WHEN carrier_key IS NOT NULL THEN 'unknown_warehouse'
            WHEN warehouse_key IS NOT NULL THEN 'unknown_carrier'
            ELSE 'unknown_warehouse_and_carrier' END AS reason,
       CAST(to_json(struct_pack({", ".join(CELLS)})) AS VARCHAR) AS raw_row,
       TIMESTAMP '2026-10-02 00:00:00' AS quarantined_at
FROM tagged SEMI JOIN pending USING (source_file)
WHERE verdict = 'unknown_master'
"""

REPLAY_QUARANTINE = f"""
WITH warehouses AS (
    SELECT warehouse_name FROM dim_warehouse UNION SELECT warehouse_name FROM ({VALID_WAREHOUSES})
), carriers AS (
    SELECT carrier_name FROM dim_carrier UNION SELECT carrier_name FROM ({VALID_CARRIERS})
), newest AS (
    SELECT source_file, shipment_id, count(*) OVER copies AS copies,
           CASE WHEN json_valid(raw_row) THEN raw_row END AS cells
    FROM shipment_quarantine
    WINDOW copies AS (PARTITION BY source_file, shipment_id)
    QUALIFY row_number() OVER (copies ORDER BY quarantined_at DESC NULLS LAST, raw_row DESC NULLS LAST) = 1
), named AS (
    SELECT *, {null_if_missing("(cells ->> 'warehouse')")} AS warehouse, {null_if_missing("(cells ->> 'carrier')")} AS carrier
    FROM newest
)
SELECT source_file, shipment_id, copies, warehouse, carrier,
       CASE WHEN json_type(cells) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN warehouse_name IS NULL AND carrier_name IS NULL THEN 'unknown_warehouse_and_carrier'
            WHEN warehouse_name IS NULL THEN 'unknown_warehouse'
            WHEN carrier_name IS NULL THEN 'unknown_carrier'
            ELSE 'released' END AS outcome
FROM named
LEFT JOIN warehouses ON warehouse_name = warehouse
LEFT JOIN carriers ON carrier_name = carrier
"""

CHECK_PRIMARY_KEY = f"""{WITH_FEED}, candidates AS (
    SELECT source_file, line_no, shipment_id, min(source_file) OVER (PARTITION BY shipment_id) AS first_file
    FROM tagged SEMI JOIN pending USING (source_file)
    WHERE verdict <> 'duplicate'
)
SELECT c.source_file, line_no, c.shipment_id,
       CASE WHEN c.shipment_id IS NULL THEN 'missing_id'
            WHEN f.shipment_id IS NOT NULL THEN 'already_loaded'
            WHEN first_file < c.source_file THEN 'repeated_across_files' END AS violation,
       CASE WHEN c.shipment_id IS NOT NULL THEN coalesce(f.source_file, first_file) END AS held_by
FROM candidates c LEFT JOIN committed f ON f.shipment_id = c.shipment_id
WHERE violation IS NOT NULL
"""

CHECK_FOREIGN_KEYS = """
SELECT shipment_id, 'warehouse_key' AS column_name, CAST(warehouse_key AS VARCHAR) AS bad_value, source_file
FROM fact_shipment ANTI JOIN dim_warehouse USING (warehouse_key) WHERE warehouse_key IS NOT NULL
UNION ALL
SELECT shipment_id, 'carrier_key', CAST(carrier_key AS VARCHAR), source_file
FROM fact_shipment ANTI JOIN dim_carrier USING (carrier_key) WHERE carrier_key IS NOT NULL
UNION ALL
SELECT shipment_id, 'date_key', CAST(date_key AS VARCHAR), source_file
FROM fact_shipment WHERE year(date_key) NOT IN (2025, 2026)
"""

CHECK_COLUMN_LIMITS = f"""{WITH_FEED}, checked AS (
    SELECT source_file, line_no, unnest([
        ['shipment_id', shipment_id,
         CASE WHEN shipment_id IS NULL THEN 'missing' WHEN length(shipment_id) > 30 THEN 'too_long' END],
        ['customer_id', customer_id, CASE WHEN length(customer_id) > 20 THEN 'too_long' END],
        ['destination_city', destination_city, CASE WHEN length(destination_city) > 20 THEN 'too_long' END],
        ['vehicle_type', vehicle_type, CASE WHEN length(vehicle_type) > 20 THEN 'too_long' END],
        ['currency_code', currency_code, CASE WHEN length(currency) > 3 THEN 'too_long' END],
        ['shipment_date', shipment_date, CASE WHEN shipment_date IS NOT NULL AND day IS NULL THEN 'unreadable' END],
        ['weight_kg', weight_kg, CASE WHEN weight_kg IS NOT NULL AND weight IS NULL THEN 'unreadable'
                                      WHEN abs(round(weight, 2)) >= 100000000 THEN 'overflow' END],
        ['shipping_cost', shipping_cost, CASE WHEN shipping_cost IS NOT NULL AND cost IS NULL THEN 'unreadable'
                                              WHEN abs(round(cost, 2)) >= 10000000000 THEN 'overflow' END]
    ]) AS finding
    FROM typed
)
SELECT source_file, line_no, finding[1] AS column_name, finding[3] AS problem, finding[2] AS raw_value
FROM checked
WHERE problem IS NOT NULL
"""

PROFILE_FEED_COLUMNS = WITH_FEED + "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(value) AS missing_count, count(value) AS present_count,
           count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INT) AS max_length,
           first(value ORDER BY frequency DESC, value) AS top_value, nullif(max(frequency), 0) AS top_count
    FROM (SELECT {column} AS value, count({column}) OVER (PARTITION BY {column}) AS frequency FROM cells)
    """ for column in CELLS)

COUNT_SILENT_REPAIRS = f"""{WITH_FEED}
SELECT source_file, count(line_no) AS rows_read,
       count(line_no) - count(currency_code) AS currency_defaulted,
       count(*) FILTER (currency <> currency_code) AS currency_recased,
       count(*) FILTER (currency NOT IN ('INR', 'USD', 'EUR')) AS currency_unknown,
       count(*) FILTER (lower(exception_flag) IN ('true', 'false')) AS flags_sent,
       count(*) FILTER (lower(exception_flag) = CAST(NOT undelivered AS VARCHAR)) AS flags_overruled
FROM accepted LEFT JOIN typed USING (source_file)
GROUP BY source_file
"""

_DIFFERING_CELLS = ", ".join(
    f"max(if(copy.{column} IS DISTINCT FROM kept.{column}, '{column}', NULL))"
    for column in CELLS
)

DUPLICATE_CONFLICTS = f"""{WITH_FEED}, copies AS (
    SELECT *, coalesce(customer_id IS NOT NULL AND weight >= 0, false) AS is_valid FROM tagged
)
SELECT source_file, shipment_id, count(*) AS copies, kept.line_no AS kept_line_no,
       concat_ws(',', {_DIFFERING_CELLS}) AS differing_columns,
       bool_or(copy.is_valid AND NOT kept.is_valid) AS valid_copy_lost
FROM copies kept JOIN copies copy USING (source_file, shipment_id)
WHERE kept.verdict <> 'duplicate'
GROUP BY source_file, shipment_id, kept.line_no
HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT = f"""{WITH_FEED}, delays AS (
    SELECT day, CAST(CAST(arrived_at AS DATE) - day AS INT) AS delay
    FROM typed JOIN accepted USING (source_file)
    WHERE shipment_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY arrived_at, source_file, line_no) = 1
)
SELECT day AS shipment_day, count(*) AS shipments, count(*) FILTER (delay > 7) AS late_shipments,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY day
"""

RECONCILE_LEDGER = """
WITH names AS (
    SELECT file_name FROM processed_files
    UNION SELECT source_file FROM dq_run_summary
    UNION SELECT source_file FROM fact_shipment
), audits AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS entries FROM dq_run_summary
    QUALIFY run_id = max(run_id) OVER (PARTITION BY source_file)
), stored AS (
    SELECT source_file, count(*) AS facts FROM fact_shipment GROUP BY source_file
)
SELECT n.file_name, CAST(row_count AS BIGINT) AS ledger_rows, coalesce(entries, 0) AS audit_entries,
       CAST(rows_loaded AS BIGINT) AS audit_rows, coalesce(facts, 0) AS fact_rows,
       CASE WHEN p.file_name IS NULL THEN 'unledgered'
            WHEN audit_entries = 0 THEN 'no_audit'
            WHEN ledger_rows IS DISTINCT FROM fact_rows OR audit_rows IS DISTINCT FROM fact_rows THEN 'count_differs'
            WHEN audit_entries > 1 THEN 'audited_twice'
            WHEN rows_read = audit_rows + rows_quarantined + rows_rejected + rows_autocorrected THEN 'ok'
            ELSE 'unbalanced' END AS finding
FROM names n
LEFT JOIN processed_files p ON p.file_name = n.file_name
LEFT JOIN audits a ON a.source_file IS NOT DISTINCT FROM n.file_name
LEFT JOIN stored s ON s.source_file IS NOT DISTINCT FROM n.file_name
"""

DQ_RATE_ALERTS = """
WITH loads AS (
    SELECT run_id, source_file, CAST(run_timestamp AS DATE) AS day, rows_read,
           CAST(rows_rejected AS BIGINT) + rows_quarantined AS bad
    FROM dq_run_summary
    WHERE rows_read > 0 AND day IS NOT NULL AND bad IS NOT NULL
)
SELECT l.run_id, l.source_file, l.bad / l.rows_read AS bad_share, sum(e.bad) / sum(e.rows_read) AS baseline_share,
       coalesce(l.bad * sum(e.rows_read) > 3 * sum(e.bad) * l.rows_read, false) AS is_alert
FROM loads l LEFT JOIN loads e ON e.day BETWEEN l.day - 28 AND l.day - 1
GROUP BY l.run_id, l.source_file, l.bad, l.rows_read
"""
