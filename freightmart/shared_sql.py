"""DuckDB fragments shared by the ``queries_sql`` modules.

Those modules are plain SQL reference implementations that the tests compare each query against, so they
favour straightforward SQL and deliberately import nothing from the Spark code.
"""

CELLS = (
    "shipment_id order_id customer_id shipment_date warehouse origin_city destination_city carrier vehicle_type"
    " weight_kg distance_km shipping_cost status currency_code exception_flag remarks"
).split()

REQUIRED = """['shipment_id', 'shipment_date', 'warehouse', 'carrier', 'customer_id', 'destination_city',
               'vehicle_type', 'weight_kg', 'shipping_cost', 'status']"""


def null_if_missing(column: str) -> str:
    return f"""CASE WHEN {column} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN {column} END"""


def parse_number(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '-?[0-9]{{1,15}}([.][0-9]{{1,6}})?')
        THEN TRY_CAST({column} AS DECIMAL(21,6)) END"""


def parse_timestamp(column: str) -> str:
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    )
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001' THEN TRY_CAST({column} AS TIMESTAMP) END"


def month(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def exchange_rate(currency: str) -> str:
    return f"CASE upper({currency}) WHEN 'USD' THEN 1 WHEN 'EUR' THEN 98 ELSE 85 END"


def to_usd(cost: str, rate: str) -> str:
    cents = f"round_even(CAST(round({cost} * 1.08, 2) AS DOUBLE) / {rate} * 100, 0)"
    return f"TRY_CAST(CAST({cents} AS HUGEINT) * 0.01 AS DECIMAL(14,2))"


def percentage(numerator: str, denominator: str, precision: int) -> str:
    basis_points = f"sign({numerator}) * ((abs({numerator}) * 20000 + {denominator}) // (2 * {denominator}))"
    return f"CAST({basis_points} * 0.01 AS DECIMAL({precision},2))"


def lookup_as_of(entity: str, business_key: str, as_of_date: str, column: str) -> str:
    return f"""(SELECT arg_max(v.{column}, v.{entity}_key) FROM dim_{entity} v
        WHERE v.{entity}_id = {business_key} AND {as_of_date} BETWEEN v.valid_from AND coalesce(v.valid_to, {as_of_date}))"""


def select_valid_master(entity: str, attribute: str, max_attribute_length: int) -> str:
    return f"""
    SELECT * REPLACE (CAST({parse_timestamp("valid_from")} AS DATE) AS valid_from,
                      lower(is_current) IS DISTINCT FROM 'false' AS is_current)
    FROM {entity}_master m
    WHERE length({null_if_missing(f"{entity}_id")}) <= 20
      AND length({null_if_missing(f"{entity}_name")}) <= 200
      AND length({null_if_missing(attribute)}) <= {max_attribute_length}
      AND {parse_timestamp("m.valid_from")} IS NOT NULL"""


VALID_CARRIERS = select_valid_master("carrier", "service_tier", 20)
VALID_WAREHOUSES = select_valid_master("warehouse", "region", 50)

USD_TOTAL = "CAST(sum(freight_cost_usd) AS DECIMAL(22,2))"

AUDIT_COUNTS = """
    count(verdict) AS rows_read,
    count(*) FILTER (verdict = 'clean') AS rows_loaded,
    count(*) FILTER (verdict = 'unknown_master') AS rows_quarantined,
    count(*) FILTER (verdict IN ('missing_customer', 'bad_weight')) AS rows_rejected,
    count(*) FILTER (verdict = 'duplicate') AS rows_autocorrected"""

FACT_COLUMNS = """
    shipment_id, warehouse_key, carrier_key, day AS date_key, customer_id, destination_city AS destination_code,
    vehicle_type AS service_level, TRY_CAST(round(weight, 2) AS DECIMAL(10,2)) AS weight_kg,
    TRY_CAST(round(cost, 2) AS DECIMAL(12,2)) AS freight_cost_local, currency AS currency_code,
    TRY_CAST(usd AS DECIMAL(12,2)) AS freight_cost_usd, undelivered AS exception_flag, shipped AS ship_timestamp,
    source_file, replace(source_file, '.csv', '') AS load_batch_id"""

# CTEs that prefix every query on the shipment feed. Only the CTEs a query references are evaluated.
WITH_FEED = f"""
WITH shipment_files AS (
    SELECT *, coalesce(string_split(header, ','), []) AS names
    FROM landing_files
    WHERE starts_with(file_name, 'shipments_') AND ends_with(file_name, '.csv')
), accepted AS (
    SELECT file_name AS source_file, arrived_at FROM shipment_files WHERE list_has_all(names, {REQUIRED})
), pending AS (
    SELECT source_file FROM accepted WHERE source_file NOT IN (SELECT file_name FROM processed_files)
), committed AS (
    SELECT * FROM fact_shipment WHERE source_file IN (SELECT file_name FROM processed_files)
), cells AS (
    SELECT source_file, line_no, {", ".join(f"{null_if_missing(column)} AS {column}" for column in CELLS)}
    FROM shipment_feed
), typed AS (
    SELECT *,
           {parse_number("weight_kg")} AS weight,
           {parse_number("distance_km")} AS distance,
           {parse_number("shipping_cost")} AS cost,
           {parse_timestamp("shipment_date")} AS shipped,
           CAST(shipped AS DATE) AS day,
           coalesce(upper(currency_code), 'INR') AS currency,
           {to_usd("cost", exchange_rate("currency"))} AS usd,
           status IS DISTINCT FROM 'Delivered' AS undelivered,
           (SELECT max(warehouse_key) FROM dim_warehouse WHERE warehouse_name = warehouse) AS warehouse_key,
           (SELECT max(carrier_key) FROM dim_carrier WHERE carrier_name = carrier) AS carrier_key
    FROM cells
), latest AS (
    SELECT * FROM typed WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY source_file DESC, line_no DESC) = 1
), tagged AS (
    SELECT *,
           min(line_no) OVER (PARTITION BY source_file, shipment_id) AS first_line_no,
           CASE WHEN line_no > first_line_no THEN 'duplicate'
                WHEN customer_id IS NULL THEN 'missing_customer'
                WHEN weight IS NULL OR weight < 0 THEN 'bad_weight'
                WHEN warehouse_key IS NULL OR carrier_key IS NULL THEN 'unknown_master'
                ELSE 'clean' END AS verdict,
           coalesce(length(shipment_id) <= 30
               AND (shipment_date IS NULL OR day BETWEEN DATE '2025-01-01' AND DATE '2026-12-31')
               AND (weight_kg IS NULL OR abs(round(weight, 2)) < 100000000)
               AND (shipping_cost IS NULL OR abs(round(cost, 2)) < 10000000000 AND abs(usd) < 10000000000)
               AND greatest(0, length(customer_id), length(destination_city), length(vehicle_type)) <= 20
               AND length(currency) <= 3
               AND length(source_file) <= 200
               AND length(replace(source_file, '.csv', '')) <= 50, false) AS fits
    FROM typed
), storable AS (
    SELECT {FACT_COLUMNS} FROM tagged SEMI JOIN accepted USING (source_file) WHERE verdict = 'clean' AND fits
)"""
