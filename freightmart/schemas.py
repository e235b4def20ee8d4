"""Schemas for the incoming files and the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STANDARD_CELLS = (
    "shipment_id",
    "order_id",
    "customer_id",
    "shipment_date",
    "warehouse",
    "origin_city",
    "destination_city",
    "carrier",
    "vehicle_type",
    "weight_kg",
    "distance_km",
    "shipping_cost",
    "status",
)
OPTIONAL_CELLS = ("currency_code", "exception_flag", "remarks")
FEED_CELLS = STANDARD_CELLS + OPTIONAL_CELLS
CARRIER_CELLS = (
    "carrier_id",
    "carrier_name",
    "service_tier",
    "valid_from",
    "valid_to",
    "is_current",
)
WAREHOUSE_CELLS = (
    "warehouse_id",
    "warehouse_name",
    "region",
    "valid_from",
    "is_current",
)

# These columns uniquely identify a record in any incoming file and define the processing order.
FEED_ORDER = ("source_file", "line_no")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _file_record_schema(column_names: tuple[str, ...]) -> StructType:
    return _schema(
        source_file=StringType(),
        line_no=LongType(),
        **dict.fromkeys(column_names, StringType()),
    )


LANDING_FILES = _schema(
    file_name=StringType(), header=StringType(), arrived_at=TimestampNTZType()
)
SHIPMENT_FEED = _file_record_schema(FEED_CELLS)
CARRIER_MASTER = _file_record_schema(CARRIER_CELLS)
WAREHOUSE_MASTER = _file_record_schema(WAREHOUSE_CELLS)
EXCHANGE_RATES = _schema(
    currency_code=StringType(),
    currency_name=StringType(),
    rate_date=DateType(),
    units_per_usd=DecimalType(18, 6),
    fetched_at=TimestampNTZType(),
)

DIM_CARRIER = _schema(
    carrier_key=LongType(),
    carrier_id=StringType(),
    carrier_name=StringType(),
    service_tier=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    is_current=BooleanType(),
)
DIM_WAREHOUSE = _schema(
    warehouse_key=LongType(),
    warehouse_id=StringType(),
    warehouse_name=StringType(),
    region=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    is_current=BooleanType(),
)
DIM_CURRENCY = _schema(currency_code=StringType(), currency_name=StringType())
DIM_DATE = _schema(
    date_key=DateType(),
    year=IntegerType(),
    month=IntegerType(),
    day=IntegerType(),
    month_name=StringType(),
    day_of_week=StringType(),
    is_weekend=BooleanType(),
)
FACT_SHIPMENT = _schema(
    shipment_id=StringType(),
    warehouse_key=LongType(),
    carrier_key=LongType(),
    date_key=DateType(),
    customer_id=StringType(),
    destination_code=StringType(),
    service_level=StringType(),
    weight_kg=DecimalType(10, 2),
    freight_cost_local=DecimalType(12, 2),
    currency_code=StringType(),
    freight_cost_usd=DecimalType(12, 2),
    exception_flag=BooleanType(),
    ship_timestamp=TimestampNTZType(),
    source_file=StringType(),
    load_batch_id=StringType(),
)
SHIPMENT_QUARANTINE = _schema(
    shipment_id=StringType(),
    reason=StringType(),
    raw_row=StringType(),
    source_file=StringType(),
    quarantined_at=TimestampNTZType(),
)

# Audit counts for a single file load. The last four sum to rows_read.
ROW_COUNTS = (
    "rows_read",
    "rows_loaded",
    "rows_quarantined",
    "rows_rejected",
    "rows_autocorrected",
)
DQ_RUN_SUMMARY = _schema(
    run_id=LongType(),
    source_file=StringType(),
    run_timestamp=TimestampNTZType(),
    **dict.fromkeys(ROW_COUNTS, LongType()),
)
PROCESSED_FILES = _schema(
    file_name=StringType(), processed_at=TimestampNTZType(), row_count=LongType()
)

INCOMING_TABLES = {
    "landing_files": LANDING_FILES,
    "shipment_feed": SHIPMENT_FEED,
    "carrier_master": CARRIER_MASTER,
    "warehouse_master": WAREHOUSE_MASTER,
    "exchange_rates": EXCHANGE_RATES,
}
STAR_TABLES = {
    "dim_carrier": DIM_CARRIER,
    "dim_warehouse": DIM_WAREHOUSE,
    "dim_currency": DIM_CURRENCY,
    "dim_date": DIM_DATE,
    "fact_shipment": FACT_SHIPMENT,
    "shipment_quarantine": SHIPMENT_QUARANTINE,
    "dq_run_summary": DQ_RUN_SUMMARY,
    "processed_files": PROCESSED_FILES,
}
PRIMARY_KEYS = {
    name: schema.names[0]
    for name, schema in STAR_TABLES.items()
    if name != "shipment_quarantine"
}

# Maximum character lengths of stored string columns. Parquet has no such limits, so the jobs enforce them.
MAX_TEXT_LENGTHS = {
    "carrier_id": 20,
    "carrier_name": 200,
    "service_tier": 20,
    "warehouse_id": 20,
    "warehouse_name": 200,
    "region": 50,
    "shipment_id": 30,
    "customer_id": 20,
    "destination_code": 20,
    "service_level": 20,
    "currency_code": 3,
    "source_file": 200,
    "load_batch_id": 50,
}
