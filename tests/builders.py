"""Builders for small test tables and files. All names and values are synthetic."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightmart import schemas
from freightmart.sources.star_schema import StarSchema, create_star_schema

RUN_TIME = datetime(2026, 8, 1, 6, 30)

VALID_CELLS = {
    "shipment_id": "S1",
    "order_id": "O1",
    "customer_id": "C1",
    "shipment_date": "2026-07-01",
    "warehouse": "North Depot",
    "origin_city": "Aton",
    "destination_city": "Beeton",
    "carrier": "Swift",
    "vehicle_type": "Van",
    "weight_kg": "2.5",
    "distance_km": "100",
    "shipping_cost": "1000.00",
    "status": "Delivered",
}
VALID_FACT = {
    "warehouse_key": 1,
    "carrier_key": 1,
    "date_key": date(2026, 1, 5),
    "customer_id": "C1",
    "destination_code": "Beeton",
    "service_level": "Van",
    "weight_kg": Decimal("2.50"),
    "freight_cost_local": Decimal("1000.00"),
    "currency_code": "INR",
    "freight_cost_usd": Decimal("12.71"),
    "exception_flag": False,
    "source_file": "shipments_old.csv",
}
WAREHOUSES = [
    (1, "W1", "North Depot", "North", date(2025, 1, 1), None, True),
    (2, "W2", "South Depot", "South", date(2025, 1, 1), None, True),
]
CARRIERS = [
    (1, "K1", "Swift", "Premium", date(2025, 1, 1), None, True),
    (2, "K2", "Slow & Sons, Ltd", "Economy", date(2025, 1, 1), None, True),
]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns default to null."""
    records = [
        dict(zip(schema.names, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_feed(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a feed with one row per override, applied on top of valid defaults and a unique shipment ID."""
    rows = [
        {
            **VALID_CELLS,
            "source_file": "shipments_a.csv",
            "line_no": line_no,
            "shipment_id": f"S{line_no}",
            **override,
        }
        for line_no, override in enumerate(overrides, 1)
    ]
    return make_df(spark, schemas.SHIPMENT_FEED, rows)


def make_facts(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    rows = [
        {**VALID_FACT, "shipment_id": f"F{number:04}", **override}
        for number, override in enumerate(overrides, 1)
    ]
    return make_df(spark, schemas.FACT_SHIPMENT, rows)


def make_headers(spark: SparkSession, *file_names: str) -> DataFrame:
    return make_df(
        spark,
        "file_name string, columns array<string>",
        [(name, schemas.FEED_CELLS) for name in file_names],
    )


def dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return make_df(spark, schemas.DIM_WAREHOUSE, WAREHOUSES), make_df(
        spark, schemas.DIM_CARRIER, CARRIERS
    )


def make_seeded_star(spark: SparkSession, location: Path) -> StarSchema:
    star = create_star_schema(spark, str(location))
    for name, df in zip(("dim_warehouse", "dim_carrier"), dimensions(spark)):
        star[name].append(df)
    return star


def write_shipments(
    path: Path, *overrides: Mapping, columns: Sequence[str] = schemas.FEED_CELLS
) -> None:
    """Write a shipment CSV file with one record per override, applied on top of valid defaults."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows({**VALID_CELLS, **override} for override in overrides)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Hashing all columns stops Spark from pruning any join."""
    hashed_df = df.select(spark_partition_id().alias("task"), F.hash("*").alias("hash"))
    sizes = [
        size
        for _, size, _ in hashed_df.groupBy("task")
        .agg(count("*"), F.max("hash"))
        .collect()
    ]
    return max(sizes) / sum(sizes)
