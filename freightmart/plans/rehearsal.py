"""Generate synthetic shipment files of any size for load testing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    expr,
    format_string,
    lit,
    pmod,
    xxhash64,
)

from freightmart.billing.audits import list_price
from freightmart.functions.text import string_array_literal
from freightmart.operators.joins import join_lookup
from freightmart.operators.numbering import with_row_number
from freightmart.plans.exchange import daily_file_name
from freightmart.schemas import STANDARD_CELLS
from freightmart.sources.csv_writer import export_csv

FIRST_DAY = date(2026, 7, 1)

# Default cities, vehicle types and status distribution (in percent) for synthetic shipments.
CITIES = (
    "Delhi",
    "Mumbai",
    "Bengaluru",
    "Hyderabad",
    "Chennai",
    "Pune",
    "Kolkata",
    "Ahmedabad",
    "Jaipur",
    "Lucknow",
)
VEHICLE_TYPES = ("Bike", "Van", "Mini Truck", "Truck")
STATUS_PERCENTS = {
    "Delivered": 70,
    "In Transit": 20,
    "Delayed": 5,
    "Cancelled": 3,
    "Returned": 2,
}


def generate_shipments(
    warehouses: DataFrame,
    carriers: DataFrame,
    cities: DataFrame,
    *,
    days: int = 15,
    rows_per_day: int = 1000,
    start: date = FIRST_DAY,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic shipments at list price, with the standard columns and a sequential ``number``.

    Names are sampled uniformly from the current rows of both dimensions and from the distinct values of the
    single-column DataFrame ``cities``. Each random value is a hash of the seed, row number and field name, so the
    output is deterministic regardless of partitioning or task retries.
    """
    warehouses, warehouse_count = _build_name_lookup(
        warehouses.filter("is_current").select("warehouse_name")
    )
    carriers, carrier_count = _build_name_lookup(
        carriers.filter("is_current").select("carrier_name")
    )
    cities, city_count = _build_name_lookup(cities)
    if days * rows_per_day > 0 and (
        warehouse_count < 1 or carrier_count < 1 or city_count < 2
    ):
        raise ValueError(
            "making shipments takes at least one warehouse, one carrier and two cities"
        )

    def random_int(field: str, min_value: int, max_value: int) -> Column:
        return (
            pmod(
                xxhash64(lit(seed), "number", lit(field)),
                lit(max_value - min_value + 1),
            )
            + min_value
        )

    row_number = col("number")
    origin_index = random_int("origin_city", 1, city_count)
    destination_index = (
        origin_index - 1 + random_int("destination_city", 1, city_count - 1)
    ) % city_count + 1
    weighted_statuses = [
        status for status, percent in STATUS_PERCENTS.items() for _ in range(percent)
    ]
    generated_columns = {
        "shipment_id": format_string("SHP%06d", row_number),
        "order_id": concat(lit("ORD"), row_number + 100_000),
        "customer_id": concat(lit("CUST"), random_int("customer_id", 1000, 9999)),
        "shipment_date": date_add(
            lit(start), expr(f"int((number - 1) DIV {rows_per_day})")
        ),
        "vehicle_type": string_array_literal(VEHICLE_TYPES)[
            random_int("vehicle_type", 0, len(VEHICLE_TYPES) - 1)
        ],
        "weight_kg": (
            random_int("weight_kg", 50, 5000).cast("decimal(4,0)") / 100
        ).cast("decimal(10,2)"),
        "distance_km": random_int("distance_km", 50, 2500).cast("int"),
        "status": string_array_literal(weighted_statuses)[
            random_int("status", 0, len(weighted_statuses) - 1)
        ],
    }
    return (
        cities.sparkSession.range(1, days * rows_per_day + 1)
        .toDF("number")
        .transform(
            _join_name_by_index,
            "warehouse",
            warehouses,
            random_int("warehouse", 1, warehouse_count),
        )
        .transform(
            _join_name_by_index,
            "carrier",
            carriers,
            random_int("carrier", 1, carrier_count),
        )
        .transform(_join_name_by_index, "origin_city", cities, origin_index)
        .transform(_join_name_by_index, "destination_city", cities, destination_index)
        .withColumns(generated_columns)
        .withColumn(
            "shipping_cost",
            list_price(col("weight_kg"), col("distance_km")).cast("decimal(12,2)"),
        )
        .select("number", *STANDARD_CELLS)
    )


def write_daily_files(shipments: DataFrame, folder: str) -> None:
    """Write synthetic shipments as one CSV file per day."""
    export_csv(
        shipments,
        folder,
        daily_file_name(col("shipment_date")),
        STANDARD_CELLS,
        col("number"),
    )


def _build_name_lookup(names: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``(name, index)`` lookup of distinct non-null names, indexed from 1 in name order, and its row count."""
    lookup = with_row_number(names.toDF("name").dropna().distinct(), ["name"], "index")
    return lookup, lookup.count()


def _join_name_by_index(
    rows: DataFrame, output_col: str, lookup: DataFrame, index: Column
) -> DataFrame:
    joined = join_lookup(
        rows.withColumn("index", index),
        lookup,
        ["index"],
        "inner",
        spread_by=["number"],
    )
    return joined.drop("index").withColumnRenamed("name", output_col)
