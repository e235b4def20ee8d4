"""CSV import and export of shipment data for external systems."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    translate,
    xxhash64,
)

from freightmart.functions.cells import (
    parse_date,
    parse_decimal,
    parse_timestamp,
    nullify_missing_values,
)
from freightmart.schemas import (
    CARRIER_CELLS,
    FEED_ORDER,
    SHIPMENT_FEED,
    STANDARD_CELLS,
    WAREHOUSE_CELLS,
)
from freightmart.settings import SHIPMENT_FILE_PREFIX
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.csv_records import (
    CSV_DIALECT,
    FILE_NAME,
    positional_column_names,
    text_schema,
)
from freightmart.sources.csv_writer import csv_lines
from freightmart.sources.filesystem import RETIRED_FOLDER, FileSystem, escape_glob
from freightmart.sources.text_files import write_text_files

_EXPORT_MANIFEST = "_exported_files"


def scan_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shipment files into one typed DataFrame, including the source file and record number.

    No validation is applied: missing columns and missing or unparseable values become null.
    """
    records = read_csv_files(list_folder(spark, folder), folder, SHIPMENT_FEED).records
    typed_columns = {
        "shipment_date": parse_timestamp("shipment_date"),
        "weight_kg": parse_decimal("weight_kg").cast("double"),
        "distance_km": parse_decimal("distance_km").cast("double"),
        "shipping_cost": parse_decimal("shipping_cost"),
    }
    return (
        nullify_missing_values(records)
        .withColumns(typed_columns)
        .withColumnRenamed("line_no", "record_no")
    )


def daily_file_name(day: Column) -> Column:
    """``shipments_yyyy_MM_dd.csv``, or ``shipments_undated.csv`` for a null day."""
    date_suffix = coalesce(translate(day.cast("string"), "-", "_"), lit("undated"))
    return concat(lit(SHIPMENT_FILE_PREFIX), date_suffix, lit(".csv"))


def export_feed(
    feed: DataFrame, carrier_master: DataFrame, warehouse_master: DataFrame, folder: str
) -> None:
    """Export the feed's standard columns as one CSV file per shipment date, plus one file per master table.

    Values are written as raw text. Row order within a file is arbitrary but deterministic. A manifest in the folder
    lists the exported files; files from the previous export that are not in this one are archived under ``_retired``.
    """
    sort_key = xxhash64(*FEED_ORDER)
    file_names = write_text_files(
        csv_lines(
            feed, daily_file_name(parse_date("shipment_date")), STANDARD_CELLS, sort_key
        )
        .union(csv_lines(carrier_master, lit("carriers.csv"), CARRIER_CELLS, sort_key))
        .union(
            csv_lines(
                warehouse_master, lit("warehouses.csv"), WAREHOUSE_CELLS, sort_key
            )
        ),
        folder,
    )
    fs = FileSystem(feed.sparkSession, folder)
    archive_dir = f"{folder}/{RETIRED_FOLDER}/{uuid.uuid4().hex}"
    for name in set(fs.read_text(f"{folder}/{_EXPORT_MANIFEST}").split()) - set(
        file_names
    ):
        if fs.exists(f"{folder}/{name}"):
            fs.move(f"{folder}/{name}", f"{archive_dir}/{name}")
    fs.write_text(f"{folder}/{_EXPORT_MANIFEST}", "\n".join(sorted(file_names)))


def measure_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the latest export and return the row count and total length of all values for each file."""
    columns = positional_column_names(len(STANDARD_CELLS))
    file_names = (
        FileSystem(spark, folder).read_text(f"{folder}/{_EXPORT_MANIFEST}").split()
    )
    reader = spark.read.schema(text_schema(columns)).options(header=True, **CSV_DIALECT)
    return (
        reader.csv(
            escape_glob(str(folder)), pathGlobFilter="{" + ",".join(file_names) + "}"
        )
        .groupBy(expr(FILE_NAME).alias("file_name"))
        .agg(
            count("*").alias("row_count"),
            F.sum(length(concat_ws("", *columns))).alias("cell_characters"),
        )
    )
