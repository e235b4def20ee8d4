"""Reading and parsing dimension master data: full snapshots, change files and history files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, length, lit, row_number, when

from freightmart.dimensions.kinds import Dimension
from freightmart.functions.cells import (
    parse_date,
    parse_boolean,
    nullify_missing_values,
)
from freightmart.schemas import CARRIER_CELLS, FEED_ORDER, MAX_TEXT_LENGTHS
from freightmart.sources.csv_records import FILE_NAME, text_schema
from freightmart.sources.filesystem import FileSystem, escape_glob

CARRIER_HISTORY_FILE = "carrier_history.csv"


def scan_master(
    spark: SparkSession, master_dir: str, pattern: str, columns: Sequence[str]
) -> DataFrame:
    """Read the CSV files in ``master_dir`` that match a glob pattern, adding ``source_file`` and ``line_no``.

    Unlike shipment files, master files are small and have a fixed schema: a header other than ``columns`` is an error.
    """
    reader = spark.read.schema(text_schema(columns)).options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        pathGlobFilter=pattern,
    )
    return (
        reader.csv(escape_glob(str(master_dir)))
        .selectExpr(
            f"{FILE_NAME} AS source_file",
            "monotonically_increasing_id() AS line_no",
            *columns,
        )
        .withColumn(
            "line_no",
            row_number()
            .over(Window.partitionBy("source_file").orderBy("line_no"))
            .cast("long"),
        )
    )


def scan_full_snapshot(
    spark: SparkSession, master_dir: str, kind: Dimension
) -> DataFrame:
    """Read the dimension's full snapshot. Unlike the change and history files, this file is required."""
    if not FileSystem(spark, master_dir).exists(f"{master_dir}/{kind.master}.csv"):
        raise FileNotFoundError(f"{master_dir} has no {kind.master}.csv")
    return scan_master(spark, master_dir, f"{kind.master}.csv", kind.master_cells)


def scan_changes(spark: SparkSession, master_dir: str, kind: Dimension) -> DataFrame:
    return scan_master(spark, master_dir, f"{kind.master}_update*", kind.master_cells)


def scan_carrier_history(spark: SparkSession, master_dir: str) -> DataFrame:
    """Read the carrier history file, the only master file with a ``valid_to`` column."""
    return scan_master(spark, master_dir, CARRIER_HISTORY_FILE, CARRIER_CELLS)


def parse_master(
    records: DataFrame, kind: Dimension, with_ranges: bool = False
) -> DataFrame:
    """Parse master records and set ``problem`` to each record's first validation error, or null if valid.

    ``valid_to`` is parsed only if ``with_ranges`` is set, and is otherwise null. ``is_current`` defaults to true.
    """
    normalized = nullify_missing_values(
        records, [name for name in records.columns if name not in FEED_ORDER]
    )
    text_columns = kind.id, *kind.tracked
    error_exprs = [
        when(col(name).isNull(), f"missing {name}").when(
            length(name) > MAX_TEXT_LENGTHS[name], f"too long {name}"
        )
        for name in text_columns
    ]
    error_exprs.append(when(parse_date("valid_from").isNull(), "no date in valid_from"))
    if with_ranges:
        error_exprs.append(
            when(
                col("valid_to").isNotNull() & parse_date("valid_to").isNull(),
                "no date in valid_to",
            )
        )
    return normalized.select(
        *FEED_ORDER,
        *text_columns,
        parse_date("valid_from").alias("valid_from"),
        (parse_date("valid_to") if with_ranges else lit(None).cast("date")).alias(
            "valid_to"
        ),
        coalesce(parse_boolean("is_current"), lit(True)).alias("is_current"),
        coalesce(*error_exprs).alias("problem"),
    )


def get_valid_records(records: DataFrame, kind: Dimension) -> DataFrame:
    """Return the parsed master records that pass validation."""
    return parse_master(records, kind).filter(col("problem").isNull()).drop("problem")
