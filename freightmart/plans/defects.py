"""Inject five standard defects into a feed to test the data quality rules at full scale.

Each ``inject_*`` function corrupts the rows where ``chosen`` is true, based on their ``row_no`` within the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_set,
    concat,
    explode,
    lit,
    when,
)

from freightmart.functions.cells import is_exception
from freightmart.functions.text import string_array_literal
from freightmart.operators.joins import join_lookup
from freightmart.operators.numbering import with_row_number
from freightmart.schemas import FEED_CELLS, FEED_ORDER, OPTIONAL_CELLS, STANDARD_CELLS
from freightmart.sources.csv_writer import write_csv_files
from freightmart.sources.scratch import stage

# In each cycle of this many files, ordered by name, the first five get one defect each.
DEFECT_CYCLE = 15


def inject_duplicates(rows: DataFrame, chosen: Column, count: int = 10) -> DataFrame:
    """Append duplicates of a file's first ``count`` rows, offsetting their ``row_no`` by ``file_rows``."""
    row_no = col("row_no")
    row_numbers = when(
        chosen & (row_no <= count), array(row_no, row_no + col("file_rows"))
    ).otherwise(array(row_no))
    return rows.withColumn("row_no", explode(row_numbers))


def inject_missing_customer(
    rows: DataFrame, chosen: Column, count: int = 20
) -> DataFrame:
    """Set ``customer_id`` to null in a file's first ``count`` rows."""
    return _overwrite_where(
        rows, "customer_id", chosen & (col("row_no") <= count), lit(None)
    )


def inject_currency_case(rows: DataFrame, chosen: Column) -> DataFrame:
    """Set a file's ``currency_code`` with inconsistent casing: eleven rows ``inr``, ten ``Inr`` and the rest ``INR``."""
    currency_code = (
        when(col("row_no") <= 11, "inr")
        .when(col("row_no") <= 21, "Inr")
        .otherwise("INR")
    )
    return _overwrite_where(rows, "currency_code", chosen, currency_code)


def inject_wrong_flag(rows: DataFrame, chosen: Column, count: int = 16) -> DataFrame:
    """Set ``exception_flag`` to false in a file's first ``count`` rows regardless of status, and correctly elsewhere."""
    exception_flag = when(is_exception() & (col("row_no") > count), "True").otherwise(
        "False"
    )
    return _overwrite_where(rows, "exception_flag", chosen, exception_flag)


def inject_missing_column(
    rows: DataFrame, chosen: Column, column: str = "customer_id"
) -> DataFrame:
    """Remove a column from a file by nulling its values and recording its name in ``dropped_column``."""
    return _overwrite_where(rows, column, chosen, lit(None)).withColumn(
        "dropped_column", when(chosen, column)
    )


def inject_defects(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write a corrupted copy of the feed's files to ``output_dir`` and return its rows. Other values are unchanged."""
    defect = col("defect")
    corrupted_rows = (
        _number_files_and_rows(feed)
        .transform(inject_duplicates, defect == 1)
        .transform(inject_missing_customer, defect == 2)
        .transform(inject_currency_case, defect == 3)
        .transform(inject_wrong_flag, defect == 4)
        .transform(inject_missing_column, defect == 5)
        .select("source_file", "row_no", *FEED_CELLS, "dropped_column")
    )
    records = corrupted_rows.withColumnRenamed("row_no", "line_no").drop(
        "dropped_column"
    )
    write_csv_files(records, stage(_build_headers(corrupted_rows)), output_dir)
    return corrupted_rows


def _overwrite_where(
    rows: DataFrame, column: str, condition: Column, value: Column
) -> DataFrame:
    return rows.withColumn(column, when(condition, value).otherwise(col(column)))


def _number_files_and_rows(feed: DataFrame) -> DataFrame:
    """Number rows globally and subtract each file's start offset, so that no file has to fit in one task."""
    rows = with_row_number(feed, FEED_ORDER, "place")
    files = rows.groupBy("source_file").agg(
        F.min("place").alias("start"), F.count("*").alias("file_rows")
    )
    files = with_row_number(files, ["source_file"], "file_no")
    return join_lookup(
        rows, files, ["source_file"], "inner", spread_by=["line_no"]
    ).withColumns(
        {
            "row_no": col("place") - col("start") + 1,
            "defect": (col("file_no") - 1) % DEFECT_CYCLE + 1,
        }
    )


def _build_headers(corrupted_rows: DataFrame) -> DataFrame:
    """Build each file's header from the standard columns and populated optional columns, minus any dropped column."""
    populated_columns = array(
        *(when(F.count(name) > 0, name) for name in OPTIONAL_CELLS)
    )
    columns = array_except(
        concat(string_array_literal(STANDARD_CELLS), populated_columns),
        collect_set("dropped_column"),
    )
    return corrupted_rows.groupBy(col("source_file").alias("file_name")).agg(
        array_compact(columns).alias("columns")
    )
