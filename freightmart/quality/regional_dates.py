"""Parse shipment dates from files that use different regional date formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, min_by, when

from freightmart.functions.cells import parse_timestamp, nullify_missing_values
from freightmart.operators.joins import join_lookup
from freightmart.schemas import FEED_ORDER
from freightmart.sources.scratch import stage

REGIONAL_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")


def with_date_format(feed: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Add each file's ``date_format``: the first format matching its first parseable date, or null if none parses."""
    row_format = coalesce(
        *(
            when(parse_timestamp("shipment_date", fmt).isNotNull(), fmt)
            for fmt in formats
        )
    )
    inferred_format = min_by(
        "own_format", when(col("own_format").isNotNull(), col("line_no"))
    )
    file_formats = (
        feed.withColumn("own_format", row_format)
        .groupBy("source_file")
        .agg(inferred_format.alias("date_format"))
    )
    return join_lookup(
        feed, stage(file_formats), ["source_file"], "left", spread_by=["line_no"]
    )


def parse_shipment_date(formats: Sequence[str]) -> Column:
    """Parse ``shipment_date`` using the row's ``date_format``."""
    return coalesce(
        *(
            when(col("date_format") == fmt, parse_timestamp("shipment_date", fmt))
            for fmt in formats
        )
    )


def validate_dates(
    feed: DataFrame, formats: Sequence[str] = REGIONAL_FORMATS
) -> DataFrame:
    """Parse each row's date using its file's format and classify it as missing, unreadable, ambiguous or ok.

    A date is ambiguous if another format parses it as a different day.
    """
    ship_timestamp = col("ship_timestamp")
    format_conflicts = array(
        *(parse_timestamp("shipment_date", fmt) != ship_timestamp for fmt in formats)
    )
    verdict = (
        when(col("shipment_date").isNull(), "missing")
        .when(ship_timestamp.isNull(), "unreadable")
        .when(array_contains(format_conflicts, True), "ambiguous")
        .otherwise("ok")
    )
    raw_dates = nullify_missing_values(
        feed.select(*FEED_ORDER, "shipment_date"), ["shipment_date"]
    )
    parsed_dates = with_date_format(raw_dates, formats).withColumn(
        "ship_timestamp", parse_shipment_date(formats)
    )
    return parsed_dates.withColumn("verdict", verdict).withColumnRenamed(
        "shipment_date", "raw_date"
    )
