"""Profiling of the incoming feed, including data that a load would silently change or drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    expr,
    length,
    lit,
    struct,
    upper,
    when,
)

from freightmart.functions.cells import (
    parse_date,
    parse_boolean,
    is_exception,
    nullify_missing_values,
)
from freightmart.functions.text import string_array_literal
from freightmart.operators.groups import first_per_group, mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.operators.quantiles import exact_percentile, with_cumulative_counts
from freightmart.quality.rules import (
    DEDUP_KEY,
    fill_missing_file_counts,
    has_customer,
    has_valid_weight,
)
from freightmart.schemas import FEED_CELLS, FEED_ORDER
from freightmart.settings import DEFAULT_PRICING, Pricing


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each feed column: missing, present and distinct counts, maximum length and most frequent value."""
    value, frequency = col("value"), col("cells")
    frequencies = (
        nullify_missing_values(feed)
        .unpivot([], list(FEED_CELLS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("cells"))
    )
    # Add a zero count per column so that every column is reported even when the feed is empty.
    zero_counts = feed.sparkSession.range(1).select(
        explode(string_array_literal(FEED_CELLS)), lit(None), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated"), value))
    )
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("missing_count"),
            F.sum(when(value.isNotNull(), frequency).otherwise(0)).alias(
                "present_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated"]).alias("top_count"),
        )
    )


def count_silent_repairs(
    feed: DataFrame, files: DataFrame, pricing: Pricing = DEFAULT_PRICING
) -> DataFrame:
    """Count, per file, the currency and exception flag corrections that a load omits from its audit row."""
    currency_code = col("currency_code")
    source_flag = parse_boolean("exception_flag")
    counts = (
        nullify_missing_values(feed)
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_read"),
            count_if(currency_code.isNull()).alias("currency_defaulted"),
            count_if(upper(currency_code) != currency_code).alias("currency_recased"),
            count_if(~upper(currency_code).isin(*pricing.rates)).alias(
                "currency_unknown"
            ),
            count(source_flag).alias("flags_sent"),
            count_if(source_flag != is_exception()).alias("flags_overruled"),
        )
    )
    return fill_missing_file_counts(counts, files)


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Report the conflicting columns for each shipment ID duplicated within a file.

    ``valid_copy_lost`` is true when deduplication keeps an invalid first row and drops a valid one.
    Only duplicated IDs are compared. A column conflicts exactly when its min and max differ, which avoids
    a self-join.
    """
    rows = nullify_missing_values(feed).filter(col("shipment_id").isNotNull())
    marked = mark_repeats(
        rows, DEDUP_KEY, F.min("line_no").alias("kept_line_no"), spread_by=["line_no"]
    )
    # Non-null values are never empty, so the empty string is a safe sentinel for null.
    conflict_exprs = [
        expr(f"IF(min(nvl({name}, '')) < max(nvl({name}, '')), '{name}', NULL)")
        for name in FEED_CELLS
    ]
    first_valid_line_no = F.min(
        when(has_customer() & has_valid_weight(), col("line_no"))
    )
    return (
        marked.filter(col("kept_line_no").isNotNull())
        .groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("kept_line_no"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
            coalesce(first_valid_line_no > F.min("line_no"), lit(False)).alias(
                "valid_copy_lost"
            ),
        )
    )


def summarize_late_arrivals(
    feed: DataFrame, files: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Summarize, by shipment date, the delay in days until each shipment first arrived in one of ``files``."""
    file_arrivals = files.select(col("file_name").alias("source_file"), "arrived_at")
    shipments = (
        nullify_missing_values(feed)
        .select(
            *FEED_ORDER,
            "shipment_id",
            parse_date("shipment_date").alias("shipment_day"),
        )
        .dropna(subset=["shipment_id", "shipment_day"])
    )
    shipment_arrivals = join_lookup(
        shipments, file_arrivals, ["source_file"], "inner", spread_by=["line_no"]
    )
    delay_counts = (
        first_per_group(shipment_arrivals, ["shipment_id"], ["arrived_at", *FEED_ORDER])
        .groupBy(
            "shipment_day",
            datediff(col("arrived_at").cast("date"), "shipment_day").alias("delay"),
        )
        .count()
    )
    return (
        with_cumulative_counts(delay_counts, ["shipment_day"], "delay")
        .groupBy("shipment_day")
        .agg(
            F.sum("count").alias("shipments"),
            F.sum(
                when(col("delay") > late_after_days, col("count")).otherwise(0)
            ).alias("late_shipments"),
            exact_percentile("delay", 50).alias("median_delay"),
            exact_percentile("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
