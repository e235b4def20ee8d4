"""Star schema maintenance: catalog migration, load rollback and small-file compaction."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from freightmart.concurrency import run_concurrently
from freightmart.functions.dates import timestamp_ntz_literal, month_start
from freightmart.operators.joins import join_null_safe
from freightmart.operators.numbering import with_row_number
from freightmart.schemas import STAR_TABLES
from freightmart.sources.filesystem import escape_glob
from freightmart.sources.scratch import scratch_scope, stage
from freightmart.sources.star_schema import StarSchema, create_star_schema
from freightmart.sources.stored_table import StoredTable, in_partitions

# Tables populated by a load, each mapped to the column used to distribute one source file's rows across tasks.
_LOAD_TABLE_COLUMNS = {
    "fact_shipment": "shipment_id",
    "dq_run_summary": "run_id",
    "shipment_quarantine": "raw_row",
}


def migrate_to_catalog(
    sources: Mapping[str, DataFrame], namespace: str, location: str
) -> StarSchema:
    """Create the star schema in the catalog and overwrite its tables with the source DataFrames of the same names."""
    spark = next(iter(sources.values())).sparkSession
    star = create_star_schema(spark, location, namespace)
    run_concurrently(
        spark, *(partial(star[name].replace, df) for name, df in sources.items())
    )
    return star


def build_table_inventory(star: StarSchema, table_names: Iterable[str]) -> DataFrame:
    """Return catalog and direct Parquet row counts plus control totals per table, by month for the fact table."""

    def summarize_table(name: str) -> DataFrame:
        schema = STAR_TABLES[name]
        month_cols = [month_start().alias("month")] if name == "fact_shipment" else []
        null_count = sum(col(field.name).isNull().cast("long") for field in schema)
        char_count = sum(
            zeroifnull(length(field.name))
            for field in schema
            if field.dataType == StringType()
        )
        catalog_df = star.spark.table(star.sql_name(name)).select(
            *month_cols, lit(True).alias("by_sql"), null_count, char_count
        )
        parquet_df = star.spark.read.schema(schema).parquet(
            escape_glob(star[name].location)
        )
        rows = catalog_df.union(
            parquet_df.select(*month_cols, lit(False), lit(0), lit(0))
        )
        return (
            rows.toDF(*rows.columns[:-2], "nulls", "characters")
            .groupBy(*rows.columns[:-3])
            .agg(
                lit(name).alias("table_name"),
                count_if("by_sql").alias("sql_rows"),
                count_if(~col("by_sql")).alias("file_rows"),
                zeroifnull(F.sum("nulls")).alias("null_values"),
                zeroifnull(F.sum("characters")).alias("text_characters"),
            )
            .withColumn("month", col("month") if month_cols else lit(None).cast("date"))
            .select(
                "table_name",
                "month",
                "sql_rows",
                "file_rows",
                "null_values",
                "text_characters",
            )
        )

    return reduce(DataFrame.union, map(summarize_table, table_names))


def roll_back_loads(star: StarSchema, since: datetime) -> DataFrame:
    """Roll back all files processed at or after ``since``, making them pending again.

    Returns a summary for each file in the ledger. Ledger rows are deleted last, so an interrupted rollback
    can be retried.
    """
    spark = star.spark
    ledger = star["processed_files"]
    should_roll_back = coalesce(
        col("processed_at") >= timestamp_ntz_literal(since), lit(False)
    )

    def aggregate_by_file(table_name: str, **aggregations: str) -> DataFrame:
        grouped = star[table_name].read().groupBy(col("source_file").alias("file_name"))
        return grouped.agg(
            *(F.expr(expr).alias(name) for name, expr in aggregations.items())
        )

    file_totals = (
        aggregate_by_file(
            "fact_shipment",
            facts_removed="count(*)",
            cost_removed_usd="sum(freight_cost_usd)",
        ),
        aggregate_by_file("dq_run_summary", audit_rows_removed="count(*)"),
        aggregate_by_file("shipment_quarantine", quarantine_rows_removed="count(*)"),
    )
    files = ledger.read().select("file_name", should_roll_back.alias("is_undone"))
    files = stage(
        reduce(
            lambda left, right: left.join(right, "file_name", "left"),
            file_totals,
            files,
        )
    )
    rollback_files = files.filter("is_undone").select(
        col("file_name").alias("source_file")
    )
    delete_tasks = [
        partial(star[name].replace_groups, rollback_files, None, spread_by=[column])
        for name, column in _LOAD_TABLE_COLUMNS.items()
    ]
    run_concurrently(spark, *delete_tasks)
    ledger.rewrite(
        lambda df: df.filter(should_roll_back), lambda df: df.filter(~should_roll_back)
    )

    count_cols = "facts_removed", "audit_rows_removed", "quarantine_rows_removed"
    return files.join(
        aggregate_by_file("fact_shipment", facts_left="count(*)"), "file_name", "left"
    ).select(
        "file_name",
        "is_undone",
        *(
            zeroifnull(when(col("is_undone"), col(name))).alias(name)
            for name in count_cols
        ),
        zeroifnull("facts_left").alias("facts_left"),
        when(col("is_undone"), col("cost_removed_usd")).alias("cost_removed_usd"),
    )


def compact_facts(table: StoredTable, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact monthly partitions that have more files than needed or a file over the row limit. Data is unchanged.

    Returns each month's file count before and after, with row count and total cost as control totals.
    """
    month_col = table.partitioning.column
    stats_before = stage(_get_file_stats_by_month(table))
    months_to_compact = {
        row.month
        for row in stats_before.collect()
        if row.files > math.ceil(row.fact_rows / max_rows_per_file)
        or row.largest > max_rows_per_file
    }
    if months_to_compact:
        with scratch_scope(stats_before.sparkSession):
            rows = table.read(with_partition=True).filter(
                in_partitions(col(month_col), months_to_compact)
            )
            rows = with_row_number(rows, [month_col, "shipment_id"], "place")
            month_offsets = broadcast(
                rows.groupBy(month_col).agg(F.min("place").alias("start"))
            )
            # Repartition by file-sized chunks of consecutive rows so that large months are written in parallel.
            file_no = F.expr(f"(place - start) DIV {max_rows_per_file}")
            repartitioned = join_null_safe(
                rows, month_offsets, [month_col], "inner"
            ).repartition(month_col, file_no)
            table.replace_partitions(
                repartitioned.sortWithinPartitions(month_col, "place"),
                maxRecordsPerFile=max_rows_per_file,
            )
    stats_after = _get_file_stats_by_month(table).withColumnRenamed(
        "files", "files_after"
    )
    comparison = join_null_safe(
        stats_after,
        stats_before.selectExpr("month", "files AS files_before"),
        ["month"],
        "inner",
    )
    return comparison.select(
        "month", "files_before", "files_after", "fact_rows", "total_freight_cost_usd"
    )


def _get_file_stats_by_month(table: StoredTable) -> DataFrame:
    return (
        table.read(with_partition=True)
        .groupBy(col(table.partitioning.column).alias("month"), "_metadata.file_path")
        .agg(count("*").alias("rows"), F.sum("freight_cost_usd").alias("cost"))
        .groupBy("month")
        .agg(
            count("*").alias("files"),
            F.max("rows").alias("largest"),
            F.sum("rows").alias("fact_rows"),
            F.sum("cost").cast("decimal(22,2)").alias("total_freight_cost_usd"),
        )
    )
