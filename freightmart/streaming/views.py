"""Materialized views maintained by streaming queries.

No watermarks are used, because late records must always be counted. Every job is an aggregation that is
independent of arrival order, so Spark can partially aggregate hot keys before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.lookups import star_join
from freightmart.dimensions.masters import get_valid_records
from freightmart.dimensions.versions import build_history_from_snapshots
from freightmart.feed import filter_by_source_files
from freightmart.functions.cells import parse_date, is_exception, nullify_missing_values
from freightmart.functions.dates import month_start
from freightmart.operators.joins import join_lookup, prune_by_key_range
from freightmart.quality.files import get_accepted_files, split_headers
from freightmart.quality.rules import DEDUP_KEY, count_verdicts, deduplicate_verdicts
from freightmart.reports.totals import aggregate_facts
from freightmart.schemas import FEED_ORDER, ROW_COUNTS
from freightmart.sources.dataset import read_table
from freightmart.sources.stored_table import write_table
from freightmart.streaming.batch_log import BatchLog, merge_latest_by
from freightmart.streaming.runner import start_stream

_COUNTS_SCHEMA = (
    f"source_file string, {', '.join(f'{name} long' for name in ROW_COUNTS)}"
)
_STATUS_SCHEMA = """
    shipment_id string, reports long, first_status string, latest_status string, latest_file string,
    exception_flag boolean
"""


def get_dq_counts_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the ``counts`` table written by ``start_dq_summary``."""
    return BatchLog(
        spark,
        f"{output_dir}/counts",
        StructType.fromDDL(_COUNTS_SCHEMA),
        merge_latest_by(["source_file"]),
    )


def get_status_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the ``status`` table written by ``start_latest_status``."""
    return BatchLog(
        spark,
        f"{output_dir}/status",
        StructType.fromDDL(_STATUS_SCHEMA),
        merge_latest_by(["shipment_id"]),
    )


def start_dq_summary(
    feed: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-file data quality counts in the ``counts`` table. Records may arrive out of order.

    A record with a lower line number can supersede one that was already counted. The ``first_copies`` table therefore
    stores the verdict per file and shipment ID, and counts for the files affected by a batch are recomputed from it.
    """
    spark = feed.sparkSession

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        def filter_affected_files(log_df: DataFrame) -> DataFrame:
            pruned_df = prune_by_key_range(log_df, updates_df, "source_file")
            files = updates_df.select("source_file").distinct()
            return join_lookup(
                pruned_df,
                files,
                ["source_file"],
                "left_semi",
                spread_by=["shipment_id"],
            )

        verdicts_log = BatchLog(
            spark,
            f"{output_dir}/first_copies",
            updates_df.schema,
            merge_latest_by(DEDUP_KEY),
        )
        verdicts_log.add(updates_df, batch_id)
        get_dq_counts_log(spark, output_dir).add(
            count_verdicts(verdicts_log.read(filter_affected_files), F.sum("copies")),
            batch_id,
        )

    return start_stream(
        deduplicate_verdicts(feed, warehouses, carriers),
        "update",
        output_dir,
        write_batch,
        interval,
    )


def start_warehouse_monthly_cost(
    facts: DataFrame,
    warehouses: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain totals per warehouse and month in the ``report`` table. Late facts update the month they belong to."""
    totals = aggregate_facts(
        star_join(facts, warehouses, WAREHOUSE),
        "warehouse_name",
        month_start().alias("month"),
    )

    def write_batch(report_df: DataFrame, _: int) -> None:
        write_table(report_df, f"{output_dir}/report")

    return start_stream(totals, "complete", output_dir, write_batch, interval)


def start_latest_status(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each shipment's first and latest status in the ``status`` table, by feed order, not arrival order."""
    status_event = struct(*FEED_ORDER, "status")
    statuses = (
        nullify_missing_values(feed)
        .dropna(subset=["shipment_id", "status"])
        .groupBy("shipment_id")
        .agg(
            count("*").alias("reports"),
            F.min(status_event)["status"].alias("first_status"),
            F.max(status_event)["status"].alias("latest_status"),
            F.max(status_event)["source_file"].alias("latest_file"),
        )
        .withColumn("exception_flag", is_exception("latest_status"))
    )
    return start_stream(
        statuses,
        "update",
        output_dir,
        get_status_log(feed.sparkSession, output_dir).add,
        interval,
    )


def start_exception_alerts(
    feed: DataFrame,
    data_dir: str,
    output_dir: str,
    window_days: int = 7,
    min_rows: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``alerts`` table of sliding windows in which a warehouse's exception rate is at least 50%.

    Windows slide by one day. Late rows are counted and can retract an alert. Only rows from files accepted in the
    dataset's ``landing_files`` are used. That table is reloaded for every batch and must list a file by the time
    its rows arrive. Alerts are derived from the daily counts in the ``days`` table.
    """
    spark = feed.sparkSession
    sum_exprs = [F.sum(name).alias(name) for name in ("window_rows", "exception_count")]
    is_alert = (col("window_rows") >= min_rows) & (
        col("exception_count") * 2 >= col("window_rows")
    )

    def aggregate_daily(counts: DataFrame) -> DataFrame:
        return counts.groupBy("warehouse", "day").agg(*sum_exprs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = get_accepted_files(
            split_headers(read_table(spark, data_dir, "landing_files"))
        )
        counts = aggregate_daily(
            filter_by_source_files(batch_df, files)
            .dropna()
            .withColumn("window_rows", lit(1))
        )
        daily_log = BatchLog(
            spark, f"{output_dir}/days", counts.schema, aggregate_daily
        )
        daily_log.add(counts, batch_id)
        window_starts = sequence(date_sub("day", window_days - 1), "day")
        windows = daily_log.read().withColumn(
            "window_first_day", explode(window_starts)
        )
        window_end = date_add("window_first_day", window_days - 1).alias(
            "window_last_day"
        )
        alerts = (
            windows.groupBy("warehouse", "window_first_day", window_end)
            .agg(*sum_exprs)
            .filter(is_alert)
        )
        write_table(alerts, f"{output_dir}/alerts")

    columns = (
        "warehouse",
        parse_date("shipment_date").alias("day"),
        is_exception().cast("int").alias("exception_count"),
    )
    return start_stream(
        nullify_missing_values(feed).select(*FEED_ORDER, *columns),
        "append",
        output_dir,
        write_batch,
        interval,
    )


def start_carrier_versions(
    master: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain carrier version history in the ``history`` table. Backdated records are inserted by effective date."""
    snapshots = (
        get_valid_records(master, CARRIER)
        .groupBy(CARRIER.id, "valid_from")
        .agg(max_by(struct(*CARRIER.tracked), struct(*FEED_ORDER)).alias("state"))
        .select(CARRIER.id, "valid_from", "state.*")
    )

    def write_batch(all_snapshots: DataFrame, _: int) -> None:
        write_table(
            build_history_from_snapshots(all_snapshots, CARRIER),
            f"{output_dir}/history",
        )

    return start_stream(snapshots, "complete", output_dir, write_batch, interval)
