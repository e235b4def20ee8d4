"""Streaming load that validates incoming shipment files, looks up dimension keys and computes costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from freightmart.facts import project_fact
from freightmart.operators.joins import join_lookup
from freightmart.plans.assessment import assess_rows
from freightmart.quality.files import get_accepted_files, split_headers
from freightmart.quality.rules import CLEAN
from freightmart.schemas import FACT_SHIPMENT, FEED_CELLS, FEED_ORDER
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources.dataset import read_tables
from freightmart.streaming.batch_log import BatchLog
from freightmart.streaming.runner import start_stream


def get_facts_log(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the ``facts`` table written by ``start_shipment_load``."""
    return BatchLog(spark, f"{output_dir}/facts", FACT_SHIPMENT)


def start_shipment_load(
    feed: DataFrame,
    data_dir: str,
    output_dir: str,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows from a feed stream to the ``facts`` table and rejected rows to ``set_aside``.

    All rows of a file must arrive in one batch, and the file must already be listed in the dataset's ``landing_files``.
    That table and both dimensions are reloaded for every batch. ``facts`` is a staging table: processed files are
    not tracked, and the same shipment ID may appear in more than one file.
    """
    spark = feed.sparkSession
    facts_log = get_facts_log(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing, warehouses, carriers = read_tables(
            spark, data_dir, "landing_files", "dim_warehouse", "dim_carrier"
        )
        accepted_files = get_accepted_files(split_headers(landing), settings)
        accepted_files = accepted_files.selectExpr(
            "file_name AS source_file", "true AS accepted"
        )
        df = join_lookup(
            batch_df, accepted_files, ["source_file"], "left", spread_by=["line_no"]
        )
        reason = when(col("accepted"), col("verdict")).otherwise("file_not_accepted")
        df = assess_rows(df, warehouses, carriers, settings).withColumn(
            "reason", reason
        )

        is_clean = col("reason") == CLEAN
        rejected_df = df.filter(~is_clean).select(*FEED_ORDER, *FEED_CELLS, "reason")
        facts_log.add(project_fact(df.filter(is_clean)), batch_id)
        BatchLog(spark, f"{output_dir}/set_aside", rejected_df.schema).add(
            rejected_df, batch_id
        )

    return start_stream(feed, "append", output_dir, write_batch, interval)
