"""Views of the shipment feed: raw string records from incoming files, with their source file and line number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from freightmart.functions.cells import nullify_missing_values
from freightmart.operators.groups import first_per_group
from freightmart.operators.joins import join_lookup
from freightmart.schemas import FEED_ORDER


def filter_by_source_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Return the feed rows whose source file is listed in ``files.file_name``."""
    source_files = files.select(col("file_name").alias("source_file"))
    return join_lookup(
        feed, source_files, ["source_file"], "left_semi", spread_by=["line_no"]
    )


def get_latest_shipments(feed: DataFrame) -> DataFrame:
    """Return the latest record for each shipment in feed order, with missing values replaced by null."""
    shipments = nullify_missing_values(feed).filter(col("shipment_id").isNotNull())
    return first_per_group(
        shipments, ["shipment_id"], [desc(name) for name in FEED_ORDER]
    )
