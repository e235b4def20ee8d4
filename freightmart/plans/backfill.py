"""Backfill a fact table from a full archive of files in one batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freightmart.facts import project_fact
from freightmart.feed import filter_by_source_files
from freightmart.operators.groups import mark_repeats
from freightmart.operators.key_filter import find_duplicate_candidates
from freightmart.operators.notes import ROW_ID, attach_annotations
from freightmart.plans.assessment import assess_rows
from freightmart.quality.files import get_accepted_files
from freightmart.quality.rules import CLEAN
from freightmart.schemas import FACT_SHIPMENT
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources.star_schema import BY_MONTH
from freightmart.sources.stored_table import StoredTable


def backfill_facts(
    headers: DataFrame,
    feed: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    location: str,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Overwrite the table at ``location`` with the facts from all accepted files, and return the stored rows.

    No ledger is used and bad data never fails the job: invalid rows are dropped, and a shipment ID found in several
    files is kept from the first. The few duplicates are identified from the key columns alone.
    """
    rows = assess_rows(
        filter_by_source_files(feed, get_accepted_files(headers, settings)),
        warehouses,
        carriers,
        settings,
    )
    rows = rows.filter(col("verdict") == CLEAN)
    candidates = find_duplicate_candidates(
        rows.select("shipment_id", "source_file", ROW_ID), ["shipment_id"]
    )
    candidates = mark_repeats(
        candidates,
        ["shipment_id"],
        F.min("source_file").alias("first_file"),
        spread_by=["source_file"],
    )
    duplicates = candidates.filter("first_file <> source_file").withColumn(
        "lost", lit(1)
    )
    facts = project_fact(
        attach_annotations(rows, duplicates, "lost").filter("lost IS NULL")
    )
    return StoredTable(feed.sparkSession, location, FACT_SHIPMENT, BY_MONTH).replace(
        facts
    )
