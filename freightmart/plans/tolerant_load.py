"""Error-tolerant load: invalid rows go to a reject table with their reason instead of failing the load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from freightmart.concurrency import run_concurrently
from freightmart.feed import filter_by_source_files
from freightmart.operators.notes import ROW_ID, attach_annotations
from freightmart.plans.assessment import assess_rows, with_stored_calendar
from freightmart.plans.commit import (
    commit_files,
    delete_uncommitted_rows,
    prepare_audit,
)
from freightmart.quality import rules
from freightmart.quality.constraints import check_primary_key
from freightmart.quality.files import get_accepted_files, skip_processed
from freightmart.schemas import FEED_CELLS, FEED_ORDER
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources.scratch import stage
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import StoredTable

REJECTED_ROWS_TABLE = "shipment_set_aside"


def run_tolerant_load(
    headers: DataFrame,
    feed: DataFrame,
    star: StarSchema,
    run_time: datetime,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Load all pending accepted files, and return each of their rows with its ``outcome``.

    On an ID conflict, an existing fact takes precedence, then the first new row in feed order. Rows that are not
    loaded are written to the ``shipment_set_aside`` table alongside the star schema. Constraint violations and
    ID conflicts are counted as rejected in the audit rows.
    """
    delete_uncommitted_rows(star)
    pending_files = skip_processed(
        get_accepted_files(headers, settings), star["processed_files"].read()
    )
    rows = assess_rows(
        filter_by_source_files(feed, pending_files),
        *star.dimensions(),
        with_stored_calendar(settings, star),
    )

    verdict = col("verdict")
    pk_violations = check_primary_key(
        rows.filter(verdict == rules.CLEAN), star["fact_shipment"].read(), [ROW_ID]
    )
    rows = attach_annotations(rows, pk_violations.withColumn("taken", lit(1)), "taken")
    rows = rows.withColumn(
        "verdict", when(col("taken").isNotNull(), "id_taken").otherwise(verdict)
    )

    outcome = (
        when(verdict == rules.CLEAN, "loaded")
        .when(verdict == rules.UNKNOWN_MASTER, "quarantined")
        .when(verdict.isin(rules.MISSING_CUSTOMER, rules.BAD_WEIGHT), "rejected")
        .otherwise(verdict)
    )
    outcomes = rows.select(*FEED_ORDER, *FEED_CELLS, outcome.alias("outcome"))
    reject_table = StoredTable(
        star.spark, f"{star.location}/{REJECTED_ROWS_TABLE}", outcomes.schema
    ).create()
    source_files = pending_files.select(col("file_name").alias("source_file"))
    audit, _ = run_concurrently(
        star.spark,
        lambda: prepare_audit(star, rows, pending_files),
        lambda: reject_table.replace_groups(
            source_files,
            outcomes.filter(col("outcome") != "loaded"),
            spread_by=["line_no"],
        ),
    )
    commit_files(star, rows, audit, run_time)
    return outcomes
