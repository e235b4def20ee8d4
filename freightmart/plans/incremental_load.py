"""Daily incremental load: each new shipment file is loaded into the fact table exactly once.

Files are ordered by name. The first file with blocking violations stops the load, and earlier files are committed.
No per-file loop is needed: whether a file is the first to fail depends only on its rows, the existing IDs and
the IDs in earlier files, so all pending files are validated together and the minimum failing file name is taken.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from freightmart.concurrency import run_concurrently
from freightmart.functions.cells import parse_decimal
from freightmart.functions.text import string_array_literal
from freightmart.plans.assessment import UNFIT, assess_rows, with_stored_calendar
from freightmart.plans.commit import (
    commit_files,
    delete_uncommitted_rows,
    prepare_audit,
)
from freightmart.quality.constraints import (
    Check,
    check_primary_key,
    build_fact_checks,
    list_violations,
)
from freightmart.quality.files import (
    get_accepted_files,
    check_required_columns,
    is_shipment_file,
    get_pending_files,
)
from freightmart.quality.rules import CLEAN
from freightmart.schemas import FEED_ORDER, ROW_COUNTS, SHIPMENT_FEED
from freightmart.settings import DEFAULT_LOAD_SETTINGS, Calendar, LoadSettings
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.scratch import scratch_scope, stage_and_aggregate
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import write_table

FAULTS_TABLE = "load_faults"

_log = logging.getLogger(__name__)


class LoadStopped(Exception):
    """Raised when a file has violations that no row-level rule handles. Earlier files remain committed."""


@dataclass(frozen=True)
class LoadResult:
    """Result of an incremental load.

    ``facts`` holds the appended fact rows. ``files`` holds the outcome of every file in the folder, with audit
    counts for loaded files. ``faults`` lists the blocking violations in ``failed_file``; violations from the
    most recent failed load are also persisted to the ``load_faults`` table alongside the star schema.
    """

    facts: DataFrame
    files: DataFrame
    failed_file: str | None
    faults: DataFrame

    def raise_if_stopped(self) -> None:
        if self.failed_file is None:
            return
        summary = (
            self.faults.groupBy("column_name", "problem")
            .agg(F.count("*"), F.min("line_no"))
            .collect()
        )
        details = [
            f"{column} {problem} in {count} rows from record {line}"
            for column, problem, count, line in summary
        ]
        raise LoadStopped(f"{self.failed_file}: {'; '.join(sorted(details))}")


def run_load(
    landing_dir: str,
    star: StarSchema,
    run_time: datetime,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> LoadResult:
    """Load pending shipment files: validate, look up keys, compute costs, append, audit and mark as processed.

    Already processed files are not opened. A file missing a required column is rejected and stays pending. A file
    stops the load if any row has an unparseable weight or cost, or if a row passes the row-level rules but
    violates a fact table constraint or duplicates a loaded ID.
    """
    listing = list_folder(star.spark, landing_dir)
    pending_files = get_pending_files(
        listing, star["processed_files"].read(), settings.file_prefix
    )
    if pending_files.isEmpty():
        delete_uncommitted_rows(star)
        return _build_empty_load_result(listing, star, settings)
    with scratch_scope(star.spark) as scope:
        result = _load_pending(
            listing, pending_files, landing_dir, star, run_time, settings
        )
        for df in result.facts, result.files, result.faults:
            scope.keep(df)
    return result


def _load_pending(
    listing: DataFrame,
    pending_files: DataFrame,
    landing_dir: str,
    star: StarSchema,
    run_time: datetime,
    settings: LoadSettings,
) -> LoadResult:
    incoming, settings, _ = run_concurrently(
        star.spark,
        lambda: read_csv_files(
            pending_files, landing_dir, SHIPMENT_FEED, settings.required_columns
        ),
        lambda: with_stored_calendar(settings, star),
        lambda: delete_uncommitted_rows(star),
    )
    rows = assess_rows(incoming.records, *star.dimensions(), settings)
    (failed_file, violations), audit = run_concurrently(
        star.spark,
        lambda: _find_first_failed_file(rows, star, settings.calendar),
        lambda: prepare_audit(
            star, rows, get_accepted_files(incoming.headers, settings)
        ),
    )
    if failed_file is not None:
        rows, audit = (
            df.filter(col("source_file") < failed_file) for df in (rows, audit)
        )
    facts = commit_files(star, rows, audit, run_time)
    return LoadResult(
        facts,
        _build_file_outcomes(listing, incoming.headers, audit, failed_file, settings),
        failed_file,
        violations,
    )


def _build_empty_load_result(
    listing: DataFrame, star: StarSchema, settings: LoadSettings
) -> LoadResult:
    facts, audit = (
        star[name].read().limit(0) for name in ("fact_shipment", "dq_run_summary")
    )
    headers = listing.limit(0).withColumn("columns", string_array_literal([]))
    return LoadResult(
        facts,
        _build_file_outcomes(listing, headers, audit, None, settings),
        None,
        _empty_violations(star),
    )


def _find_first_failed_file(
    rows: DataFrame, star: StarSchema, calendar: Calendar
) -> tuple[str | None, DataFrame]:
    """Return the first file with blocking violations (or None) and its violations, persisting any that are found."""
    violations = _find_blocking_violations(rows, star["fact_shipment"].read(), calendar)
    violations, failed_file = stage_and_aggregate(violations, F.min("source_file"))
    if failed_file is None:
        return None, _empty_violations(star)
    location = f"{star.location}/{FAULTS_TABLE}"
    _log.warning(
        "The load stops before %s; its faults are in %s", failed_file, location
    )
    violations = violations.filter(col("source_file") == failed_file)
    write_table(violations, location)
    return failed_file, violations


def _empty_violations(star: StarSchema) -> DataFrame:
    schema = "source_file string, line_no long, column_name string, problem string, raw_value string"
    return star.spark.createDataFrame([], schema)


def _find_blocking_violations(
    rows: DataFrame, existing_facts: DataFrame, calendar: Calendar
) -> DataFrame:
    verdict = col("verdict")
    numeric_checks = [
        Check(
            column,
            col(column).isNotNull() & parse_decimal(column).isNull(),
            lit("unreadable"),
        )
        for column in ("weight_kg", "shipping_cost")
    ]
    pk_violations = check_primary_key(rows.filter(verdict == CLEAN), existing_facts)
    return (
        list_violations(rows.filter(verdict == UNFIT), build_fact_checks(calendar))
        .union(
            list_violations(rows.filter(~verdict.isin(CLEAN, UNFIT)), numeric_checks)
        )
        .union(
            pk_violations.select(
                *FEED_ORDER, lit("shipment_id"), "violation", "shipment_id"
            )
        )
    )


def _build_file_outcomes(
    listing: DataFrame,
    headers: DataFrame,
    audit: DataFrame,
    failed_file: str | None,
    settings: LoadSettings,
) -> DataFrame:
    headers = check_required_columns(headers, settings.required_columns)
    failed_file_lit = lit(failed_file)
    outcome = (
        when(~is_shipment_file(settings.file_prefix), "ignored")
        .when(col("is_accepted").isNull(), "skipped")
        .when(~col("is_accepted"), "rejected")
        .when(col("file_name") > failed_file_lit, "not_reached")
        .when(col("file_name") == failed_file_lit, "failed")
        .otherwise("loaded")
    )
    return (
        listing.join(headers, "file_name", "left")
        .join(audit.withColumnRenamed("source_file", "file_name"), "file_name", "left")
        .select(
            "file_name",
            outcome.alias("outcome"),
            "missing_columns",
            "run_id",
            *ROW_COUNTS,
        )
    )
