"""Commit a load's results so that it can be safely retried after a failure at any point.

The ledger is the commit log: a file is committed once it is listed in ``processed_files``, which is written last.
Facts from any other file are uncommitted and are deleted before the next load starts, as are the audit rows of an
incomplete attempt. Quarantine rows overwrite those from any earlier attempt for the same file.

A marker file next to the tables records either that a load is in progress or the fact table and ledger sizes after
the last load. If the sizes are unchanged, there are no uncommitted rows and the fact table scan is skipped.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from freightmart.concurrency import run_concurrently
from freightmart.facts import project_fact
from freightmart.functions.dates import timestamp_ntz_literal
from freightmart.operators.numbering import with_row_number
from freightmart.quality.jobs import store_quarantine
from freightmart.quality.rules import CLEAN, count_verdicts, fill_missing_file_counts
from freightmart.sources.scratch import stage
from freightmart.sources.star_schema import StarSchema

_LOAD_MARKER = "_last_load"
_IN_PROGRESS_PREFIX = "under way from run_id "


def delete_uncommitted_rows(star: StarSchema) -> None:
    """Delete facts whose ``source_file`` is null or not in the ledger, and the audit rows of an incomplete load."""
    marker = star.files.read_text(f"{star.location}/{_LOAD_MARKER}")
    if marker == _build_commit_marker(star):
        return
    committed_files = (
        star["processed_files"].read().select(col("file_name").alias("source_file"))
    )
    star["fact_shipment"].keep_groups(committed_files, spread_by=["shipment_id"])
    if marker.startswith(_IN_PROGRESS_PREFIX):
        audit_table = star["dq_run_summary"]
        attempted_runs = audit_table.read().filter(
            col("run_id") >= int(marker.removeprefix(_IN_PROGRESS_PREFIX))
        )
        uncommitted_runs = attempted_runs.join(
            committed_files, "source_file", "left_anti"
        ).select("run_id")
        audit_table.replace_groups(uncommitted_runs, None, spread_by=["source_file"])
    star.files.write_text(f"{star.location}/{_LOAD_MARKER}", _build_commit_marker(star))


def append_fact(star: StarSchema, rows: DataFrame) -> DataFrame:
    """Append the enriched rows whose verdict is clean, and return them as facts."""
    facts = project_fact(rows.filter(col("verdict") == CLEAN))
    star["fact_shipment"].append(facts)
    return facts


def prepare_audit(star: StarSchema, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Build one row of verdict counts per file, assigning ``run_id`` in file name order after the stored maximum."""
    counts = stage(fill_missing_file_counts(count_verdicts(rows, count("*")), files))
    max_run_id = star["dq_run_summary"].read().agg(F.max("run_id")).first()[0] or 0
    return with_row_number(counts, ["source_file"], "run_id").withColumn(
        "run_id", col("run_id") + max_run_id
    )


def record_dq_summary(star: StarSchema, audit: DataFrame, run_time: datetime) -> None:
    """Write the audit rows to ``dq_run_summary``, replacing any existing rows for the same files."""
    timestamped_audit = audit.withColumn(
        "run_timestamp", timestamp_ntz_literal(run_time)
    )
    star["dq_run_summary"].replace_groups(
        audit.select("source_file"), timestamped_audit, spread_by=["run_id"]
    )


def ledger_rows(counts: DataFrame, run_time: datetime) -> DataFrame:
    """Build ledger rows from ``(source_file, rows_loaded)``."""
    return counts.select(
        col("source_file").alias("file_name"),
        timestamp_ntz_literal(run_time).alias("processed_at"),
        col("rows_loaded").alias("row_count"),
    )


def record_processed(star: StarSchema, audit: DataFrame, run_time: datetime) -> None:
    """Commit the audited files by adding them to the ledger."""
    star["processed_files"].append(ledger_rows(audit, run_time))


def commit_files(
    star: StarSchema, rows: DataFrame, audit: DataFrame, run_time: datetime
) -> DataFrame:
    """Load the audited files from their enriched and tagged rows, and return the appended facts."""
    first_run_id = audit.agg(F.min("run_id")).first()[0]
    if first_run_id is None:
        return star["fact_shipment"].read().limit(0)
    star.files.write_text(
        f"{star.location}/{_LOAD_MARKER}", f"{_IN_PROGRESS_PREFIX}{first_run_id}"
    )
    facts, *_ = run_concurrently(
        star.spark,
        lambda: append_fact(star, rows),
        lambda: record_dq_summary(star, audit, run_time),
        lambda: store_quarantine(
            star, rows, audit.withColumnRenamed("source_file", "file_name"), run_time
        ),
    )
    record_processed(star, audit, run_time)
    star.files.write_text(f"{star.location}/{_LOAD_MARKER}", _build_commit_marker(star))
    return facts


def _build_commit_marker(star: StarSchema) -> str:
    return f"settled with facts of {star['fact_shipment'].size()} and a ledger of {star['processed_files'].size()}"
