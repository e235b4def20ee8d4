"""Changing facts that are already stored."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from freightmart.facts import project_fact
from freightmart.feed import filter_by_source_files
from freightmart.operators.groups import first_per_group, mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.operators.key_filter import join_prefiltered, find_duplicate_candidates
from freightmart.operators.notes import ROW_ID, attach_annotations
from freightmart.plans.assessment import (
    assess_rows,
    get_loadable_rows,
    with_stored_calendar,
)
from freightmart.plans.commit import ledger_rows
from freightmart.quality.files import get_accepted_files
from freightmart.quality.rules import CLEAN, fill_missing_file_counts
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources.scratch import stage
from freightmart.sources.star_schema import StarSchema

# Fact columns compared during a reload, keyed by their names in the change report.
_COMPARED_COLUMNS = {
    "weight_kg": "weight_kg",
    "cost_local": "freight_cost_local",
    "exception_flag": "exception_flag",
}


def upsert_corrections(
    headers: DataFrame,
    feed: DataFrame,
    star: StarSchema,
    run_time: datetime,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Upsert each shipment's last valid row from the accepted files into the fact table.

    Returns the merged table with a ``merge_action`` of inserted, updated or kept. Files missing from the ledger are
    added to it first, so that no load deletes their facts as uncommitted. If the job is interrupted, rerun it.
    """
    fact_table = star["fact_shipment"]
    ledger = star["processed_files"]
    files = get_accepted_files(headers, settings)
    existing_keys = fact_table.read().select("shipment_id", "source_file")
    rows = assess_rows(
        filter_by_source_files(feed, files),
        *star.dimensions(),
        with_stored_calendar(settings, star),
    )
    upserts = project_fact(_deduplicate_shipments(rows.filter(col("verdict") == CLEAN)))

    # After the upsert, a fact's source file implies inserted or kept, except for existing facts in ``action_overrides``.
    source_files = files.select(
        col("file_name").alias("source_file"), lit(True).alias("in_feed")
    )
    action_overrides = stage(
        join_lookup(
            existing_keys,
            source_files,
            ["source_file"],
            "left",
            spread_by=["shipment_id"],
        )
        .join(
            upserts.select("shipment_id", lit("updated").alias("merge_action")),
            "shipment_id",
            "left",
        )
        .filter("in_feed OR merge_action IS NOT NULL")
        .fillna({"merge_action": "kept"})
    )
    fact_sources = (
        action_overrides.filter("merge_action = 'kept'")
        .select("source_file")
        .union(upserts.select("source_file"))
    )
    ledger.insert_missing(
        ledger_rows(_count_facts_per_file(fact_sources, files), run_time), ["file_name"]
    )
    fact_table.upsert(
        upserts,
        ["shipment_id"],
        replaced=action_overrides.filter("merge_action = 'updated'"),
    )

    default_action = when(col("in_feed"), "inserted").otherwise("kept")
    return (
        join_lookup(
            fact_table.read(),
            source_files,
            ["source_file"],
            "left",
            spread_by=["shipment_id"],
        )
        .transform(
            join_prefiltered,
            action_overrides.select("shipment_id", "merge_action").distinct(),
            ["shipment_id"],
            "left",
        )
        .withColumn("merge_action", coalesce("merge_action", default_action))
        .drop("in_feed")
    )


def reload_files(
    headers: DataFrame,
    feed: DataFrame,
    star: StarSchema,
    run_time: datetime,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Replace the facts of accepted files that are already in the ledger, and return the changes.

    Shipment IDs loaded from other files are left untouched. Among the reloaded files, an ID keeps its current source
    file if still present there, and otherwise uses the first. Rerun to recover from a failure between the two writes.
    """
    fact_table = star["fact_shipment"]
    ledger = star["processed_files"]
    files = stage(
        get_accepted_files(headers, settings)
        .join(ledger.read(), "file_name", "left_semi")
        .select("file_name")
    )
    source_files = files.toDF("source_file")
    old_facts, other_facts = (
        join_lookup(
            fact_table.read(),
            source_files,
            ["source_file"],
            how,
            spread_by=["shipment_id"],
        )
        for how in ("left_semi", "left_anti")
    )
    rows = get_loadable_rows(
        filter_by_source_files(feed, files),
        *star.dimensions(),
        with_stored_calendar(settings, star),
    )
    existing_keys = old_facts.select(
        "shipment_id", "source_file", lit(True).alias("is_home")
    )
    candidates = project_fact(rows).join(
        existing_keys, ["shipment_id", "source_file"], "left"
    )
    deduplicated = first_per_group(
        candidates, ["shipment_id"], [col("is_home").isNull(), "source_file"]
    )
    new_facts = stage(deduplicated.join(other_facts, "shipment_id", "left_anti"))
    changes = stage(_diff_facts(old_facts, new_facts))

    fact_table.replace_groups(source_files, new_facts, spread_by=["shipment_id"])
    ledger.upsert(
        ledger_rows(_count_facts_per_file(new_facts, files), run_time), ["file_name"]
    )
    return changes


def _deduplicate_shipments(rows: DataFrame) -> DataFrame:
    """Keep each shipment's assessed row from the last file containing it. Duplicates are found from key columns alone."""
    candidates = find_duplicate_candidates(
        rows.select("shipment_id", "source_file", ROW_ID), ["shipment_id"]
    )
    last_occurrence = F.max(struct("source_file", ROW_ID)).alias("last")
    candidates = mark_repeats(
        candidates, ["shipment_id"], last_occurrence, spread_by=["source_file"]
    )
    duplicates = candidates.filter(col("last")[ROW_ID] != col(ROW_ID)).withColumn(
        "lost", lit(1)
    )
    return attach_annotations(rows, duplicates, "lost").filter("lost IS NULL")


def _count_facts_per_file(facts: DataFrame, files: DataFrame) -> DataFrame:
    return fill_missing_file_counts(
        facts.groupBy("source_file").agg(count("*").alias("rows_loaded")), files
    )


def _diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    join_keys = ["source_file", "shipment_id"]
    values = struct(*_COMPARED_COLUMNS.values())
    old, new = col("old"), col("new")
    return (
        old_facts.select(*join_keys, values.alias("old"))
        .join(new_facts.select(*join_keys, values.alias("new")), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            *(
                col(f"{side}.{column}").alias(f"{side}_{label}")
                for label, column in _COMPARED_COLUMNS.items()
                for side in ("old", "new")
            ),
        )
    )
