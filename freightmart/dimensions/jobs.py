"""Idempotent jobs that write the dimension tables.

Master records rejected by the latest job are stored next to their dimension, in ``<dimension>_left_out``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from freightmart.concurrency import run_concurrently
from freightmart.dimensions import masters, static, versions
from freightmart.dimensions.kinds import CARRIER, Dimension
from freightmart.dimensions.lookups import find_facts_with_stale_keys
from freightmart.settings import DEFAULT_CALENDAR, Calendar
from freightmart.sources.scratch import scratch_scope, stage
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import write_table


def load_dimension(star: StarSchema, master_dir: str, kind: Dimension) -> DataFrame:
    """Insert an open-ended version for each new id in the full snapshot. Returns rejected records with reasons."""
    records = masters.scan_full_snapshot(star.spark, master_dir, kind)
    return _update(
        star, records, kind, versions.validate_full_snapshot, versions.add_versions
    )


def load_carrier_history(star: StarSchema, master_dir: str) -> DataFrame:
    """Insert the versions defined in the carrier history file. Returns rejected records with reasons."""
    records = masters.scan_carrier_history(star.spark, master_dir)
    return _update(
        star, records, CARRIER, versions.validate_history, versions.add_versions
    )


def apply_changes(star: StarSchema, master_dir: str, kind: Dimension) -> DataFrame:
    """Merge the change files into the dimension as SCD Type 2 versions. Returns rejected changes with reasons."""
    records = masters.scan_changes(star.spark, master_dir, kind)
    return _update(star, records, kind, versions.validate_changes, versions.apply_scd2)


def load_dim_currency(star: StarSchema, quotes: DataFrame | None = None) -> None:
    """Insert missing currencies from ``quotes`` (or the standard list if omitted), plus any found only in facts."""
    table = star["dim_currency"]
    known = (
        static.standard_currencies(star.spark)
        if quotes is None
        else static.quoted_currencies(quotes)
    )
    billed_only = static.billed_currencies(star["fact_shipment"].read()).join(
        known, "currency_code", "left_anti"
    )
    table.insert_missing(known.unionByName(billed_only), ["currency_code"])


def load_dim_date(
    star: StarSchema, calendar: Calendar, pad_names: bool = False
) -> None:
    """Insert the calendar dates that are missing from ``dim_date``."""
    star["dim_date"].insert_missing(
        static.build_dim_date(star.spark, calendar, pad_names), ["date_key"]
    )


def extend_dim_date(star: StarSchema, pad_names: bool = False) -> None:
    """Extend ``dim_date`` to cover the full date range of the stored facts."""
    if calendar := static.calendar_of_facts(star["fact_shipment"].read()):
        load_dim_date(star, calendar, pad_names)


def extend_calendar(star: StarSchema, last_day: date) -> None:
    """Insert missing dates from the earliest stored date through ``last_day``, so later shipments can be loaded."""
    calendar = static.stored_calendar(star["dim_date"].read()) or DEFAULT_CALENDAR
    load_dim_date(star, Calendar(calendar.first_day, last_day))


def rekey_facts(star: StarSchema) -> DataFrame:
    """Rekey facts to the dimension versions valid on their dates. Returns the old and new keys of updated rows."""
    table = star["fact_shipment"]
    rekeyed_facts = stage(find_facts_with_stale_keys(table.read(), *star.dimensions()))
    table.upsert(rekeyed_facts, ["shipment_id"])
    return rekeyed_facts.selectExpr(
        "shipment_id",
        "old_warehouse_key",
        "warehouse_key AS new_warehouse_key",
        "old_carrier_key",
        "carrier_key AS new_carrier_key",
    )


def _update(
    star: StarSchema,
    records: DataFrame,
    kind: Dimension,
    validate: Callable[[DataFrame, DataFrame, Dimension], DataFrame],
    merge: Callable[[DataFrame, DataFrame, Dimension], DataFrame],
) -> DataFrame:
    table = star[kind.table]
    existing = table.read()
    with scratch_scope(star.spark):
        validated = stage(validate(records, existing, kind))
        rejected, _ = run_concurrently(
            star.spark,
            lambda: write_table(
                versions.filter_rejected(validated), f"{table.location}_left_out"
            ),
            lambda: table.replace(
                merge(existing, versions.filter_accepted(validated), kind)
            ),
        )
    return rejected
