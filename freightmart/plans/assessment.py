"""Validate feed rows for loading into the fact table."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from freightmart.dimensions.static import stored_calendar
from freightmart.facts import enrich
from freightmart.operators.codegen import split_generated_code, filter_without_pushdown
from freightmart.operators.notes import with_row_ids
from freightmart.quality.constraints import build_fact_checks, passes_checks
from freightmart.quality.rules import (
    CLEAN,
    filter_valid_rows,
    tag_duplicates,
    tag_row_level_verdicts,
)
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources import scratch
from freightmart.sources.star_schema import StarSchema

UNFIT = "unfit"

# The assessed feed holds both raw and parsed values. It is a load's largest write, so stronger compression pays off.
stage = partial(
    scratch.stage, compression="zstd", **{"parquet.compression.codec.zstd.level": 1}
)


def with_stored_calendar(settings: LoadSettings, star: StarSchema) -> LoadSettings:
    """Return settings whose calendar matches ``dim_date``, keeping the configured calendar if the table is empty."""
    return replace(
        settings, calendar=stored_calendar(star["dim_date"].read()) or settings.calendar
    )


def assess_rows(
    feed: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Return all rows enriched, with dimension keys and a verdict. Clean rows failing fact constraints become ``unfit``.

    The feed is read and staged once, with row IDs. Duplicate IDs are then detected from the staged key columns alone.
    """
    verdict = col("verdict")
    violates_constraints = (verdict == CLEAN) & ~passes_checks(
        build_fact_checks(settings.calendar)
    )
    rows = enrich(
        split_generated_code(tag_row_level_verdicts(feed, warehouses, carriers)),
        settings,
    )
    rows = rows.withColumn(
        "verdict", when(violates_constraints, UNFIT).otherwise(verdict)
    )
    rows = stage(
        with_row_ids(rows.drop("exchange_rate", "used_fallback", "surcharged_cost"))
    )
    return tag_duplicates(rows).drop("first_line_no")


def get_loadable_rows(
    feed: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> DataFrame:
    """Return only the rows that pass the row-level rules and fact constraints, enriched and with dimension keys."""
    rows = enrich(filter_valid_rows(feed, warehouses, carriers), settings)
    return filter_without_pushdown(
        rows, passes_checks(build_fact_checks(settings.calendar))
    )
