"""Load files with dates beyond the end of the date dimension."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from freightmart.dimensions.jobs import extend_calendar
from freightmart.plans.incremental_load import LoadResult, run_load
from freightmart.settings import DEFAULT_LOAD_SETTINGS, LoadSettings
from freightmart.sources.star_schema import StarSchema


def load_with_extension(
    landing_dir: str,
    star: StarSchema,
    run_time: datetime,
    end_date: date,
    settings: LoadSettings = DEFAULT_LOAD_SETTINGS,
) -> tuple[LoadResult, LoadResult]:
    """Load as far as ``dim_date`` allows, extend it through ``end_date``, then load the remaining files."""
    first_run = run_load(landing_dir, star, run_time, settings)
    extend_calendar(star, end_date)
    return first_run, run_load(landing_dir, star, run_time, settings)


def summarize_file_loads(star: StarSchema, runs: Sequence[LoadResult]) -> DataFrame:
    """Summarize each accepted file pending in any run: the run that loaded it, its failure count and its fact stats."""
    outcomes = (
        run.files.withColumn("run", lit(run_number))
        for run_number, run in enumerate(runs, 1)
    )
    outcome = col("outcome")
    files = (
        reduce(DataFrame.union, outcomes)
        .filter(outcome.isin("loaded", "failed", "not_reached"))
        .groupBy("file_name")
        .agg(
            F.min(when(outcome == "loaded", col("run"))).alias("loaded_in_run"),
            count_if(outcome == "failed").cast("int").alias("runs_stopped"),
        )
    )
    facts_by_file = (
        star["fact_shipment"].read().groupBy(col("source_file").alias("file_name"))
    )
    fact_stats = facts_by_file.agg(
        count("*").alias("fact_rows"), F.max("date_key").alias("last_day")
    )
    return files.join(fact_stats, "file_name", "left").fillna({"fact_rows": 0})
