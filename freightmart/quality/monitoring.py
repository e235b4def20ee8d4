"""Reconciliation checks and data quality alerts over the load history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from freightmart.functions.ratios import ratio
from freightmart.operators.joins import join_lookup
from freightmart.schemas import ROW_COUNTS
from freightmart.sources.scratch import stage


def compute_ledger_totals(
    ledger: DataFrame, facts: DataFrame, previous_ledger: DataFrame
) -> DataFrame:
    """Return each ledger file's row count, fact count, total weight and whether it is new since ``previous_ledger``."""
    fact_totals = facts.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("fact_rows"),
        F.sum("weight_kg").cast("decimal(22,2)").alias("total_weight_kg"),
    )
    return (
        ledger.join(
            previous_ledger.select("file_name", lit(False).alias("is_new")),
            "file_name",
            "left",
        )
        .join(fact_totals, "file_name", "left")
        .fillna({"is_new": True, "fact_rows": 0})
        .select(
            "file_name",
            "is_new",
            col("row_count").alias("ledger_rows"),
            "fact_rows",
            "total_weight_kg",
        )
    )


def reconcile_ledger(
    ledger: DataFrame, audit: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile the ledger row, latest audit row and fact count of every file found in any of the three tables."""
    rows_read, *outcome_counts = (col(name).cast("long") for name in ROW_COUNTS)
    audit_entry = struct(
        "run_id",
        "rows_loaded",
        coalesce(rows_read == sum(outcome_counts), lit(False)).alias("is_balanced"),
    )
    file_name = col("source_file").alias("file_name")
    file_stats = (
        ledger.select("file_name", "row_count", lit(True).alias("is_ledgered"))
        .unionByName(
            audit.select(file_name, audit_entry.alias("entry")),
            allowMissingColumns=True,
        )
        .unionByName(facts.groupBy(file_name).count(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max("row_count").cast("long").alias("ledger_rows"),
            count("entry").alias("audit_entries"),
            F.max("entry")["rows_loaded"].cast("long").alias("audit_rows"),
            coalesce(F.sum("count"), lit(0)).alias("fact_rows"),
            F.max("is_ledgered").isNotNull().alias("is_ledgered"),
            F.max("entry")["is_balanced"].alias("is_balanced"),
        )
    )
    fact_rows = col("fact_rows")
    counts_match = fact_rows.eqNullSafe(col("ledger_rows")) & fact_rows.eqNullSafe(
        col("audit_rows")
    )
    finding = (
        when(~col("is_ledgered"), "unledgered")
        .when(col("audit_entries") == 0, "no_audit")
        .when(~counts_match, "count_differs")
        .when(col("audit_entries") > 1, "audited_twice")
        .when(~col("is_balanced"), "unbalanced")
        .otherwise("ok")
    )
    return file_stats.withColumn("finding", finding).drop("is_ledgered", "is_balanced")


def dq_rate_alerts(
    audit: DataFrame, baseline_days: int = 28, alert_factor: int = 3
) -> DataFrame:
    """Compare each load's rate of rejected and quarantined rows with the rate over the preceding ``baseline_days``.

    A load is flagged if its rate is more than ``alert_factor`` times the baseline.
    """
    loads = audit.select(
        "run_id",
        "source_file",
        col("run_timestamp").cast("date").alias("day"),
        col("rows_read").alias("read"),
        (col("rows_rejected").cast("long") + col("rows_quarantined")).alias("bad"),
    ).filter("read > 0 AND day IS NOT NULL AND bad IS NOT NULL")
    # Each day's totals contribute to the rolling baseline of the following days.
    following_days = sequence(date_add("day", 1), date_add("day", baseline_days))
    baselines = (
        loads.groupBy("day")
        .agg(F.sum("read").alias("read"), F.sum("bad").alias("bad"))
        .withColumn("day", explode(following_days))
        .groupBy("day")
        .agg(F.sum("read").alias("baseline_read"), F.sum("bad").alias("baseline_bad"))
    )
    exceeds_threshold = (
        _to_decimal("bad") * _to_decimal("baseline_read")
        > _to_decimal("baseline_bad") * _to_decimal("read") * alert_factor
    )
    return join_lookup(
        loads, stage(baselines), ["day"], "left", spread_by=["run_id"]
    ).select(
        "run_id",
        "source_file",
        ratio(col("bad"), col("read")).alias("bad_share"),
        ratio(col("baseline_bad"), col("baseline_read")).alias("baseline_share"),
        coalesce(exceeds_threshold, lit(False)).alias("is_alert"),
    )


def _to_decimal(column_name: str) -> Column:
    return col(column_name).cast("decimal(18,0)")
