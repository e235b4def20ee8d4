"""Slowly changing dimension (SCD Type 2) updates that preserve existing surrogate keys.

Each ``validate_*`` function returns every master record with a ``problem`` column holding its rejection
reason. Records with a null ``problem`` become new versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    struct,
    when,
)

from freightmart.dimensions.kinds import Dimension
from freightmart.dimensions.masters import parse_master
from freightmart.operators.groups import first_per_group
from freightmart.operators.numbering import assign_surrogate_keys


def validate_full_snapshot(
    records: DataFrame, dim_df: DataFrame, kind: Dimension
) -> DataFrame:
    """Accept the first valid record for each business key that is not already in the dimension."""
    return _validate_inserts(
        parse_master(records, kind), dim_df, [kind.id], "repeated id"
    )


def validate_history(
    records: DataFrame, dim_df: DataFrame, kind: Dimension
) -> DataFrame:
    """Accept the first valid record for each new (business key, start date) pair, with its validity range."""
    parsed = parse_master(records, kind, with_ranges=True)
    return _validate_inserts(
        parsed, dim_df, [kind.id, "valid_from"], "repeated version"
    )


def validate_changes(
    records: DataFrame, dim_df: DataFrame, kind: Dimension
) -> DataFrame:
    """Accept changes that start after their business key's latest version and modify a tracked column.

    Same-day changes to a business key are deduplicated, keeping the last in feed order.
    """
    state = struct(*kind.tracked)
    latest_versions = first_per_group(
        dim_df, [kind.id], [desc("valid_from"), desc(kind.key)]
    ).select(
        kind.id, col("valid_from").alias("latest_from"), state.alias("latest_state")
    )
    day_window = Window.partitionBy("problem", kind.id, "valid_from").orderBy(
        desc("source_file"), desc("line_no")
    )
    # A no-op change leaves the state unchanged, so lag() returns the correct state even if that record is rejected.
    previous_state = lag(state).over(
        Window.partitionBy("problem", kind.id).orderBy("valid_from")
    )
    return (
        parse_master(records, kind)
        .join(latest_versions, kind.id, "left")
        .transform(
            _mark_rejected, F.row_number().over(day_window) > 1, "superseded on its day"
        )
        .transform(
            _mark_rejected, col("valid_from") <= col("latest_from"), "back-dated"
        )
        .transform(
            _mark_rejected,
            state == coalesce(previous_state, "latest_state"),
            "alters nothing",
        )
        .drop("latest_from", "latest_state")
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("problem").isNull())


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("problem").isNotNull())


def add_versions(dim_df: DataFrame, versions: DataFrame, kind: Dimension) -> DataFrame:
    """Append versions to the dimension as is, assigning surrogate keys in file order."""
    return dim_df.unionByName(
        assign_surrogate_keys(versions, dim_df, kind.key, ["line_no"]).select(
            *kind.columns
        )
    )


def apply_scd2(dim_df: DataFrame, changes: DataFrame, kind: Dimension) -> DataFrame:
    """Apply accepted changes: close each changed business key's open versions and insert one version per change."""
    first_changes = changes.groupBy(kind.id).agg(
        F.min("valid_from").alias("changed_on")
    )
    updated = dim_df.join(first_changes, kind.id, "left").withColumns(
        {
            "valid_to": coalesce("valid_to", date_sub("changed_on", 1)),
            "is_current": col("is_current") & col("changed_on").isNull(),
        }
    )
    inserted = assign_surrogate_keys(
        _set_validity_ranges(changes, kind), dim_df, kind.key, ["valid_from", kind.id]
    )
    return updated.select(*kind.columns).unionByName(inserted.select(*kind.columns))


def build_history_from_snapshots(snapshots: DataFrame, kind: Dimension) -> DataFrame:
    """Build versions without surrogate keys from one snapshot per business key and day, skipping unchanged ones."""
    state = struct(*kind.tracked)
    is_unchanged = state.eqNullSafe(
        lag(state).over(Window.partitionBy(kind.id).orderBy("valid_from"))
    )
    changes = snapshots.withColumn("repeats", is_unchanged).filter(~col("repeats"))
    return _set_validity_ranges(changes, kind).select(
        kind.id, "valid_from", "valid_to", *kind.tracked, "is_current"
    )


def audit_history(versions: DataFrame, facts: DataFrame, kind: Dimension) -> DataFrame:
    """Report gaps, overlaps, incorrect current flags, shared names and fact counts for each version."""
    valid_to = col("valid_to")
    fact_date = col("date_key")
    next_from = lead("valid_from").over(
        Window.partitionBy(kind.id).orderBy("valid_from", kind.key)
    )
    next_link = (
        when(next_from.isNull(), "last")
        .when(valid_to.isNull() | (valid_to >= next_from), "overlap")
        .when(datediff(next_from, valid_to) == 1, "joined")
        .otherwise("gap")
    )
    name_window = Window.partitionBy(kind.name)
    audit_columns = {
        "dimension_name": lit(kind.entity),
        "version_key": col(kind.key),
        "business_id": col(kind.id),
        "next_link": next_link,
        "flag_wrong": col("is_current") != valid_to.isNull(),
        "name_shared": F.min(kind.id).over(name_window)
        != F.max(kind.id).over(name_window),
    }
    daily_fact_counts = facts.groupBy(kind.key, "date_key").agg(
        count("*").alias("facts")
    )
    is_out_of_range = (fact_date < col("valid_from")) | (fact_date > valid_to)
    return (
        versions.withColumns(audit_columns)
        .join(daily_fact_counts, kind.key, "left")
        .groupBy(*audit_columns)
        .agg(
            coalesce(F.sum("facts"), lit(0)).alias("fact_rows"),
            F.sum(when(is_out_of_range, col("facts")).otherwise(0)).alias(
                "facts_outside"
            ),
        )
    )


def _validate_inserts(
    parsed: DataFrame, dim_df: DataFrame, keys: Sequence[str], duplicate_reason: str
) -> DataFrame:
    existing_keys = dim_df.select(*keys, lit(True).alias("is_stored")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("problem", *keys).orderBy("line_no")
    )
    return (
        parsed.join(existing_keys, list(keys), "left")
        .transform(_mark_rejected, row_number > 1, duplicate_reason)
        .transform(_mark_rejected, col("is_stored"), "already stored")
        .drop("is_stored")
    )


def _mark_rejected(records: DataFrame, condition: Column, problem: str) -> DataFrame:
    return records.withColumn("problem", coalesce("problem", when(condition, problem)))


def _set_validity_ranges(changes: DataFrame, kind: Dimension) -> DataFrame:
    """End each version the day before its business key's next version starts. The latest stays open and current."""
    next_from = lead("valid_from").over(
        Window.partitionBy(kind.id).orderBy("valid_from")
    )
    return changes.withColumns(
        {"valid_to": date_sub(next_from, 1), "is_current": next_from.isNull()}
    )
