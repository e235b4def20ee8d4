"""Surrogate key and point-in-time dimension lookups for shipments.

The dimensions are well below the broadcast threshold, so no lookup shuffles the shipments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    max_by,
    struct,
)

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE, Dimension
from freightmart.operators.joins import broadcast_if_small


def star_join(
    facts: DataFrame, versions: DataFrame, kind: Dimension, how: str = "inner"
) -> DataFrame:
    """Join on the surrogate key to add the id, name and attribute of the current or historical version.

    The default inner join drops facts with unmatched keys.
    """
    return facts.join(
        broadcast_if_small(versions.select(kind.key, kind.id, *kind.tracked)),
        kind.key,
        how,
    )


def lookup_keys(df: DataFrame, warehouses: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the highest surrogate keys for ``warehouse`` and ``carrier`` by exact name match, or null if unmatched."""
    input_columns = df.columns
    for kind, versions in (WAREHOUSE, warehouses), (CARRIER, carriers):
        key_lookup = versions.groupBy(col(kind.name).alias(kind.entity)).agg(
            F.max(kind.key).alias(kind.key)
        )
        df = df.join(broadcast_if_small(key_lookup), kind.entity, "left")
    return df.select(*input_columns, WAREHOUSE.key, CARRIER.key)


def lookup_keys_as_of(
    df: DataFrame, versions: DataFrame, kind: Dimension, date_col: str = "date_key"
) -> DataFrame:
    """Add the surrogate key and attribute of the version valid as of ``date_col``, or null if none exists.

    The name is first resolved to a business key, so a shipment that still uses a former name matches the
    version created by the rename.
    """
    id_lookup = versions.groupBy(col(kind.name).alias(kind.entity)).agg(
        max_by(kind.id, kind.key).alias(kind.id)
    )
    return _join_version_as_of(
        df.join(broadcast_if_small(id_lookup), kind.entity, "left"),
        versions,
        kind,
        date_col,
    )


def remap_keys_as_of(
    facts: DataFrame, versions: DataFrame, kind: Dimension
) -> DataFrame:
    """Remap each surrogate key to the same entity's version valid as of ``date_key``, or null if none exists.

    The original key is retained as ``old_<key>``, and the version's attribute is added.
    """
    with_ids = facts.join(
        broadcast_if_small(versions.select(kind.key, kind.id)), kind.key, "left"
    )
    return _join_version_as_of(
        with_ids.withColumnRenamed(kind.key, f"old_{kind.key}"),
        versions,
        kind,
        "date_key",
    )


def find_facts_with_stale_keys(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return facts that reference the wrong version for their date, with both corrected and ``old_`` keys."""
    key_changed = lit(False)
    for kind, versions in (WAREHOUSE, warehouses), (CARRIER, carriers):
        old_key = col(f"old_{kind.key}")
        facts = remap_keys_as_of(facts, versions, kind).withColumn(
            kind.key, coalesce(kind.key, old_key)
        )
        key_changed |= col(kind.key) != old_key
    return facts.filter(key_changed).drop(WAREHOUSE.attribute, CARRIER.attribute)


def _join_version_as_of(
    df: DataFrame, versions: DataFrame, kind: Dimension, date_col: str
) -> DataFrame:
    in_range = (col(date_col) >= col("_start")) & (
        col("_next_start").isNull() | (col(date_col) < col("_next_start"))
    )
    intervals = broadcast_if_small(_build_validity_intervals(versions, kind))
    joined = df.join(intervals, (col(kind.id) == col("_id")) & in_range, "left")
    return joined.drop(kind.id, "_id", "_start", "_next_start")


def _build_validity_intervals(versions: DataFrame, kind: Dimension) -> DataFrame:
    """Split each id's history into non-overlapping intervals, so an as-of join matches at most one row.

    Where versions overlap, the highest surrogate key takes precedence. Gaps have a null key.
    """
    version = struct(kind.key, kind.attribute, "valid_from", "valid_to")
    boundaries_sql = "array_union(versions.valid_from, transform(versions.valid_to, last_day -> last_day + 1))"
    active_sql = "array_max(filter(versions, v -> v.valid_from <= _start AND coalesce(_start <= v.valid_to, true)))"
    return (
        versions.groupBy(col(kind.id).alias("_id"))
        .agg(collect_list(version).alias("versions"))
        .withColumn("_start", explode(array_compact(expr(boundaries_sql))))
        .withColumn("holder", expr(active_sql))
        .select("_id", "_start", f"holder.{kind.key}", f"holder.{kind.attribute}")
        .withColumn(
            "_next_start",
            lead("_start").over(Window.partitionBy("_id").orderBy("_start")),
        )
    )
