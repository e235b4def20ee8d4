"""Quarantine rows with an unknown warehouse or carrier, and release them once both are known."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    when,
)

from freightmart.dimensions.kinds import Dimension
from freightmart.dimensions.masters import get_valid_records
from freightmart.functions.cells import nullify_missing_values
from freightmart.functions.dates import timestamp_ntz_literal
from freightmart.operators.joins import broadcast_if_small
from freightmart.quality.rules import DEDUP_KEY, UNKNOWN_MASTER, has_known_masters
from freightmart.schemas import FEED_CELLS, FEED_ORDER

RELEASED = "released"
UNREADABLE = "unreadable"


def build_quarantine_rows(tagged: DataFrame, run_time: datetime) -> DataFrame:
    """Return the rows tagged as unknown master, with the quarantine reason and the raw row as a JSON object."""
    # The verdict may come from a join; the key predicate can still be pushed down to the scan.
    return tagged.filter(
        ~has_known_masters() & (col("verdict") == UNKNOWN_MASTER)
    ).select(
        *FEED_ORDER,
        "shipment_id",
        "warehouse",
        "carrier",
        _quarantine_reason(
            col("warehouse_key").isNull(), col("carrier_key").isNull()
        ).alias("reason"),
        to_json(struct(*FEED_CELLS), {"ignoreNullFields": "false"}).alias("raw_row"),
        timestamp_ntz_literal(run_time).alias("quarantined_at"),
    )


def get_known_names(
    versions: DataFrame, master: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the distinct names from a dimension and its valid master records, including unapplied ones."""
    return (
        versions.select(dimension.name)
        .union(get_valid_records(master, dimension).select(dimension.name))
        .distinct()
    )


def recheck_quarantine(
    quarantine: DataFrame, warehouse_names: DataFrame, carrier_names: DataFrame
) -> DataFrame:
    """Return the latest quarantined row per file and shipment, with parsed ``cells`` and a recomputed ``outcome``."""
    # Spark's JSON parser stops after the first value. Wrapping it in an array makes trailing text a parse error.
    parsed_json = from_json(
        concat(lit("["), "raw_row", lit(",{}]")),
        "array<map<string,string>>",
        {"allowSingleQuotes": "false"},
    )
    current_reason = _quarantine_reason(
        col("warehouse_name").isNull(), col("carrier_name").isNull()
    )
    outcome = when(col("cells").isNull(), UNREADABLE).otherwise(
        coalesce(current_reason, lit(RELEASED))
    )
    return (
        quarantine.groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.max(struct("quarantined_at", "raw_row")).alias("newest"),
        )
        .select(*DEDUP_KEY, "copies", "newest.*")
        .withColumn("cells", parsed_json)
        .withColumn("cells", when(size("cells") == 2, get("cells", 0)))
        .withColumns({name: col("cells")[name] for name in ("warehouse", "carrier")})
        .transform(nullify_missing_values, ["warehouse", "carrier"])
        .join(
            broadcast_if_small(warehouse_names),
            col("warehouse") == col("warehouse_name"),
            "left",
        )
        .join(
            broadcast_if_small(carrier_names),
            col("carrier") == col("carrier_name"),
            "left",
        )
        .withColumn("outcome", outcome)
        .drop("warehouse_name", "carrier_name")
    )


def _quarantine_reason(warehouse_unknown: Column, carrier_unknown: Column) -> Column:
    return (
        when(warehouse_unknown & carrier_unknown, "unknown_warehouse_and_carrier")
        .when(warehouse_unknown, "unknown_warehouse")
        .when(carrier_unknown, "unknown_carrier")
    )
