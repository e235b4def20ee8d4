"""Key, type and length constraint checks for the fact table, since Parquet does not enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.lookups import star_join
from freightmart.functions.cells import parse_decimal
from freightmart.functions.dates import in_calendar
from freightmart.operators.codegen import filter_without_pushdown
from freightmart.operators.groups import mark_repeats
from freightmart.operators.joins import fits_broadcast, prune_by_key_range
from freightmart.operators.key_filter import find_duplicate_candidates
from freightmart.schemas import FACT_SHIPMENT, FEED_ORDER, MAX_TEXT_LENGTHS
from freightmart.settings import DEFAULT_CALENDAR, Calendar
from freightmart.sources.scratch import stage


class Check(NamedTuple):
    """A check on enriched rows that reports ``problem`` for the value in ``column`` when ``fails`` is true."""

    column: str
    fails: Column
    problem: Column


def build_column_checks() -> list[Check]:
    """Build the column-level type, length and not-null checks for the fact table."""
    return [
        Check("shipment_id", col("shipment_id").isNull(), lit("missing")),
        _size_check("shipment_id", "shipment_id", MAX_TEXT_LENGTHS["shipment_id"]),
        _size_check("customer_id", "customer_id", MAX_TEXT_LENGTHS["customer_id"]),
        _size_check(
            "destination_city", "destination_city", MAX_TEXT_LENGTHS["destination_code"]
        ),
        _size_check("vehicle_type", "vehicle_type", MAX_TEXT_LENGTHS["service_level"]),
        _size_check("currency_code", "currency", MAX_TEXT_LENGTHS["currency_code"]),
        Check(
            "shipment_date",
            _is_failed_cast("shipment_date", "ship_timestamp"),
            lit("unreadable"),
        ),
        _number_check("weight_kg", "weight"),
        _number_check("shipping_cost", "freight_cost_local"),
    ]


def build_fact_checks(calendar: Calendar = DEFAULT_CALENDAR) -> list[Check]:
    """Build all checks a row must pass to be stored: column constraints, calendar range and derived value limits."""
    usd_type = FACT_SHIPMENT["freight_cost_usd"].dataType
    usd_overflows = F.abs("freight_cost_usd") >= 10 ** (
        usd_type.precision - usd_type.scale
    )
    return [
        *build_column_checks(),
        Check("shipment_date", ~in_calendar(calendar), lit("outside_calendar")),
        Check("shipping_cost", usd_overflows, lit("overflow_in_usd")),
        Check(
            "source_file",
            (length("source_file") > MAX_TEXT_LENGTHS["source_file"])
            | (length("load_batch_id") > MAX_TEXT_LENGTHS["load_batch_id"]),
            lit("too_long"),
        ),
    ]


def passes_checks(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true when an enriched row fails none of the checks."""
    return ~coalesce(reduce(or_, (check.fails for check in checks)), lit(False))


def list_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one violation for each failed check on each enriched row."""
    violations = [
        when(
            check.fails,
            struct(
                lit(check.column).alias("column_name"),
                check.problem.alias("problem"),
                col(check.column).alias("raw_value"),
            ),
        )
        for check in checks
    ]
    return _explode_findings(
        filter_without_pushdown(rows, ~passes_checks(checks)), violations
    ).select(*FEED_ORDER, "finding.*")


def check_primary_key(
    candidates: DataFrame,
    existing_facts: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return candidate rows whose ``shipment_id`` is null, already loaded or duplicated from an earlier file.

    Expects one candidate per file and ``shipment_id``. An existing fact takes precedence, then the earliest file
    by name. ``passthrough_cols`` are retained in the output.
    """
    candidates = candidates.select(*FEED_ORDER, "shipment_id", *passthrough_cols)
    existing_facts = _prune_by_id_range(
        existing_facts.select("source_file", "shipment_id"), candidates
    )
    possible_duplicates = find_duplicate_candidates(
        candidates.unionByName(existing_facts, allowMissingColumns=True),
        ["shipment_id"],
    )

    is_new = col("line_no").isNotNull()
    has_id = col("shipment_id").isNotNull()
    first_occurrence = F.min(struct(is_new.alias("is_new"), "source_file")).alias(
        "holder"
    )
    in_other_file = col("holder.source_file") != col("source_file")
    violation = when(~col("holder.is_new"), "already_loaded").when(
        in_other_file, "repeated_across_files"
    )
    return (
        mark_repeats(
            possible_duplicates.filter(has_id),
            ["shipment_id"],
            first_occurrence,
            spread_by=["source_file"],
        )
        .withColumns({"violation": violation, "held_by": col("holder.source_file")})
        .drop("holder")
        .unionByName(
            candidates.filter(~has_id).withColumn("violation", lit("missing_id")),
            allowMissingColumns=True,
        )
        .filter(is_new & col("violation").isNotNull())
    )


def check_foreign_keys(
    facts: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one violation per fact row and non-null foreign key with no matching dimension row."""
    orphan_conditions = {
        dim.key: col(dim.key).isNotNull() & col(dim.id).isNull()
        for dim in (WAREHOUSE, CARRIER)
    }
    orphan_conditions["date_key"] = ~in_calendar(calendar)
    violations = [
        when(
            is_orphan,
            struct(
                lit(key).alias("column_name"),
                col(key).cast("string").alias("bad_value"),
            ),
        )
        for key, is_orphan in orphan_conditions.items()
    ]
    return (
        facts.transform(star_join, warehouses, WAREHOUSE, "left")
        .transform(star_join, carriers, CARRIER, "left")
        .filter(reduce(or_, orphan_conditions.values()))
        .transform(_explode_findings, violations)
        .select("shipment_id", "finding.*", "source_file")
    )


def _prune_by_id_range(existing_facts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter out existing facts whose ID cannot match any candidate, before they are shuffled.

    IDs are assigned sequentially, so filtering on the candidates' ID range lets Parquet skip most existing rows, and
    even a large batch has few distinct ID prefixes to semi-join on. If there are too many prefixes to broadcast,
    only the range filter is applied.
    """
    existing_facts = prune_by_key_range(existing_facts, candidates, "shipment_id")
    id_prefix = expr("left(shipment_id, length(shipment_id) - 4)")
    candidate_prefixes = stage(candidates.select(id_prefix.alias("block")).distinct())
    if not fits_broadcast(candidate_prefixes):
        return existing_facts
    return existing_facts.join(
        broadcast(candidate_prefixes), id_prefix == col("block"), "left_semi"
    )


def _explode_findings(rows: DataFrame, findings: Sequence[Column]) -> DataFrame:
    return rows.withColumn("finding", explode(array(*findings))).filter(
        col("finding").isNotNull()
    )


def _size_check(source_col: str, target_col: str, size: int) -> Check:
    return Check(source_col, length(target_col) > size, lit("too_long"))


def _number_check(source_col: str, target_col: str) -> Check:
    return Check(
        source_col,
        _is_failed_cast(source_col, target_col),
        when(parse_decimal(source_col).isNull(), "unreadable").otherwise("overflow"),
    )


def _is_failed_cast(source_col: str, target_col: str) -> Column:
    return col(source_col).isNotNull() & col(target_col).isNull()
