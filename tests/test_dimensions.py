from datetime import date
from itertools import product

import pytest

from freightmart.dimensions import jobs
from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.lookups import lookup_keys_as_of
from freightmart.plans.bootstrap import bootstrap, describe_tables
from freightmart.schemas import DIM_WAREHOUSE, STAR_TABLES
from freightmart.sources.star_schema import create_star_schema
from tests.builders import (
    CARRIERS,
    make_facts,
    make_df,
    collect_sorted_rows,
    make_seeded_star,
)

CARRIER_HEADER = "carrier_id,carrier_name,service_tier,valid_from,is_current"


def july(day):
    return date(2026, 7, day)


def write_lines(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    return str(path.parent)


def test_full_load_assigns_surrogate_keys_in_file_order_and_reports_rejected_rows(
    spark, tmp_path
):
    master_dir = write_lines(
        tmp_path / "masters/carrier_master.csv",
        CARRIER_HEADER,
        "K9,,Premium,2026-07-01,True",
        'K2,"Slow & Sons, Ltd",Economy,2026-07-01 08:00:00,FALSE',
        "K9,Swift,Premium,2026-07-02,",
        "K2,Again,Economy,2026-07-01,True",
        "K3,Undated,Economy,soon,True",
    )
    star = create_star_schema(spark, str(tmp_path / "star"))
    rejected_df = jobs.load_dimension(star, master_dir, CARRIER)
    assert collect_sorted_rows(star["dim_carrier"].read()) == [
        (1, "K2", "Slow & Sons, Ltd", "Economy", july(1), None, False),
        (2, "K9", "Swift", "Premium", july(2), None, True),
    ]
    assert collect_sorted_rows(rejected_df, "line_no", "problem") == [
        (1, "missing carrier_name"),
        (4, "repeated id"),
        (5, "no date in valid_from"),
    ]


def test_master_file_with_mismatched_header_raises(spark, tmp_path):
    header = "carrier_name,carrier_id,service_tier,valid_from,is_current"
    master_dir = write_lines(
        tmp_path / "masters/carrier_master.csv",
        header,
        "Swift,K7,Premium,2026-07-01,True",
    )
    star = make_seeded_star(spark, tmp_path / "star")
    with pytest.raises(Exception, match="CSV header does not conform"):
        jobs.load_dimension(star, master_dir, CARRIER)
    assert collect_sorted_rows(star["dim_carrier"].read()) == CARRIERS


def test_apply_changes_creates_scd2_versions_and_is_idempotent(spark, tmp_path):
    master_dir = write_lines(
        tmp_path / "masters/carrier_master_update_1.csv",
        CARRIER_HEADER,
        "K1,Swift,Standard,2026-07-08,True",
        "K1,Swift,Economy,2026-07-08,True",
        "K1,Swift,Economy,2026-07-09,True",
        "K1,Swift,Premium,2026-07-20,True",
        "K2,Too Late,Economy,2025-01-01,True",
        "K3,Newcomer,Economy,2026-07-10,False",
    )
    star = make_seeded_star(spark, tmp_path / "star")
    rejected_rows = collect_sorted_rows(
        jobs.apply_changes(star, master_dir, CARRIER), "line_no", "problem"
    )
    assert rejected_rows == [
        (1, "superseded on its day"),
        (3, "alters nothing"),
        (5, "back-dated"),
    ]
    expected = [
        (1, "K1", "Swift", "Premium", date(2025, 1, 1), july(7), False),
        CARRIERS[1],
        (3, "K1", "Swift", "Economy", july(8), july(19), False),
        (4, "K3", "Newcomer", "Economy", july(10), None, True),
        (5, "K1", "Swift", "Premium", july(20), None, True),
    ]
    assert collect_sorted_rows(star["dim_carrier"].read()) == expected
    jobs.apply_changes(star, master_dir, CARRIER)
    assert collect_sorted_rows(star["dim_carrier"].read()) == expected


def test_history_load_preserves_validity_ranges_and_is_idempotent(spark, tmp_path):
    master_dir = write_lines(
        tmp_path / "masters/carrier_history.csv",
        "carrier_id,carrier_name,service_tier,valid_from,valid_to,is_current",
        "K5,Arrow,Express,2026-07-11,,True",
        "K5,Arrow,Standard,2026-07-01,2026-07-10,False",
        "K1,Swift,Economy,2025-01-01,,True",
        "K6,Vague,Economy,2026-07-01,open,True",
    )
    star = make_seeded_star(spark, tmp_path / "star")
    rejected_rows = collect_sorted_rows(
        jobs.load_carrier_history(star, master_dir), "line_no", "problem"
    )
    jobs.load_carrier_history(star, master_dir)
    assert rejected_rows == [(3, "already stored"), (4, "no date in valid_to")]
    assert collect_sorted_rows(star["dim_carrier"].read()) == [
        *CARRIERS,
        (3, "K5", "Arrow", "Express", july(11), None, True),
        (4, "K5", "Arrow", "Standard", july(1), july(10), False),
    ]


@pytest.fixture
def renamed_warehouse(spark):
    """Return SCD2 rows for a warehouse renamed July 10, with a July 16-19 gap and two open versions from July 25."""
    return make_df(
        spark,
        DIM_WAREHOUSE,
        [
            (2, "W2", "Old Name", "West", july(1), july(9), False),
            (6, "W2", "New Name", "West", july(10), july(15), False),
            (7, "W2", "New Name", "East", july(20), None, True),
            (8, "W2", "New Name", "South", july(25), date.max, True),
        ],
    )


def test_as_of_lookup_finds_effective_version_by_current_or_former_name(
    spark, renamed_warehouse
):
    expected_keys = {
        date(2026, 6, 30): None,
        july(9): 2,
        july(10): 6,
        july(16): None,
        july(24): 7,
        july(25): 8,
        None: None,
    }
    df = make_df(
        spark,
        "warehouse string, date_key date",
        product(["Old Name", "New Name"], expected_keys),
    )
    actual_rows = lookup_keys_as_of(df, renamed_warehouse, WAREHOUSE).collect()
    assert len(actual_rows) == 2 * len(expected_keys)
    assert all(row.warehouse_key == expected_keys[row.date_key] for row in actual_rows)


def test_rekey_facts_updates_only_stale_keys_and_is_idempotent(
    spark, tmp_path, renamed_warehouse
):
    star = make_seeded_star(spark, tmp_path)
    star["dim_warehouse"].replace(renamed_warehouse)
    star["fact_shipment"].append(
        make_facts(
            spark, *({"warehouse_key": 2, "date_key": july(day)} for day in (9, 10, 16))
        )
    )
    assert collect_sorted_rows(jobs.rekey_facts(star)) == [("F0002", 2, 6, 1, 1)]
    expected_keys = {july(9): 2, july(10): 6, july(16): 2}
    expected_df = make_facts(
        spark,
        *(
            {"warehouse_key": key, "date_key": day}
            for day, key in expected_keys.items()
        ),
    )
    assert collect_sorted_rows(star["fact_shipment"].read()) == collect_sorted_rows(
        expected_df
    )
    assert jobs.rekey_facts(star).count() == 0


def test_bootstrap_creates_expected_schemas_and_is_idempotent(spark, tmp_path):
    master_dir = write_lines(
        tmp_path / "masters/carrier_master.csv",
        CARRIER_HEADER,
        "K1,Swift,Premium,2026-07-01,True",
    )
    write_lines(
        tmp_path / "masters/warehouse_master.csv", ",".join(WAREHOUSE.master_cells)
    )
    expected_counts = dict.fromkeys(STAR_TABLES, 0) | {
        "dim_carrier": 1,
        "dim_currency": 2,
        "dim_date": 730,
    }
    for _ in range(2):
        star = bootstrap(spark, "freight", str(tmp_path / "star"), master_dir)
        assert (
            dict(collect_sorted_rows(describe_tables(star), "table_name", "row_count"))
            == expected_counts
        )
    for name, schema in STAR_TABLES.items():
        assert (
            spark.table(f"freight.{name}").drop("ship_month").schema.simpleString()
            == schema.simpleString()
        )
    fact_columns = spark.catalog.listColumns("freight.fact_shipment")
    assert [column.name for column in fact_columns if column.isPartition] == [
        "ship_month"
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT carrier_key, carrier_name FROM freight.dim_carrier")
    ) == [(1, "Swift")]
