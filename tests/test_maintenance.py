from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from freightmart.plans.maintenance import (
    compact_facts,
    migrate_to_catalog,
    roll_back_loads,
    build_table_inventory,
)
from freightmart.schemas import (
    DQ_RUN_SUMMARY,
    PROCESSED_FILES,
    SHIPMENT_QUARANTINE,
    STAR_TABLES,
)
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import StoredTable
from tests.builders import make_facts, make_df, collect_sorted_rows, make_seeded_star

CUTOFF_TIME = datetime(2026, 6, 1)
JANUARY = date(2026, 1, 1)
MARCH = date(2026, 3, 1)


def test_migrated_tables_and_later_writes_are_visible_to_sql_and_parquet_readers(
    spark, tmp_path
):
    sources = {
        "fact_shipment": make_facts(spark, {}, {"date_key": None}),
        "processed_files": make_df(spark, PROCESSED_FILES, []),
    }
    for _ in range(2):
        star = migrate_to_catalog(sources, "migrated", str(tmp_path))
    assert {
        (table.name, table.tableType) for table in spark.catalog.listTables("migrated")
    } == {(name, "EXTERNAL") for name in STAR_TABLES}
    assert collect_sorted_rows(build_table_inventory(star, sources)) == [
        ("fact_shipment", None, 1, 1, 3, 36),
        ("fact_shipment", JANUARY, 1, 1, 2, 36),
        ("processed_files", None, 0, 0, 0, 0),
    ]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 2
    )
    assert (
        spark.read.parquet(str(tmp_path / "dq_run_summary")).schema
        == STAR_TABLES["dq_run_summary"]
    )

    spark.sql("INSERT INTO migrated.processed_files VALUES ('by_sql.csv', NULL, 1)")
    spark.sql(
        "INSERT INTO migrated.fact_shipment (shipment_id, exception_flag) VALUES ('by sql', false)"
    )
    StarSchema(spark, str(tmp_path))["fact_shipment"].append(
        make_facts(spark, {"shipment_id": "later", "date_key": MARCH})
    )
    parquet_df = spark.read.parquet(str(tmp_path / "fact_shipment"))
    for facts_df in (
        star["fact_shipment"].read(),
        spark.table("migrated.fact_shipment"),
        parquet_df,
    ):
        assert collect_sorted_rows(facts_df, "shipment_id") == [
            ("F0001",),
            ("F0002",),
            ("by sql",),
            ("later",),
        ]
    assert star["processed_files"].read().count() == 1


@pytest.mark.parametrize("is_interrupted", [False, True])
def test_rollback_removes_only_files_loaded_since_cutoff(
    spark, tmp_path, monkeypatch, is_interrupted
):
    star = make_seeded_star(spark, tmp_path)
    file_names = ["at", "at", "before", "undated", "unledgered", None]
    processed_files = [
        ("at", CUTOFF_TIME, 9),
        ("before", datetime(2026, 5, 31, 23, 59, 59), 1),
        ("undated", None, 1),
    ]
    star["processed_files"].append(make_df(spark, PROCESSED_FILES, processed_files))
    star["fact_shipment"].append(
        make_facts(spark, *({"source_file": name} for name in file_names))
    )
    for table, schema in ("dq_run_summary", DQ_RUN_SUMMARY), (
        "shipment_quarantine",
        SHIPMENT_QUARANTINE,
    ):
        star[table].append(
            make_df(spark, schema, [{"source_file": name} for name in file_names])
        )

    if is_interrupted:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(StoredTable, "replace_partitions", lambda *_: 1 / 0)
            roll_back_loads(star, CUTOFF_TIME)
    expected_dq_rows = 0 if is_interrupted else 2
    assert collect_sorted_rows(roll_back_loads(star, CUTOFF_TIME)) == [
        ("at", True, 2, expected_dq_rows, expected_dq_rows, 0, Decimal("25.42")),
        ("before", False, 0, 0, 0, 1, None),
        ("undated", False, 0, 0, 0, 1, None),
    ]
    assert collect_sorted_rows(star["processed_files"].read()) == processed_files[1:]
    for table in "fact_shipment", "dq_run_summary", "shipment_quarantine":
        assert collect_sorted_rows(star[table].read(), "source_file") == [
            (None,),
            ("before",),
            ("undated",),
            ("unledgered",),
        ]


def test_compaction_minimizes_file_count_and_skips_compacted_partitions(
    spark, tmp_path, as_if_huge
):
    table = make_seeded_star(spark, tmp_path)["fact_shipment"]
    for batch in range(4):
        table.append(
            make_facts(
                spark, *({"shipment_id": f"{batch}.{index}"} for index in range(2))
            )
        )
    table.append(
        make_facts(spark, *[{"date_key": None}] * 4, *[{"date_key": MARCH}] * 3)
    )
    rows_before = collect_sorted_rows(table.read())
    files_before = set(table.read().inputFiles())

    partition_stats = collect_sorted_rows(
        compact_facts(table, 3), "month", "files_before", "files_after", "fact_rows"
    )
    assert partition_stats == [(None, 1, 2, 4), (JANUARY, 4, 3, 8), (MARCH, 1, 1, 3)]
    assert (
        collect_sorted_rows(spark.read.parquet(table.location).drop("ship_month"))
        == rows_before
    )
    files_after = set(table.read().inputFiles())
    assert len(files_before & files_after) == 1
    compact_facts(table, 3)
    assert set(table.read().inputFiles()) == files_after
