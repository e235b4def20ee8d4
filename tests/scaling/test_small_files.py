import re

from freightmart.plans.exchange import scan_shipments
from freightmart.schemas import FEED_CELLS
from freightmart.session import session_setting
from tests.builders import collect_sorted_rows, write_shipments


def test_small_files_are_packed_into_partitions_by_actual_size(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(cores * 5):
        write_shipments(tmp_path / f"{i}.csv", {})
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        records = scan_shipments(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() == cores
        assert records.count() == cores * 5


def test_scanning_many_column_orders_keeps_codegen_below_jit_limit(
    spark, tmp_path, capsys
):
    for offset in range(len(FEED_CELLS)):
        write_shipments(
            tmp_path / f"{offset}.csv",
            {},
            columns=FEED_CELLS[offset:] + FEED_CELLS[:offset],
        )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        records = scan_shipments(spark, str(tmp_path))
        records.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    assert collect_sorted_rows(records, "shipment_id", "weight_kg", "remarks") == [
        ("S1", 2.5, None)
    ] * len(FEED_CELLS)
