from datetime import date
from decimal import Decimal

from freightmart import schemas
from freightmart.streaming import batch_log, views
from freightmart.streaming.load import start_shipment_load
from freightmart.streaming.runner import stream_folder
from tests.awkward_data import write_dataset
from tests.builders import (
    CARRIERS,
    RUN_TIME,
    WAREHOUSES,
    dimensions,
    make_facts,
    make_feed,
    make_df,
    collect_sorted_rows,
)


class StreamingJobRunner:
    """Test harness that restarts a streaming job for each input batch."""

    def __init__(self, spark, base_dir, start):
        self._spark, self._start = spark, start
        self._inbox = base_dir / "inbox"
        self._output = base_dir / "output"

    def deliver(self, df):
        """Append the input rows and run the job, replaying its last micro-batch to simulate crash recovery."""
        df.coalesce(1).write.mode("append").parquet(str(self._inbox))
        commits = sorted((self._output / "checkpoint/commits").glob("[0-9]"))
        if commits:
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
        source_df = stream_folder(self._spark, str(self._inbox), df.schema, max_files=1)
        self._start(source_df, str(self._output)).awaitTermination()

    def table(self, name, *columns):
        if get_log := {
            "counts": views.get_dq_counts_log,
            "status": views.get_status_log,
        }.get(name):
            return collect_sorted_rows(
                get_log(self._spark, str(self._output)).read(), *columns
            )
        return collect_sorted_rows(
            self._spark.read.parquet(str(self._output / name)), *columns
        )


def write_landing_manifest(data_dir, *file_names):
    manifest_rows = [
        (name, ",".join(schemas.STANDARD_CELLS), RUN_TIME) for name in file_names
    ]
    return write_dataset(
        data_dir,
        {
            "landing_files": manifest_rows,
            "dim_warehouse": WAREHOUSES,
            "dim_carrier": CARRIERS,
        },
    )


def test_each_row_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        lambda df, output_dir: start_shipment_load(df, str(tmp_path), output_dir),
    )
    write_landing_manifest(tmp_path, "shipments_a.csv")
    runner.deliver(
        make_feed(
            spark,
            {},
            {"shipment_id": "S1"},
            {"shipment_date": "soon"},
            {"source_file": "notes.csv"},
        )
    )
    write_landing_manifest(tmp_path, "shipments_a.csv", "shipments_b.csv")
    runner.deliver(make_feed(spark, {"source_file": "shipments_b.csv"}))
    assert runner.table("facts", "source_file", "shipment_id") == [
        ("shipments_a.csv", "S1"),
        ("shipments_b.csv", "S1"),
    ]
    assert runner.table("set_aside", "line_no", "reason") == [
        (2, "duplicate"),
        (3, "unfit"),
        (4, "file_not_accepted"),
    ]


def test_late_duplicate_with_lower_line_number_takes_precedence_in_dq_counts(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        lambda df, output_dir: views.start_dq_summary(
            df, *dimensions(spark), output_dir
        ),
    )
    runner.deliver(
        make_feed(
            spark,
            {"line_no": 9},
            {"source_file": "shipments_b.csv", "carrier": "Stranger"},
        )
    )
    assert runner.table("counts") == [
        ("shipments_a.csv", 1, 1, 0, 0, 0),
        ("shipments_b.csv", 1, 0, 1, 0, 0),
    ]
    runner.deliver(make_feed(spark, {"customer_id": None}))
    assert runner.table("counts") == [
        ("shipments_a.csv", 2, 0, 0, 1, 1),
        ("shipments_b.csv", 1, 0, 1, 0, 0),
    ]


def test_late_arriving_fact_updates_its_monthly_aggregate(spark, tmp_path):
    warehouses_df, _ = dimensions(spark)
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        lambda df, output_dir: views.start_warehouse_monthly_cost(
            df, warehouses_df, output_dir
        ),
    )
    runner.deliver(
        make_facts(
            spark,
            {},
            {"date_key": None, "freight_cost_usd": None},
            {"warehouse_key": 99},
        )
    )
    runner.deliver(make_facts(spark, {"shipment_id": "late", "exception_flag": True}))
    assert runner.table("report") == [
        ("North Depot", None, 1, 0, None),
        ("North Depot", date(2026, 1, 1), 2, 1, Decimal("25.42")),
    ]


def test_out_of_order_update_does_not_overwrite_latest_status(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, views.start_latest_status)
    runner.deliver(
        make_feed(spark, {"source_file": "shipments_b.csv"}, {"status": "NA"})
    )
    runner.deliver(make_feed(spark, {"status": "In Transit"}))
    assert runner.table("status") == [
        ("S1", 2, "In Transit", "Delivered", "shipments_b.csv", False)
    ]


def test_late_arriving_rows_retract_alerts(spark, tmp_path):
    data_dir = write_landing_manifest(tmp_path, "shipments_a.csv")
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        lambda df, output_dir: views.start_exception_alerts(df, data_dir, output_dir),
    )
    runner.deliver(
        make_feed(
            spark, *[{"status": "Lost"}] * 5, *[{}] * 5, {"source_file": "unlisted.csv"}
        )
    )
    assert len(runner.table("alerts")) == 7
    runner.deliver(make_feed(spark, {"shipment_date": "2026-06-30"}))
    assert runner.table("alerts") == [
        ("North Depot", date(2026, 7, 1), date(2026, 7, 7), 10, 5)
    ]


def test_backdated_change_is_inserted_into_scd2_history(spark, tmp_path):
    def make_carrier_updates(*changes):
        rows = [
            ("master.csv", day, "K1", "Swift", tier, f"2026-07-{day}", None, None)
            for day, tier in changes
        ]
        return make_df(spark, schemas.CARRIER_MASTER, rows)

    runner = StreamingJobRunner(spark, tmp_path, views.start_carrier_versions)
    runner.deliver(make_carrier_updates((10, "Gold"), (30, "Gold")))
    assert runner.table("history") == [
        ("K1", date(2026, 7, 10), None, "Swift", "Gold", True)
    ]
    runner.deliver(make_carrier_updates((20, "Tin")))
    assert runner.table(
        "history", "valid_from", "valid_to", "service_tier", "is_current"
    ) == [
        (date(2026, 7, 10), date(2026, 7, 19), "Gold", False),
        (date(2026, 7, 20), date(2026, 7, 29), "Tin", False),
        (date(2026, 7, 30), None, "Gold", True),
    ]


def test_alert_stream_includes_file_added_to_manifest_after_start(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    feed_df = stream_folder(spark, str(input_dir), schemas.SHIPMENT_FEED)
    query = views.start_exception_alerts(
        feed_df,
        write_landing_manifest(tmp_path),
        str(tmp_path / "output"),
        interval="0 seconds",
    )
    try:
        write_landing_manifest(tmp_path, "shipments_a.csv")
        make_feed(spark, *[{"status": "Lost"}] * 10).coalesce(1).write.mode(
            "append"
        ).parquet(str(input_dir))
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(str(tmp_path / "output/alerts")).count() == 7


def test_sparse_batch_writes_only_updated_rows_and_log_is_compacted(
    spark, tmp_path, monkeypatch
):
    def count_rows_per_batch():
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "output/status"))
            .groupBy("batch_id")
            .count()
        )

    monkeypatch.setattr(batch_log, "BATCHES_BETWEEN_COMPACTIONS", 2)
    runner = StreamingJobRunner(spark, tmp_path, views.start_latest_status)
    runner.deliver(make_feed(spark, *[{}] * 1000))
    runner.deliver(
        make_feed(
            spark,
            {"shipment_id": "S1"},
            {"shipment_id": "S500"},
            {"shipment_id": "S999"},
        )
    )
    assert count_rows_per_batch() == [(0, 1000), (1, 3)]
    for _ in range(2):
        runner.deliver(make_feed(spark, {}))
    assert count_rows_per_batch() == [(1, 1000), (2, 1), (3, 1)]
    assert runner.table("status", "reports")[996:] == [(1,), (2,), (2,), (4,)]
