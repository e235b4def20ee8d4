from freightmart.plans.backfill import backfill_facts
from tests.builders import dimensions, make_feed, make_headers, collect_sorted_rows
from tests.growth import shuffles_only_keys, capture_write_shuffles


def test_backfill_shuffles_only_keys_to_find_earliest_records(spark, tmp_path):
    feed = make_feed(
        spark,
        {"source_file": "shipments_b.csv"},
        {"shipment_id": "S1"},
        {"source_file": "shipments_b.csv"},
    )
    headers = make_headers(spark, "shipments_a.csv", "shipments_b.csv")
    with capture_write_shuffles(spark) as shuffles:
        facts = backfill_facts(
            headers, feed, *dimensions(spark), str(tmp_path / "facts")
        )
    assert collect_sorted_rows(facts, "shipment_id", "source_file") == [
        ("S1", "shipments_a.csv"),
        ("S3", "shipments_b.csv"),
    ]
    assert shuffles_only_keys(shuffles)
