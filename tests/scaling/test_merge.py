from freightmart.plans.corrections import upsert_corrections
from tests.builders import (
    RUN_TIME,
    make_facts,
    make_feed,
    make_headers,
    collect_sorted_rows,
    make_seeded_star,
)
from tests.growth import shuffles_only_keys, capture_write_shuffles


def test_merge_shuffles_only_keys_to_find_latest_records(spark, tmp_path):
    star_schema = make_seeded_star(spark, tmp_path)
    star_schema["fact_shipment"].append(
        make_facts(spark, {}, {"source_file": "shipments_a.csv"})
    )
    feed = make_feed(spark, {"source_file": "shipments_b.csv"}, {"shipment_id": "S1"})
    with capture_write_shuffles(spark) as shuffles:
        merged = upsert_corrections(
            make_headers(spark, "shipments_a.csv", "shipments_b.csv"),
            feed,
            star_schema,
            RUN_TIME,
        )
    assert collect_sorted_rows(
        merged, "shipment_id", "source_file", "merge_action"
    ) == [
        ("F0001", "shipments_old.csv", "kept"),
        ("F0002", "shipments_a.csv", "kept"),
        ("S1", "shipments_b.csv", "inserted"),
    ]
    assert collect_sorted_rows(star_schema["processed_files"].read(), "row_count") == [
        (1,),
        (1,),
    ]
    assert shuffles_only_keys(shuffles)
