from freightmart.plans.tolerant_load import run_tolerant_load
from tests.builders import (
    RUN_TIME,
    make_feed,
    make_headers,
    collect_sorted_rows,
    make_seeded_star,
)
from tests.growth import shuffles_only_keys, capture_write_shuffles


def test_tolerant_load_with_many_id_conflicts_shuffles_only_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("freightmart.operators.joins.BROADCAST_LIMIT_BYTES", 5000)
    duplicate_rows = [
        {"source_file": "shipments_b.csv", "shipment_id": f"S{i}"}
        for i in range(1, 201)
    ]
    feed = make_feed(spark, *[{}] * 200, *duplicate_rows)
    star = make_seeded_star(spark, tmp_path)
    with capture_write_shuffles(spark) as shuffles:
        outcomes = run_tolerant_load(
            make_headers(spark, "shipments_a.csv", "shipments_b.csv"),
            feed,
            star,
            RUN_TIME,
        )
    assert collect_sorted_rows(outcomes.groupBy("source_file", "outcome").count()) == [
        ("shipments_a.csv", "loaded", 200),
        ("shipments_b.csv", "id_taken", 200),
    ]
    assert shuffles_only_keys(shuffles)
