from freightmart.quality import constraints
from tests.builders import make_facts, make_feed, collect_sorted_rows


def test_primary_key_check_filters_out_unique_ids_before_marking_duplicates(
    spark, monkeypatch
):
    candidate_counts = []
    original_mark_repeats = constraints.mark_repeats

    def mark_repeats_spy(df, *args, **kwargs):
        candidate_counts.append(df.count())
        return original_mark_repeats(df, *args, **kwargs)

    monkeypatch.setattr(constraints, "mark_repeats", mark_repeats_spy)
    feed = make_feed(
        spark,
        *[{}] * 500,
        {"shipment_id": None},
        {"shipment_id": "S2", "source_file": "shipments_b.csv"}
    )
    violations = constraints.check_primary_key(
        feed, make_facts(spark, {"shipment_id": "S1"})
    )
    assert collect_sorted_rows(violations, "shipment_id", "violation", "held_by") == [
        (None, "missing_id", None),
        ("S1", "already_loaded", "shipments_old.csv"),
        ("S2", "repeated_across_files", "shipments_a.csv"),
    ]
    assert candidate_counts == [4]
