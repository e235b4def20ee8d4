from datetime import date

import pytest

from freightmart.dimensions.jobs import load_dim_date
from freightmart.operators import joins, key_filter
from freightmart.operators.notes import attach_annotations, with_row_ids
from freightmart.plans.calendar_extension import load_with_extension
from freightmart.settings import Calendar
from freightmart.sources.scratch import stage
from tests.builders import (
    RUN_TIME,
    collect_sorted_rows,
    make_seeded_star,
    write_shipments,
)
from tests.growth import shuffles_only_keys, capture_write_shuffles


def test_load_with_calendar_extension_shuffles_only_keys(spark, tmp_path):
    star = make_seeded_star(spark, tmp_path / "star")
    load_dim_date(star, Calendar(last_day=date(2026, 6, 30)))
    write_shipments(tmp_path / "in/shipments_a.csv", {}, {"customer_id": "later"})
    with capture_write_shuffles(spark) as shuffles:
        first_run, second_run = load_with_extension(
            str(tmp_path / "in"), star, RUN_TIME, date(2026, 12, 31)
        )
    assert first_run.failed_file == "shipments_a.csv"
    assert collect_sorted_rows(second_run.facts, "customer_id") == [("C1",)]
    assert shuffles_only_keys(shuffles)


@pytest.mark.parametrize("limit", [10**9, -1], ids=["broadcast", "shuffled"])
def test_annotations_attach_only_to_matching_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    df = stage(with_row_ids(spark.range(5000, numPartitions=2)))
    annotated_df = attach_annotations(
        df, df.filter("id % 7 = 0").selectExpr("*", "-id AS note"), "note"
    )
    assert collect_sorted_rows(annotated_df, "id", "note") == [
        (i, None if i % 7 else -i) for i in range(5000)
    ]


@pytest.mark.parametrize("words", [1, 2**20])
def test_duplicate_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "_FILTER_WORDS", words)
    df = spark.range(1020).selectExpr("id", "nullif(id % 1000, 0) AS key")
    candidate_ids = {
        row_id
        for (row_id,) in collect_sorted_rows(
            key_filter.find_duplicate_candidates(df, ["key"]), "id"
        )
    }
    assert candidate_ids >= {*range(20), *range(1000, 1020)}
    assert len(candidate_ids) < 500
