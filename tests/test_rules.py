import json
from collections import Counter

import pytest

from freightmart import schemas
from freightmart.plans.assessment import assess_rows
from freightmart.plans.incremental_load import run_load
from freightmart.quality import jobs, queries
from freightmart.quality.rules import filter_valid_rows, tag_verdicts
from tests import brute_force
from tests.builders import (
    RUN_TIME,
    dimensions,
    make_feed,
    make_df,
    make_headers,
    collect_sorted_rows,
    make_seeded_star,
    write_shipments,
)

VALIDATION_CASES = [
    ({"shipment_id": "twice", "customer_id": None}, "missing_customer"),
    ({"shipment_id": "twice"}, "duplicate"),
    ({"shipment_id": "twice", "source_file": "shipments_b.csv"}, "clean"),
    ({"shipment_id": "NULL"}, "unfit"),
    ({"shipment_id": None}, "duplicate"),
    ({"customer_id": "NA"}, "missing_customer"),
    ({"customer_id": " "}, "clean"),
    ({"weight_kg": "0"}, "clean"),
    ({"weight_kg": "-0.004"}, "bad_weight"),
    ({"weight_kg": "NaN"}, "bad_weight"),
    ({"weight_kg": "-1", "warehouse": "Nowhere"}, "bad_weight"),
    ({"carrier": "swift"}, "unknown_master"),
    ({"warehouse": None}, "unknown_master"),
    ({"shipment_date": None, "shipping_cost": None}, "clean"),
    ({"shipment_date": "2027-01-01"}, "unfit"),
    ({"currency_code": "EURO"}, "unfit"),
    ({"shipping_cost": "9999999999"}, "clean"),
    ({"shipping_cost": "9999999999", "currency_code": "USD"}, "unfit"),
]


def test_first_failed_rule_determines_verdict(spark):
    feed_df = make_feed(spark, *(overrides for overrides, _ in VALIDATION_CASES))
    expected = [
        (line_no, verdict) for line_no, (_, verdict) in enumerate(VALIDATION_CASES, 1)
    ]
    assert (
        collect_sorted_rows(
            assess_rows(feed_df, *dimensions(spark)), "line_no", "verdict"
        )
        == expected
    )
    assert collect_sorted_rows(
        filter_valid_rows(feed_df, *dimensions(spark)), "line_no"
    ) == [(line_no,) for line_no, verdict in expected if verdict in ("clean", "unfit")]


def test_validate_folder_counts_failures_per_rule_and_writes_valid_and_rejected_rows(
    spark, tmp_path
):
    rows = (
        {},
        {},
        {"shipment_id": "S2", "customer_id": ""},
        {"shipment_id": "S3", "weight_kg": "-1"},
    )
    write_shipments(tmp_path / "in/a.csv", *rows, {"shipment_id": "S4", "carrier": "?"})
    write_shipments(tmp_path / "in/b.csv", {}, columns=["status", "warehouse"])
    write_shipments(tmp_path / "in/c.csv")
    required_columns = ["status", "shipment_id", "carrier"]
    counts_df = jobs.validate_folder(
        spark,
        str(tmp_path / "in"),
        *dimensions(spark),
        str(tmp_path / "out"),
        required_columns,
    )
    assert collect_sorted_rows(counts_df) == [
        ("a.csv", "", 5, 1, 1, 1, 1, 1),
        ("b.csv", "shipment_id,carrier", *[None] * 6),
        ("c.csv", "", *[0] * 6),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/clean")), "line_no", "weight_kg"
    ) == [(1, "2.5")]
    assert spark.read.parquet(str(tmp_path / "out/removed")).count() == 4


def test_quarantined_rows_load_once_their_carrier_is_known(spark, tmp_path):
    star = make_seeded_star(spark, tmp_path / "star")
    landing_dir = str(tmp_path / "landing")
    unknown_carrier_rows = {"carrier": "Newcomer", "remarks": "N/A"}, {
        "carrier": "Newcomer",
        "warehouse": "Nowhere",
    }
    feed_df = make_feed(spark, *unknown_carrier_rows, {})
    tagged_df = tag_verdicts(feed_df, *star.dimensions())
    for _ in range(2):
        jobs.store_quarantine(
            star, tagged_df, make_headers(spark, "shipments_a.csv"), RUN_TIME
        )
    quarantined_rows = collect_sorted_rows(
        star["shipment_quarantine"].read(), "shipment_id", "reason", "raw_row"
    )
    assert [row[:2] for row in quarantined_rows] == [
        ("S1", "unknown_carrier"),
        ("S2", "unknown_warehouse_and_carrier"),
    ]
    assert json.loads(quarantined_rows[0][2])["remarks"] is None

    new_carrier = (
        "carrier_master_update.csv",
        1,
        "K3",
        "Newcomer",
        "Economy",
        "2026-07-01",
        None,
        "True",
    )
    master_dfs = make_df(spark, schemas.WAREHOUSE_MASTER, []), make_df(
        spark, schemas.CARRIER_MASTER, [new_carrier]
    )
    jobs.replay_quarantine(star, *master_dfs, landing_dir)
    assert collect_sorted_rows(
        star["shipment_quarantine"].read(), "shipment_id", "reason"
    ) == [("S2", "unknown_warehouse")]

    star["dim_carrier"].append(
        make_df(
            spark, schemas.DIM_CARRIER, [{"carrier_key": 3, "carrier_name": "Newcomer"}]
        )
    )
    assert collect_sorted_rows(
        run_load(landing_dir, star, RUN_TIME).facts, "shipment_id", "carrier_key"
    ) == [("S1", 3)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_suggested_master_matches_minimize_edit_distance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    feed_rows = brute_force.read_feed_rows(data_dir)
    expected = []
    for column in "carrier", "warehouse":
        known_names = {
            row[f"{column}_name"]
            for row in brute_force.read_table_rows(data_dir, f"dim_{column}")
        }
        for raw_name, count in Counter(row[column] for row in feed_rows).items():
            if raw_name is not None and raw_name not in known_names:
                normalized_name = raw_name.lower().strip(" ")
                distance, name = min(
                    (
                        brute_force.edit_distance(
                            normalized_name, name.lower().strip(" ")
                        ),
                        name,
                    )
                    for name in known_names
                )
                expected.append(
                    (
                        column,
                        raw_name,
                        count,
                        *((name, distance) if distance <= 3 else (None, None)),
                    )
                )
    assert collect_sorted_rows(
        queries.suggest_master_matches(spark, data_dir)
    ) == sorted(expected)
