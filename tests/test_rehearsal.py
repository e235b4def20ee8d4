"""Tests for synthetic feed generation and end-to-end CLI commands."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from freightmart.cli import main
from freightmart.plans import queries
from freightmart.plans.rehearsal import generate_shipments
from freightmart.schemas import STANDARD_CELLS
from tests import brute_force
from tests.builders import dimensions, make_df, collect_sorted_rows


def run(command, *flags, **options):
    return main(
        [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
    )


def test_synthetic_feed_has_expected_columns_and_distributions(spark, sample_dir):
    generated_pdf = (
        queries.generate_test_feed(spark, sample_dir).orderBy("shipment_id").toPandas()
    )
    feed_rows = brute_force.read_feed_rows(sample_dir)
    rows_per_day = math.ceil(len(feed_rows) / 15)
    row_numbers = range(1, 15 * rows_per_day + 1)
    assert tuple(generated_pdf.columns) == STANDARD_CELLS
    assert list(generated_pdf.shipment_id) == [
        f"SHP{number:06}" for number in row_numbers
    ]
    assert list(generated_pdf.order_id) == [
        f"ORD{100_000 + number}" for number in row_numbers
    ]
    assert list(generated_pdf.shipment_date) == [
        date(2026, 7, 1) + timedelta((number - 1) // rows_per_day)
        for number in row_numbers
    ]
    assert generated_pdf.customer_id.str.fullmatch("CUST[1-9][0-9]{3}").all()
    assert generated_pdf.weight_kg.between(Decimal("0.5"), 50).all()
    assert generated_pdf.distance_km.between(50, 2500).all()
    assert (
        generated_pdf.shipping_cost
        == 80
        + 12 * generated_pdf.weight_kg
        + Decimal("1.8") * generated_pdf.distance_km
    ).all()

    cities = {row["destination_city"] for row in feed_rows} - {None}
    assert (
        set(generated_pdf.origin_city) == set(generated_pdf.destination_city) == cities
    )
    assert (generated_pdf.origin_city != generated_pdf.destination_city).all()
    for entity in "warehouse", "carrier":
        dimension_rows = brute_force.read_table_rows(sample_dir, f"dim_{entity}")
        assert set(generated_pdf[entity]) == {
            row[f"{entity}_name"] for row in dimension_rows if row["is_current"]
        }
    status_shares = {
        "Delivered": 0.7,
        "In Transit": 0.2,
        "Delayed": 0.05,
        "Cancelled": 0.03,
        "Returned": 0.02,
    }
    vehicle_shares = dict.fromkeys(["Bike", "Van", "Mini Truck", "Truck"], 0.25)
    for column, shares in (generated_pdf.status, status_shares), (
        generated_pdf.vehicle_type,
        vehicle_shares,
    ):
        assert column.value_counts(normalize=True).to_dict() == pytest.approx(
            shares, abs=2 / math.sqrt(len(generated_pdf))
        )


def test_generated_shipments_are_deterministic_per_seed(spark):
    cities_df = make_df(spark, "city string", [("Aton",), ("Beeton",), (None,)])
    first_run, same_seed_run, other_seed_run = (
        collect_sorted_rows(
            generate_shipments(
                *dimensions(spark), cities_df, days=2, rows_per_day=20, seed=seed
            )
        )
        for seed in (1, 1, 2)
    )
    assert first_run == same_seed_run != other_seed_run
    with pytest.raises(ValueError, match="two cities"):
        generate_shipments(*dimensions(spark), cities_df.limit(1))


def test_bootstrap_fails_when_master_file_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="carrier_master.csv"):
        run("bootstrap", star=tmp_path / "star", masters=tmp_path)


def test_maintenance_commands_run_end_to_end(spark, tmp_path, awkward_dir):
    star_dir = tmp_path / "star"
    table_args = (
        "--tables",
        "fact_shipment",
        "processed_files",
        "dim_warehouse",
        "dim_carrier",
    )
    assert (
        run(
            "migrate",
            *table_args,
            star=star_dir,
            namespace="maintained",
            dataset=awkward_dir,
        )
        == 0
    )
    assert run("extend-calendar", star=star_dir, through="2025-01-10") == 0
    assert spark.table("maintained.dim_date").count() == 10
    assert run("compact", star=star_dir) == 0
    assert run("roll-back", star=star_dir, since="2000-01-01") == 0
    assert (
        spark.table("maintained.processed_files")
        .where("processed_at IS NOT NULL")
        .count()
        == 0
    )
