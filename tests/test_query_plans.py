"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from freightmart.billing import queries as billing
from freightmart.dimensions import queries as dimensions
from freightmart.plans import assessment
from freightmart.quality import constraints
from freightmart.quality import queries as quality
from freightmart.schemas import SHIPMENT_FEED
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.dataset import read_tables
from tests.builders import make_feed, write_shipments


@pytest.fixture
def explain(spark, capsys):
    """Disable adaptive query execution and yield a function that returns a DataFrame's physical plan."""

    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def get_plan_above_first_scan(plan):
    return plan.partition("FileScan")[0]


@pytest.mark.parametrize(
    "query",
    [
        billing.price_shipments,
        billing.reprice_at_daily_rates,
        quality.check_foreign_keys,
    ],
)
def test_row_wise_queries_do_not_shuffle_shipments(spark, sample_dir, explain, query):
    plan = explain(query(spark, sample_dir))
    assert "Exchange" not in get_plan_above_first_scan(plan)
    assert "Python" not in plan


def test_deduplication_applies_partial_group_limit_before_shuffle(
    spark, sample_dir, explain
):
    pre_shuffle_plan = explain(
        quality.remove_duplicate_shipments(spark, sample_dir)
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_assess_rows_avoids_shuffle_and_stays_under_jit_method_size_limit(
    spark, sample_dir, tmp_path, explain, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(assessment, "stage", lambda df: staged_dfs.append(df) or df)
    write_shipments(tmp_path / "shipments_a.csv", {}, {})
    records_df = read_csv_files(
        list_folder(spark, str(tmp_path)), str(tmp_path), SHIPMENT_FEED
    ).records
    assessment.assess_rows(
        records_df, *read_tables(spark, sample_dir, "dim_warehouse", "dim_carrier")
    )
    plan = explain(*staged_dfs)
    assert "Exchange" not in get_plan_above_first_scan(plan)
    assert (
        plan.count("FileScan text"),
        plan.count("from_csv("),
        plan.count("regexp_extract_all("),
    ) == (1, 1, 1)
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explain(*staged_dfs, "codegen")),
            )
        )
        < 8000
    )


def test_existing_id_lookup_pushes_down_range_filter(spark, sample_dir, explain):
    pruned_df = constraints._prune_by_id_range(
        *read_tables(spark, sample_dir, "fact_shipment"), make_feed(spark, {}, {})
    )
    assert (
        "GreaterThanOrEqual(shipment_id,S1),LessThanOrEqual(shipment_id,S2)"
        in explain(pruned_df, "formatted")
    )
