import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from freightmart.models import queries
from freightmart.models.anomalies import score_anomalies
from freightmart.models.exceptions import predict_exceptions
from freightmart.models.forecast import forecast_volume
from freightmart.models.segments import segment_customers
from freightmart.models.tariffs import fit_tariffs
from freightmart.shared_sql import WITH_FEED
from freightmart.sources.dataset import read_tables
from tests.builders import dimensions, make_facts, make_feed, collect_sorted_rows
from tests.compare import run_sql

FIRST_SCORED_DAY = date(2026, 4, 1)
CUTOFF_DATE = date(2026, 6, 2)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_tariffs_match_numpy_least_squares_fit(spark, sample_dir):
    billed_pdf = run_sql(
        sample_dir,
        f"""{WITH_FEED}
        SELECT carrier, 1.0::DOUBLE AS one, weight::DOUBLE AS kg, distance::DOUBLE AS km, cost::DOUBLE AS billed
        FROM latest
        WHERE currency = 'INR' AND weight > 0 AND distance > 0 AND cost > 0
          AND weight <= 10000 AND distance <= 10000 AND cost <= 1000000
        QUALIFY count(carrier) OVER (PARTITION BY carrier) >= 30""",
    ).to_pandas()
    expected = {}
    for carrier, rows in billed_pdf.groupby("carrier"):
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            rows[["one", "kg", "km"]], rows["billed"]
        )
        expected[carrier] = pytest.approx(
            (len(rows), *coefficients, np.sqrt(squared_error / len(rows))), rel=1e-8
        )
    assert {
        row.carrier: row[1:]
        for row in queries.fit_carrier_tariffs(spark, sample_dir).collect()
    } == expected


def test_tariff_fit_recovers_exact_coefficients_or_returns_null_when_collinear(spark):
    def make_billed_row(carrier, kg, km):
        cost = 80 + 12 * kg + Decimal("1.8") * km
        return {
            "carrier": carrier,
            "weight_kg": str(kg),
            "distance_km": str(km),
            "shipping_cost": str(cost),
        }

    weights = [Decimal(step) / 10 for step in range(1, 31)]
    feed_df = make_feed(
        spark,
        *(make_billed_row("exact", weight, weight * weight) for weight in weights),
        *(make_billed_row("in line", weight, 3 * weight + 7) for weight in weights),
        *(
            make_billed_row("too few", weight, weight * weight)
            for weight in weights[1:]
        ),
    )
    assert collect_sorted_rows(fit_tariffs(feed_df)) == [
        ("exact", 30, 80, 12, 1.8, 0),
        ("in line", 30, None, None, None, None),
    ]


def test_predictions_outperform_carrier_baseline_without_label_leakage(
    spark, sample_dir
):
    facts_df, *dimension_dfs = read_tables(
        spark, sample_dir, "fact_shipment", "dim_warehouse", "dim_carrier"
    )
    masked_df = facts_df.withColumn(
        "exception_flag", col("exception_flag") & (col("date_key") < FIRST_SCORED_DAY)
    )
    predictions_pdf = (
        predict_exceptions(masked_df, *dimension_dfs, FIRST_SCORED_DAY)
        .toPandas()
        .set_index("shipment_id")
    )

    dated_facts_sql = "SELECT * FROM fact_shipment LEFT JOIN dim_carrier USING (carrier_key) WHERE date_key IS NOT NULL"
    facts_pdf = (
        run_sql(sample_dir, dated_facts_sql).to_pandas().set_index("shipment_id")
    )
    train_pdf = facts_pdf[facts_pdf.date_key < FIRST_SCORED_DAY]
    test_pdf = facts_pdf[facts_pdf.date_key >= FIRST_SCORED_DAY]
    exception_rates = train_pdf.groupby("carrier_id").exception_flag.mean()
    baseline_scores = test_pdf.carrier_id.map(exception_rates).fillna(
        train_pdf.exception_flag.mean()
    )
    assert sorted(predictions_pdf.index) == sorted(test_pdf.index)
    model_scores = predictions_pdf.exception_probability[test_pdf.index]
    labels = test_pdf.exception_flag
    assert model_scores.between(0, 1).all()
    assert roc_auc(model_scores, labels) > roc_auc(baseline_scores, labels)
    assert ((model_scores - labels) ** 2).mean() < (
        (baseline_scores - labels) ** 2
    ).mean()


def test_predictions_use_default_probability_without_training_data(spark):
    facts_df = make_facts(
        spark, {"date_key": FIRST_SCORED_DAY, "carrier_key": None}, {"date_key": None}
    )
    assert collect_sorted_rows(
        predict_exceptions(facts_df, *dimensions(spark), FIRST_SCORED_DAY)
    ) == [("F0001", 0.5, False)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    joined_facts = run_sql(
        sample_dir,
        "SELECT * FROM fact_shipment JOIN dim_warehouse USING (warehouse_key)",
    )
    counts = Counter(
        (row["warehouse_id"], row["date_key"]) for row in joined_facts.to_pylist()
    )
    forecast = queries.forecast_warehouse_volume(spark, sample_dir).collect()
    assert len(forecast) == 28 * len(
        {warehouse for warehouse, day in counts if day and day <= CUTOFF_DATE}
    )
    model_error = baseline_error = 0
    for warehouse, day, predicted, actual in forecast:
        assert predicted >= 0
        assert actual == counts[warehouse, day]
        baseline_day = CUTOFF_DATE - timedelta(days=(CUTOFF_DATE - day).days % 7)
        model_error += (predicted - actual) ** 2
        baseline_error += (counts[warehouse, baseline_day] - actual) ** 2
    assert model_error < baseline_error


def test_forecast_continues_weekly_pattern_and_ignores_data_after_cutoff(spark):
    tuesday_rows = [
        {"date_key": CUTOFF_DATE - timedelta(weeks=weeks)} for weeks in range(3)
    ] * 2
    facts_df = make_facts(
        spark, *tuesday_rows, *[{"date_key": CUTOFF_DATE + timedelta(days=1)}] * 9
    )
    forecast = collect_sorted_rows(
        forecast_volume(facts_df, dimensions(spark)[0], CUTOFF_DATE, days=7)
    )
    assert [row[2] for row in forecast] == pytest.approx([0, 0, 0, 0, 0, 0, 2])
    assert [row[3] for row in forecast] == [9, 0, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    segments_pdf = queries.segment_customers(spark, str(data_root / scale)).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.shipments),
            np.log1p(segments_pdf.mean_weight_kg),
            segments_pdf.exception_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= (features**2).sum() / 2
    )


def test_customers_with_identical_features_share_a_segment(spark):
    equivalent_rows = {"customer_id": "a", "weight_kg": None}, {
        "customer_id": "b",
        "weight_kg": Decimal(-3),
    }
    assert collect_sorted_rows(
        segment_customers(make_facts(spark, *equivalent_rows))
    ) == [("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0)]
    facts_df = make_facts(
        spark, *equivalent_rows, {"customer_id": "c"}, {"customer_id": None}
    )
    first, second, third = collect_sorted_rows(segment_customers(facts_df))
    assert first[-1] == second[-1] != third[-1]


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(0)
    prices = {"Near": 10, "Far": 100}
    normal_rows = [
        {
            "destination_code": city,
            "weight_kg": Decimal(rng.randrange(200, 400)) / 100,
            "freight_cost_usd": Decimal(price * rng.randrange(90, 110)) / 100,
        }
        for city, price in list(prices.items()) * 300
    ]
    injected_rows = [
        {
            "shipment_id": "dear",
            "destination_code": "Near",
            "freight_cost_usd": Decimal(100),
        },
        {"shipment_id": "heavy", "destination_code": "Near", "weight_kg": Decimal(900)},
        {
            "shipment_id": "refund",
            "destination_code": "Far",
            "freight_cost_usd": Decimal(-100),
        },
        {
            "shipment_id": "stray",
            "destination_code": "Elsewhere",
            "freight_cost_usd": Decimal(32),
        },
        {
            "destination_code": "Far",
            "freight_cost_usd": None,
            "weight_kg": None,
            "carrier_key": None,
        },
    ]
    scored_rows = score_anomalies(
        make_facts(spark, *normal_rows, *injected_rows), *dimensions(spark)
    ).collect()
    reasons = {row.shipment_id: row.main_reason for row in scored_rows[:3]}
    assert reasons == {"dear": "cost", "heavy": "weight", "stray": "route"}
    assert (scored_rows[3].shipment_id, scored_rows[3].main_reason) == (
        "refund",
        "credit",
    )
    assert len(scored_rows) == len(normal_rows) + len(injected_rows)
    assert all(0 <= row.anomaly_score < 3 for row in scored_rows[4:])


@pytest.mark.parametrize(
    "query",
    [
        queries.fit_carrier_tariffs,
        queries.predict_shipment_exceptions,
        queries.forecast_warehouse_volume,
        queries.segment_customers,
        queries.detect_shipment_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
