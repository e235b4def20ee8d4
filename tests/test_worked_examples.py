"""Test queries on small synthetic datasets that cover boundary cases, with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from freightmart.billing import queries as billing
from freightmart.dimensions import queries as dimensions
from freightmart.plans import queries as plans
from freightmart.quality import queries as quality
from freightmart.reports import queries as reports
from freightmart.schemas import STANDARD_CELLS
from tests.awkward_data import write_dataset
from tests.builders import RUN_TIME, VALID_CELLS, VALID_FACT, collect_sorted_rows

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))
INITIAL_VALID_FROM = date(2025, 1, 1)
HEADER = ",".join(STANDARD_CELLS)

# W1 is renamed on 1 February; W2 shares its old name. K1 changes tier, with a gap in its SCD2 history on 1 February.
WAREHOUSES = [
    (1, "W1", "North Depot", "North", INITIAL_VALID_FROM, date(2026, 1, 31), False),
    (2, "W1", "New Depot", "North", FEB, None, True),
    (3, "W2", "North Depot", "South", INITIAL_VALID_FROM, None, True),
]
CARRIERS = [
    (1, "K1", "Swift", "Gold", INITIAL_VALID_FROM, date(2026, 1, 31), True),
    (2, "K1", "Swift", "Tin", date(2026, 2, 2), None, True),
    *(
        (key, f"K{key}", name, "Tin", INITIAL_VALID_FROM, None, True)
        for key, name in ((3, "Ant"), (4, "bee"), (5, "Cat"))
    ),
]


def date_from_day_number(day_number):
    """Convert a day number to a date, where day 1 is Thursday, 1 January 2026."""
    return JAN + timedelta(days=day_number - 1)


def usd(amount):
    return {"freight_cost_usd": None if amount is None else Decimal(amount)}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on fact and feed rows built from valid defaults and the given overrides."""

    def run_query(query, *columns, facts=(), feed=(), preserve_order=False, **tables):
        dataset = {
            "dim_warehouse": WAREHOUSES,
            "dim_carrier": CARRIERS,
            "landing_files": [
                (f"shipments_{suffix}.csv", HEADER, RUN_TIME) for suffix in "ab"
            ],
            "fact_shipment": [
                {**VALID_FACT, "shipment_id": f"F{n}", **overrides}
                for n, overrides in enumerate(facts, 1)
            ],
            "shipment_feed": [
                {
                    **VALID_CELLS,
                    "source_file": "shipments_a.csv",
                    "line_no": n,
                    "shipment_id": f"S{n}",
                    **overrides,
                }
                for n, overrides in enumerate(feed, 1)
            ],
        }
        result_df = query(spark, write_dataset(tmp_path, dataset | tables))
        return (
            [tuple(row) for row in result_df.collect()]
            if preserve_order
            else collect_sorted_rows(result_df, *columns)
        )

    return run_query


def test_check_foreign_keys(ask):
    boundary_facts = [
        {"date_key": date.fromisoformat(date_str)}
        for date_str in ("2024-12-31", "2025-01-01", "2026-12-31")
    ]
    orphan_fact = {"date_key": date(2027, 1, 1), "warehouse_key": 4, "carrier_key": 0}
    facts = [*boundary_facts, orphan_fact, dict.fromkeys(orphan_fact)]
    assert ask(
        quality.check_foreign_keys,
        "shipment_id",
        "column_name",
        "bad_value",
        facts=facts,
    ) == [
        ("F1", "date_key", "2024-12-31"),
        ("F4", "carrier_key", "0"),
        ("F4", "date_key", "2027-01-01"),
        ("F4", "warehouse_key", "4"),
    ]


def test_discover_pending_files(ask):
    file_names = (
        "shipments_a.csv.csv",
        "shipments_B.csv",
        "shipments_c.CSV",
        "Shipments_d.csv",
        "shipments_e.csv",
    )
    tables = {
        "landing_files": [(name, None, RUN_TIME) for name in file_names],
        "processed_files": [(file_names[-1], None, 0)],
    }
    assert ask(
        quality.discover_pending_files, "load_order", "load_batch_id", **tables
    ) == [
        (1, "shipments_B"),
        (2, "shipments_a"),
    ]


def test_export_daily_csv(ask):
    null_row = dict.fromkeys(STANDARD_CELLS)
    dates = "2026-07-01", "2026-07-01 23:59:59", "2026-02-30"
    feed = [
        *(null_row | {"shipment_date": date_str} for date_str in dates),
        null_row | {"status": ' "a",\n', "remarks": "no cell"},
    ]
    assert ask(plans.export_daily_csv, feed=feed) == [
        ("shipments_2026_07_01.csv", 2, 29),
        ("shipments_undated.csv", 2, 16),
    ]


def test_inject_feed_defects(ask):
    feed = [
        {"source_file": f"{file_number}.csv", "status": "Lost"}
        for file_number in range(1, 6)
        for _ in range(25)
    ]
    rows = ask(
        plans.inject_feed_defects,
        "source_file",
        "row_no",
        "customer_id",
        "currency_code",
        "exception_flag",
        feed=feed,
    )
    (
        duplicated_rows,
        null_customer_rows,
        mixed_case_rows,
        wrong_flag_rows,
        dropped_column_rows,
    ) = ([row for row in rows if row[0][0] == file_stem] for file_stem in "12345")
    assert len(duplicated_rows) == 35
    assert [row[2] for row in null_customer_rows] == [None] * 20 + ["C1"] * 5
    assert [row[3] for row in mixed_case_rows] == ["inr"] * 11 + ["Inr"] * 10 + [
        "INR"
    ] * 4
    assert [row[4] for row in wrong_flag_rows] == ["False"] * 16 + ["True"] * 9
    assert [row[2] for row in dropped_column_rows] == [None] * 25


def test_load_dim_currency(ask):
    currencies = (
        ("eur", "Old", 1),
        ("EUR", "b", 2),
        ("Eur", "Z", 2),
        ("EUR", None, 3),
        ("EURO", "Long", 1),
    )
    quotes = [
        (code, name, JAN, None, datetime(2026, 1, 1, hour))
        for code, name, hour in currencies
    ]
    facts = [{"currency_code": code} for code in ("gbp", "eur", None)]
    assert ask(dimensions.load_dim_currency, facts=facts, exchange_rates=quotes) == [
        ("EUR", "Z"),
        ("GBP", None),
    ]


def test_extend_dim_date(ask):
    date_rows = ask(
        dimensions.extend_dim_date,
        facts=[{"date_key": date(2026, 7, 30)}, {"date_key": date(2026, 8, 3)}],
    )
    assert [row[1:] for row in date_rows[30:]] == [
        (2026, 7, 31, "July     ", "Friday   ", False),
        (2026, 8, 1, "August", "Saturday", True),
        (2026, 8, 2, "August", "Sunday", True),
        (2026, 8, 3, "August", "Monday", False),
    ]


def test_audit_dimension_history(ask):
    overlapping_versions = [
        *WAREHOUSES,
        (4, "W1", "Last Depot", "North", MAR, None, True),
    ]
    facts = [
        {"date_key": date_from_day_number(31)},
        {"date_key": date_from_day_number(32)},
        {"date_key": None},
        {"warehouse_key": 2, "carrier_key": None},
    ]
    versions = ask(
        dimensions.audit_dimension_history,
        facts=facts,
        dim_warehouse=overlapping_versions,
        dim_carrier=CARRIERS[:2],
    )
    assert [row[1:] for row in versions] == [
        (1, "K1", "gap", True, False, 3, 1),
        (2, "K1", "last", False, False, 0, 0),
        (1, "W1", "joined", False, True, 3, 1),
        (2, "W1", "overlap", False, False, 1, 1),
        (3, "W2", "last", False, True, 0, 0),
        (4, "W1", "last", False, False, 0, 0),
    ]


def test_header_drift_report(ask):
    drifted_header = "order_id,shipment_id,b,Status,b," + ",".join(STANDARD_CELLS[2:-1])
    landing_files = [
        (f"shipments_{suffix}.csv", header, RUN_TIME)
        for suffix, header in zip("abc", (HEADER, HEADER, drifted_header))
    ]
    columns = (
        "file_count",
        "row_count",
        "added_columns",
        "dropped_columns",
        "is_reordered",
    )
    layouts = ask(
        quality.header_drift_report,
        *columns,
        feed=[{}, {}],
        landing_files=[*landing_files, ("x.csv", "x", RUN_TIME)],
    )
    assert layouts == [(1, 0, "Status,b", "status", True), (2, 2, "", "", False)]


def test_profile_feed_columns(ask):
    feed = [{"status": status} for status in ("b", "b", "B", "B", "📦 ", "NA", None)]
    profile = {
        column: tuple(stats)
        for column, *stats in ask(quality.profile_feed_columns, feed=feed)
    }
    assert (profile["status"], profile["remarks"]) == (
        (2, 5, 3, 2, "B", 2),
        (7, 0, 0, None, None, None),
    )


def test_count_silent_repairs(ask):
    raw_rows = (
        ("NA", "TRUE", "Delivered"),
        ("usd", "false", None),
        ("gbp", "True", "Lost"),
        ("INR ", "yes", "Lost"),
    )
    feed = [
        dict(zip(("currency_code", "exception_flag", "status"), row))
        for row in raw_rows
    ]
    counts = ask(quality.count_silent_repairs, feed=feed)
    assert counts == [
        ("shipments_a.csv", 4, 1, 2, 2, 3, 2),
        ("shipments_b.csv", 0, 0, 0, 0, 0, 0),
    ]


def test_duplicate_conflicts(ask):
    feed = [
        {"weight_kg": "-0.01"},
        {"remarks": "NA"},
        {"shipment_id": "S1", "weight_kg": "0", "order_id": "O2"},
    ]
    conflicts = ask(
        quality.duplicate_conflicts,
        feed=[*feed, {"shipment_id": "S2"}, *[{"shipment_id": None}] * 2],
    )
    assert [row[1:] for row in conflicts] == [
        ("S1", 2, 1, "order_id,weight_kg", True),
        ("S2", 2, 2, "", False),
    ]


def test_late_arrival_report(ask):
    landing_files = [
        (f"shipments_{delay}.csv", HEADER, datetime(2026, 7, 1, 23) + timedelta(delay))
        for delay in (-1, 7, 8, 30)
    ]
    feed = [
        {"source_file": f"shipments_{delay}.csv"}
        for delay in [-1] * 10 + [7] * 8 + [8, 30]
    ]
    feed.append({"source_file": "shipments_30.csv", "shipment_id": "S11"})
    assert ask(quality.late_arrival_report, feed=feed, landing_files=landing_files) == [
        (date(2026, 7, 1), 20, 2, -1, 8, 30)
    ]


def test_dq_rate_alerts(ask):
    runs = (1, 100, 10), (29, 100, 30), (29, 100, 31), (29, 0, 5), (58, 100, 99)
    run_summaries = [
        (
            run_id,
            "f",
            datetime.combine(date_from_day_number(day), RUN_TIME.time()),
            read_count,
            0,
            1,
            invalid_count - 1,
            0,
        )
        for run_id, (day, read_count, invalid_count) in enumerate(runs)
    ]
    alerts = ask(
        quality.dq_rate_alerts,
        "run_id",
        "baseline_share",
        "is_alert",
        dq_run_summary=run_summaries,
    )
    assert alerts == [
        (0, None, False),
        (1, 0.1, False),
        (2, 0.1, True),
        (4, None, False),
    ]


def test_audit_usd_pricing(ask):
    facts = [
        {},
        usd("12.70"),
        {"currency_code": "eur"},
        usd(None),
        {"freight_cost_local": None, **usd(None)},
    ]
    assert ask(
        billing.audit_usd_pricing, "shipment_id", "expected_usd", "cause", facts=facts
    ) == [
        ("F2", Decimal("12.71"), "other"),
        ("F3", Decimal("11.02"), "fallback_rate"),
        ("F4", Decimal("12.71"), "null_mismatch"),
    ]


def test_reprice_at_daily_rates(ask):
    rates = (2, 70, 1), (2, 64, 2), (2, 60, 2), (3, 0, 1), (4, 90, 1)
    quotes = [
        (
            "inr",
            None,
            date_from_day_number(day),
            Decimal(rate),
            datetime(2026, 2, 1, hour),
        )
        for day, rate, hour in rates
    ]
    facts = [
        {"date_key": date_from_day_number(day), "currency_code": None}
        for day in (1, 3, 4)
    ]
    assert ask(billing.reprice_at_daily_rates, facts=facts, exchange_rates=quotes) == [
        ("F1", None, None, None, None),
        ("F2", date_from_day_number(2), 64, Decimal("16.88"), Decimal("4.17")),
        ("F3", date_from_day_number(4), 90, 12, Decimal("-0.71")),
    ]


def test_carrier_scorecard(ask):
    facts = [
        usd("1"),
        {"carrier_key": 2, "customer_id": "c1", **usd("4")},
        {"weight_kg": Decimal(0), **usd("9")},
    ]
    facts += [
        {"customer_id": None, **usd("10")},
        {"exception_flag": True, **usd(None)},
        usd(None),
        {"date_key": None},
    ]
    assert ask(reports.carrier_scorecard, facts=facts) == [
        ("K1", JAN, 6, 2, Decimal("16.67"), 4, 2.0)
    ]


def test_carrier_tier_monthly_cost(ask):
    facts = [
        {"date_key": date_from_day_number(31), "carrier_key": 2},
        {"date_key": date_from_day_number(32)},
        {"date_key": date_from_day_number(33), "exception_flag": True},
    ]
    tiers = ask(
        reports.carrier_tier_monthly_cost,
        "service_tier",
        "month",
        "exception_count",
        facts=facts,
    )
    assert tiers == [(None, FEB, 0), ("Gold", JAN, 0), ("Tin", FEB, 1)]


def test_top_carriers_per_warehouse(ask):
    facts = [{"carrier_key": key} for key in (1, 1, 2, 3, 4, 5, 99)]
    ranks = ask(
        reports.top_carriers_per_warehouse,
        "carrier_rank",
        "carrier_name",
        "share_percentage",
        facts=facts,
    )
    assert ranks == [
        (1, "Swift", 50),
        (2, "Ant", Decimal("16.67")),
        (3, "Cat", Decimal("16.67")),
    ]


def test_rolling_exception_rate(ask):
    facts = [
        {"date_key": date_from_day_number(1), "exception_flag": True},
        *(
            {"date_key": date_from_day_number(day), "carrier_key": 2}
            for day in (28, 28, 29)
        ),
    ]
    windows = [row[2:] for row in ask(reports.rolling_exception_rate, facts=facts)]
    assert windows == [
        (date_from_day_number(1), 1, 1, 1, 100),
        (date_from_day_number(28), 2, 3, 1, Decimal("33.33")),
        (date_from_day_number(29), 1, 3, 0, 0),
    ]


def test_region_cost_rollup(ask):
    facts = [
        usd("1"),
        {"date_key": None, **usd("2")},
        {"warehouse_key": 3, **usd(None)},
        {"warehouse_key": 9},
    ]
    assert ask(reports.region_cost_rollup, facts=facts) == [
        ("month", "North", "North Depot", None, 1, 2),
        ("month", "North", "North Depot", JAN, 1, 1),
        ("month", "South", "North Depot", JAN, 1, None),
        ("region", "North", None, None, 2, 3),
        ("region", "South", None, None, 1, None),
        ("total", None, None, None, 3, 3),
        ("warehouse", "North", "North Depot", None, 2, 3),
        ("warehouse", "South", "North Depot", None, 1, None),
    ]


def test_warehouse_monthly_growth(ask):
    facts = (
        [{"date_key": date(2025, 3, 9)}] * 3
        + [{}] * 32
        + [{"date_key": MAR, "warehouse_key": 2}]
    )
    assert [row[1:] for row in ask(reports.warehouse_monthly_growth, facts=facts)] == [
        (date(2025, 3, 1), 3, None, None, None, None),
        (JAN, 32, 3, Decimal("966.67"), None, None),
        (MAR, 1, 32, Decimal("-96.88"), 3, Decimal("-66.67")),
    ]


def test_warehouse_silent_days(ask):
    facts = [
        {"date_key": date_from_day_number(day), "warehouse_key": 1 + day % 2}
        for day in (1, 2, 4, 9, 366)
    ]
    assert ask(reports.warehouse_silent_days, facts=facts) == [
        ("W1", date_from_day_number(3), date_from_day_number(3), 1),
        ("W1", date_from_day_number(5), date_from_day_number(8), 4),
    ]


def test_weekday_volume_profile(ask):
    facts = [
        {"date_key": date_from_day_number(1), "exception_flag": True},
        {"date_key": date_from_day_number(8), "warehouse_key": 3},
        {"date_key": date_from_day_number(366)},
    ]
    profile = {
        row[1]: row[2:]
        for row in ask(reports.weekday_volume_profile, facts=facts)
        if row[0] == "W1"
    }
    assert len(profile) == 7
    assert (profile["Thursday"], profile["Sunday"]) == (
        (False, 2, 1, 1, 0.5),
        (True, 1, 0, 0, 0),
    )


def test_customer_spend_ranking(ask):
    customer_costs = (
        ("a", "5"),
        ("B", "7"),
        ("B", "-2"),
        ("c", None),
        ("d", "-2"),
        (None, "100"),
    )
    assert ask(
        reports.customer_spend_ranking,
        facts=[
            {"customer_id": customer_id, **usd(cost)}
            for customer_id, cost in customer_costs
        ],
    ) == [
        ("B", 2, 5, 1, 5, 0.625),
        ("a", 1, 5, 2, 10, 1.25),
        ("c", 1, 0, 3, 10, 1.25),
        ("d", 1, -2, 4, 8, 1.0),
    ]


def test_lane_cost_summary(ask):
    feed = [
        {"carrier": "Former"},
        {"shipment_id": "S1"},
        {"currency_code": "inr", "distance_km": "300", "status": None},
    ]
    feed += [{"currency_code": "USD"}, {"distance_km": "0"}, {"origin_city": "NA"}]
    assert ask(reports.lane_cost_summary, feed=feed) == [
        ("Aton", "Beeton", "Swift", 4, 1, 5.0)
    ]


def test_order_fulfilment(ask):
    reassigned_shipment = {
        "shipment_id": "S1",
        "order_id": "O2",
        "status": "delivered",
        "shipment_date": "soon",
        "carrier": None,
    }
    feed = [
        {},
        {},
        {"status": "Lost", "shipment_date": "2026-07-09", "carrier": "Ant"},
        reassigned_shipment,
        {"order_id": "O3"},
    ]
    assert ask(reports.order_fulfilment, feed=feed) == [
        ("O1", 2, 1, 2, "partial", date(2026, 7, 1), date(2026, 7, 9)),
        ("O2", 1, 0, 0, "none", None, None),
        ("O3", 1, 1, 1, "complete", date(2026, 7, 1), date(2026, 7, 1)),
    ]
