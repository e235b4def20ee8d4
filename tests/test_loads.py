import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from freightmart.dimensions.jobs import load_dim_date
from freightmart.plans import commit
from freightmart.plans.calendar_extension import (
    load_with_extension,
    summarize_file_loads,
)
from freightmart.plans.corrections import reload_files, upsert_corrections
from freightmart.plans.incremental_load import LoadStopped, run_load
from freightmart.plans.tolerant_load import REJECTED_ROWS_TABLE, run_tolerant_load
from freightmart.quality.jobs import replay_quarantine
from freightmart.quality.monitoring import compute_ledger_totals, reconcile_ledger
from freightmart.quality.regional_dates import REGIONAL_FORMATS
from freightmart.schemas import (
    CARRIER_MASTER,
    PROCESSED_FILES,
    ROW_COUNTS,
    SHIPMENT_QUARANTINE,
    STANDARD_CELLS,
    WAREHOUSE_MASTER,
)
from freightmart.settings import Calendar, LoadSettings
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import StoredTable
from tests.brute_force import parse_csv
from tests.builders import (
    RUN_TIME,
    VALID_CELLS,
    make_facts,
    make_feed,
    make_df,
    make_headers,
    collect_sorted_rows,
    make_seeded_star,
    write_shipments,
)

WRITTEN_TABLES = (
    "fact_shipment",
    "shipment_quarantine",
    "dq_run_summary",
    "processed_files",
)


@pytest.fixture
def star(spark, tmp_path):
    """Return a star schema with one committed fact row and two uncommitted rows from an interrupted load."""
    star = make_seeded_star(spark, tmp_path / "star")
    uncommitted_rows = {"shipment_id": "A1", "source_file": "shipments_a.csv"}, {
        "source_file": None
    }
    star["fact_shipment"].append(
        make_facts(spark, {"shipment_id": "OLD"}, *uncommitted_rows)
    )
    star["processed_files"].append(
        make_df(spark, PROCESSED_FILES, [("shipments_old.csv", None, 1)])
    )
    return star


@pytest.fixture
def landing(tmp_path):
    """Return a landing folder with one loadable file: a clean, a duplicate, a rejected and a quarantined row."""
    write_shipments(
        tmp_path / "landing/shipments_a.csv",
        {
            "shipment_id": "A1",
            "status": "In Transit",
            "exception_flag": "False",
            "currency_code": "eur",
        },
        {"shipment_id": "A1"},
        {"shipment_id": "A2", "customer_id": "NA", "shipment_date": "never"},
        {"shipment_id": "A3", "carrier": "Stranger"},
    )
    return tmp_path / "landing"


def read_written_tables(star):
    return {name: collect_sorted_rows(star[name].read()) for name in WRITTEN_TABLES}


def test_each_file_is_loaded_once(star, landing):
    write_shipments(
        landing / "shipments_b.csv.csv",
        {"shipment_id": "B1"},
        columns=sorted(STANDARD_CELLS),
    )
    write_shipments(
        landing / "shipments_c.csv", {"weight_kg": "heavy"}, columns=STANDARD_CELLS[:-1]
    )
    write_shipments(landing / "shipments_d.csv")
    write_shipments(landing / "shipments_old.csv", {"shipment_id": "EDITED"})
    write_shipments(landing / "shipments_e.CSV", {"shipment_id": "E1"})

    result = run_load(str(landing), star, RUN_TIME)
    result.raise_if_stopped()
    assert collect_sorted_rows(
        result.files, "file_name", "outcome", "missing_columns", "run_id"
    ) == [
        ("shipments_a.csv", "loaded", "", 1),
        ("shipments_b.csv.csv", "loaded", "", 2),
        ("shipments_c.csv", "rejected", "status", None),
        ("shipments_d.csv", "loaded", "", 3),
        ("shipments_e.CSV", "ignored", None, None),
        ("shipments_old.csv", "skipped", None, None),
    ]
    common_values = 1, 1, date(2026, 7, 1), "C1", "Beeton", "Van", Decimal("2.5"), 1000
    assert collect_sorted_rows(result.facts) == [
        (
            "A1",
            *common_values,
            "EUR",
            Decimal("11.02"),
            True,
            datetime(2026, 7, 1),
            "shipments_a.csv",
            "shipments_a",
        ),
        (
            "B1",
            *common_values,
            "INR",
            Decimal("12.71"),
            False,
            datetime(2026, 7, 1),
            "shipments_b.csv.csv",
            "shipments_b",
        ),
    ]
    snapshot = read_written_tables(star)
    assert snapshot["dq_run_summary"] == [
        (1, "shipments_a.csv", RUN_TIME, 4, 1, 1, 1, 1),
        (2, "shipments_b.csv.csv", RUN_TIME, 1, 1, 0, 0, 0),
        (3, "shipments_d.csv", RUN_TIME, 0, 0, 0, 0, 0),
    ]
    assert [row[1:] for row in snapshot["processed_files"]] == [
        (RUN_TIME, 1),
        (RUN_TIME, 1),
        (RUN_TIME, 0),
        (None, 1),
    ]

    assert run_load(str(landing), star, datetime(2026, 8, 2)).facts.count() == 0
    assert read_written_tables(star) == snapshot

    write_shipments(landing / "shipments_0_late.csv", {"shipment_id": "LATE"})
    assert collect_sorted_rows(
        run_load(str(landing), star, RUN_TIME).facts, "shipment_id"
    ) == [("LATE",)]


def test_invalid_file_stops_load_after_committing_earlier_files(
    star, landing, as_if_huge
):
    write_shipments(
        landing / "shipments_b.csv",
        {"shipment_id": "A1"},
        {"shipment_id": "OLD"},
        {"shipment_id": ""},
        {"shipment_id": "B4", "shipment_date": "2027-01-01"},
        {"shipment_id": "B4", "shipping_cost": "on account"},
        {"shipment_id": "B6", "currency_code": "EURO"},
        {"shipment_id": "A3"},
    )
    write_shipments(landing / "shipments_c.csv", {"shipment_id": "C1"})
    write_shipments(landing / "shipments_d.csv", {"shipment_id": "OLD"})

    result = run_load(str(landing), star, RUN_TIME)
    assert [row[1] for row in collect_sorted_rows(result.files)] == [
        "loaded",
        "failed",
        "not_reached",
        "not_reached",
    ]
    assert collect_sorted_rows(
        result.faults, "line_no", "column_name", "problem", "raw_value"
    ) == [
        (1, "shipment_id", "repeated_across_files", "A1"),
        (2, "shipment_id", "already_loaded", "OLD"),
        (3, "shipment_id", "missing", None),
        (4, "shipment_date", "outside_calendar", "2027-01-01"),
        (5, "shipping_cost", "unreadable", "on account"),
        (6, "currency_code", "too_long", "EURO"),
    ]
    assert collect_sorted_rows(star["fact_shipment"].read(), "shipment_id") == [
        ("A1",),
        ("OLD",),
    ]
    with pytest.raises(LoadStopped, match=r"shipments_b\.csv: currency_code too_long"):
        result.raise_if_stopped()


@pytest.mark.parametrize(
    "write",
    ["append_fact", "store_quarantine", "record_dq_summary", "record_processed"],
)
def test_load_can_be_retried_after_any_write_failure(
    spark, star, landing, monkeypatch, write
):
    def raise_connection_error(*_):
        raise ConnectionError

    previous_ledger = star["processed_files"].read()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(commit, write, raise_connection_error)
        run_load(str(landing), star, RUN_TIME)
    assert star["processed_files"].read().count() == 1

    run_load(str(landing), StarSchema(spark, star.location), RUN_TIME)
    facts, quarantine, audit, ledger = (star[name].read() for name in WRITTEN_TABLES)
    assert collect_sorted_rows(facts, "shipment_id", "currency_code") == [
        ("A1", "EUR"),
        ("OLD", "INR"),
    ]
    assert collect_sorted_rows(quarantine, "shipment_id") == [("A3",)]
    assert collect_sorted_rows(audit, "run_id", *ROW_COUNTS) == [(1, 4, 1, 1, 1, 1)]
    assert collect_sorted_rows(
        compute_ledger_totals(ledger, facts, previous_ledger)
    ) == [
        ("shipments_a.csv", True, 1, 1, Decimal("2.5")),
        ("shipments_old.csv", False, 1, 1, Decimal("2.5")),
    ]


def test_tolerant_load_writes_invalid_rows_to_rejected_table(spark, star):
    feed = make_feed(
        spark,
        {"shipment_id": "A1", "shipment_date": "soon"},
        {"shipment_id": "OLD"},
        {"shipment_id": "A1", "source_file": "shipments_b.csv"},
        {"shipment_id": "A1", "source_file": "shipments_c.csv"},
    )
    headers = make_headers(
        spark,
        "shipments_a.csv",
        "shipments_b.csv",
        "shipments_c.csv",
        "shipments_no_rows.csv",
    )
    outcomes = collect_sorted_rows(
        run_tolerant_load(headers, feed, star, RUN_TIME), "line_no", "outcome"
    )
    assert outcomes == [(1, "unfit"), (2, "id_taken"), (3, "loaded"), (4, "id_taken")]

    snapshot = read_written_tables(star)
    assert run_tolerant_load(headers, feed, star, RUN_TIME).count() == 0
    assert read_written_tables(star) == snapshot
    rejected_df = spark.read.parquet(f"{star.location}/{REJECTED_ROWS_TABLE}")
    assert collect_sorted_rows(rejected_df, "line_no", "shipment_date") == [
        (1, "soon"),
        (2, "2026-07-01"),
        (4, "2026-07-01"),
    ]
    findings = reconcile_ledger(
        *(
            star[name].read()
            for name in ("processed_files", "dq_run_summary", "fact_shipment")
        )
    )
    assert collect_sorted_rows(findings.groupBy("finding").count()) == [
        ("no_audit", 1),
        ("ok", 4),
    ]


def test_upsert_replaces_entire_fact_row_and_is_idempotent(spark, star):
    correction = {
        "shipment_id": "OLD",
        "source_file": "shipments_resend.csv",
        "shipping_cost": None,
    }
    feed = make_feed(
        spark,
        {"shipment_id": "OLD", "shipping_cost": "5"},
        correction,
        {"shipment_id": "NEW"},
    )
    headers = make_headers(spark, "shipments_a.csv", "shipments_resend.csv")
    result = upsert_corrections(headers, feed, star, RUN_TIME)
    assert collect_sorted_rows(
        result, "shipment_id", "merge_action", "freight_cost_local"
    ) == [
        ("A1", "kept", 1000),
        ("F0003", "kept", 1000),
        ("NEW", "inserted", 1000),
        ("OLD", "updated", None),
    ]
    snapshot = read_written_tables(star)
    assert [row[2] for row in snapshot["processed_files"]] == [2, 1, 1]
    upsert_corrections(headers, feed, star, datetime(2026, 8, 2))
    assert read_written_tables(star) == snapshot


def test_load_after_upsert_preserves_all_shipments(spark, star, landing):
    run_load(str(landing), star, RUN_TIME)
    correction = {"shipment_id": "A1", "source_file": "shipments_resend.csv"}
    write_shipments(landing / "shipments_resend.csv", correction)
    upsert_corrections(
        make_headers(spark, "shipments_resend.csv"),
        make_feed(spark, correction),
        star,
        RUN_TIME,
    )
    run_load(str(landing), star, RUN_TIME).raise_if_stopped()
    stored_rows = collect_sorted_rows(
        star["fact_shipment"].read(), "shipment_id", "source_file"
    )
    assert stored_rows == [("A1", "shipments_resend.csv"), ("OLD", "shipments_old.csv")]


def test_rerun_without_new_files_skips_fact_scan_unless_table_changed(
    spark, star, landing, monkeypatch
):
    run_load(str(landing), star, RUN_TIME)
    with monkeypatch.context() as patch:
        patch.delattr(StoredTable, "rewrite")
        assert run_load(str(landing), star, RUN_TIME).facts.inputFiles() == []
    star["fact_shipment"].append(make_facts(spark, {"source_file": "unledgered.csv"}))
    run_load(str(landing), star, RUN_TIME)
    assert collect_sorted_rows(star["fact_shipment"].read(), "shipment_id") == [
        ("A1",),
        ("OLD",),
    ]


def test_file_is_not_loaded_until_date_dimension_covers_its_dates(star, landing):
    for first_day, last_day in (1, 2), (4, 31):
        load_dim_date(star, Calendar(date(2026, 7, first_day), date(2026, 7, last_day)))
    for name, shipment_date in (
        ("b", "2026-07-03"),
        ("c", "2027-01-05"),
        ("d", "2027-01-06"),
    ):
        write_shipments(
            landing / f"shipments_{name}.csv",
            {"shipment_id": name, "shipment_date": shipment_date},
        )
    runs = load_with_extension(str(landing), star, RUN_TIME, date(2027, 1, 5))
    assert [collect_sorted_rows(run.faults, "raw_value") for run in runs] == [
        [("2026-07-03",)],
        [("2027-01-06",)],
    ]
    assert [
        row[1:] for row in collect_sorted_rows(summarize_file_loads(star, runs))
    ] == [
        (1, 0, 1, date(2026, 7, 1)),
        (2, 1, 1, date(2026, 7, 3)),
        (2, 0, 1, date(2027, 1, 5)),
        (None, 1, 0, None),
    ]


def test_date_format_is_inferred_per_file_from_first_parseable_date(star, landing):
    for name, first_date in ("b", "13/07/2026"), ("c", "07/13/2026T08:00:00"):
        dates = first_date, "02/03/2026"
        write_shipments(
            landing / f"shipments_{name}.csv",
            *({"shipment_id": name + day, "shipment_date": day} for day in dates),
        )
    facts = run_load(
        str(landing), star, RUN_TIME, LoadSettings(date_formats=REGIONAL_FORMATS)
    ).facts
    loaded_dates = [
        f"{day:%m-%d}"
        for _, day in collect_sorted_rows(facts, "source_file", "date_key")
    ]
    assert loaded_dates == ["07-01", "03-02", "07-13", "02-03", "07-13"]


def test_quarantine_replay_is_lossless_and_loads_correction_for_duplicate_id(
    spark, star, tmp_path
):
    def quarantine_and_replay(*entries):
        rows = [
            (
                overrides["shipment_id"],
                None,
                json.dumps(VALID_CELLS | overrides),
                file_name,
                None,
            )
            for file_name, overrides in entries
        ]
        star["shipment_quarantine"].append(make_df(spark, SHIPMENT_QUARANTINE, rows))
        replay_quarantine(
            star,
            make_df(spark, WAREHOUSE_MASTER, []),
            make_df(spark, CARRIER_MASTER, []),
            str(replay_dir),
        )

    replay_dir = tmp_path / "released"
    quarantine_and_replay(
        ("shipments_a.csv", {"shipment_id": "Q1", "status": "Lost"}),
        ("shipments_resend.csv", {"shipment_id": "Q1"}),
    )
    quarantine_and_replay(("shipments_a.csv", {"shipment_id": "Q2", "dock": "seven"}))
    records = [
        record
        for path in replay_dir.iterdir()
        for record in parse_csv(path.read_text())[1]
    ]
    assert Counter(
        (record["shipment_id"], record.get("dock")) for record in records
    ) == {
        ("Q1", None): 2,
        ("Q2", "seven"): 1,
    }
    assert star["shipment_quarantine"].read().count() == 0
    assert collect_sorted_rows(
        run_load(str(replay_dir), star, RUN_TIME).facts, "shipment_id", "exception_flag"
    ) == [
        ("Q1", False),
        ("Q2", False),
    ]


def test_reload_reassigns_id_only_if_removed_from_original_file(spark, star):
    star["fact_shipment"].append(make_facts(spark, {"shipment_id": "STAYS"}))
    star["processed_files"].append(
        make_df(spark, PROCESSED_FILES, [("shipments_b.csv", None, 0)])
    )
    file_id_pairs = ("b", "OLD"), ("b", "STAYS"), ("old", "STAYS")
    feed = make_feed(
        spark,
        *(
            {"source_file": f"shipments_{suffix}.csv", "shipment_id": shipment_id}
            for suffix, shipment_id in file_id_pairs
        ),
    )
    headers = make_headers(spark, "shipments_b.csv", "shipments_old.csv")
    changes = collect_sorted_rows(
        reload_files(headers, feed, star, RUN_TIME),
        "source_file",
        "shipment_id",
        "change_kind",
    )
    assert changes == [
        ("shipments_b.csv", "OLD", "added"),
        ("shipments_old.csv", "OLD", "removed"),
    ]
    assert reload_files(headers, feed, star, RUN_TIME).count() == 0


def test_reloaded_file_replaces_only_its_own_facts(spark, star):
    feed = make_feed(
        spark,
        *(
            {"source_file": "shipments_old.csv", "shipment_id": shipment_id}
            for shipment_id in ("N1", "N2", "A1")
        ),
    )
    changes = reload_files(
        make_headers(spark, "shipments_old.csv"), feed, star, RUN_TIME
    )
    assert collect_sorted_rows(changes, "shipment_id", "change_kind") == [
        ("N1", "added"),
        ("N2", "added"),
        ("OLD", "removed"),
    ]
    assert collect_sorted_rows(
        star["fact_shipment"].read(), "shipment_id", "source_file"
    ) == [
        ("A1", "shipments_a.csv"),
        ("F0003", None),
        ("N1", "shipments_old.csv"),
        ("N2", "shipments_old.csv"),
    ]
    assert collect_sorted_rows(star["processed_files"].read()) == [
        ("shipments_old.csv", RUN_TIME, 2)
    ]
