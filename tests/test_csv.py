import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from freightmart.plans.exchange import export_feed, measure_export, scan_shipments
from freightmart.schemas import CARRIER_MASTER, WAREHOUSE_MASTER
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.csv_records import scan_large_files
from freightmart.sources.csv_writer import export_csv, write_csv_files
from tests.brute_force import parse_csv
from tests.builders import (
    make_feed,
    make_df,
    largest_partition_share,
    collect_sorted_rows,
    write_shipments,
)

RECORD_SCHEMA = "source_file string, line_no long, a string, b string"

# Synthetic files, each covering a different edge case.
EDGE_CASE_FILES = {
    "plain.csv": "a,b\n1,2\n3,4\n",
    "reordered [+%20] 'é' ${spark.master}.csv": "extra,b,a\r\nx,2,1\r\n\r\ny,4,3",
    "byte_order_mark.csv": '\ufeff"a",b\n1,2\r\n',
    "blank_lines.csv": '\n\r\na,b\n\n1,2\n\r\n,\n \n""\n',
    "ragged.csv": "a,b\r\n1\r\n1,2,3\r\n1,\r\n" + "1," * 99 + "\r\n",
    "quoted.csv": 'a,b\r\n"x,""y""","two\r\nlines"\r\n" padded ","\n\n"\r\nback\\,"\\"\r\n#hash,""""\r\n',
    "repeated_name.csv": "a,a,B, b\n1,2,3,4\n",
    "wide.csv": ",".join(f"c{index}" for index in range(70))
    + ",b\n"
    + "," * 70
    + "far\n",
    "inch_marks.csv": 'a,b\n5" pipe,1\nplain,2\n7" pipe,3\n',
    "unnamed_columns.csv": "a" + "," * 31 + "b\n1" + "," * 31 + "2\n",
    "quoted_returns.csv": 'a,b\n"1\r","2\r"\n"3\r","4\r"\r\n5,"\r"',
    "inch_mark_and_break.csv": 'a,b\n5" pipe,"x\ny"\n' * 60,
    "_underscore.csv": "a,b\n1,2\n",
    ".dot": "a,b\n1,2\n",
    "at_10:00.csv": "a,b\n1,2\n",
    "header_only.csv": "a,b",
    "empty.csv": "",
}


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def random_cell(rng):
    return "".join(
        rng.choices(
            ["x", "é", "📦", " ", ",", '"', "\n", "\r\n", "\r", "\\", "NA"],
            k=rng.randrange(5),
        )
    )


def random_csv_text(rng, num_records):
    buffer = io.StringIO()
    for record in [
        ["b", "c", "a"],
        *(
            [random_cell(rng) for _ in range(rng.randrange(5))]
            for _ in range(num_records)
        ),
    ]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(record)
    return buffer.getvalue()


def read_folder(spark, folder, **options):
    return read_csv_files(
        list_folder(spark, str(folder)),
        str(folder),
        StructType.fromDDL(RECORD_SCHEMA),
        **options,
    )


@pytest.mark.parametrize("split_above_bytes", [10**6, 0], ids=["whole", "split"])
def test_each_file_is_parsed_using_its_own_header(
    spark, tmp_path, small_splits, split_above_bytes
):
    contents = EDGE_CASE_FILES | {"random.csv": random_csv_text(random.Random(0), 800)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    files = read_folder(spark, tmp_path, split_above_bytes=split_above_bytes)

    expected = {name: parse_csv(content) for name, content in sorted(contents.items())}
    assert collect_sorted_rows(files.headers) == [
        (name, header) for name, (header, _) in expected.items()
    ]
    assert collect_sorted_rows(files.records) == [
        (name, line_no, record.get("a"), record.get("b"))
        for name, (_, records) in expected.items()
        for line_no, record in enumerate(records, 1)
    ]


def test_large_multiline_file_with_unescaped_quote_is_split_across_partitions(
    spark, tmp_path, small_splits, as_if_huge
):
    (tmp_path / "large.csv").write_bytes(
        ('5" pipe\n' + random_csv_text(random.Random(1), 800)).encode()
    )
    assert (
        largest_partition_share(scan_large_files(spark, [str(tmp_path / "large.csv")]))
        < 0.25
    )


def test_files_missing_a_required_column_are_skipped(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("a,b\n1,2\n")
    (tmp_path / "short.csv").write_text("a\n1\n")
    records = read_folder(spark, tmp_path, required=["b"]).records
    assert collect_sorted_rows(records) == [("whole.csv", 1, "1", "2")]
    assert [path.rpartition("/")[2] for path in records.inputFiles()] == ["whole.csv"]


def test_files_excluded_from_listing_are_not_opened(spark, tmp_path):
    (tmp_path / "wanted.csv").write_text("a\n1\n")
    # Not a valid gzip file, so reading it would fail.
    (tmp_path / "broken.csv.gz").write_text("a\n2\n")
    (tmp_path / "year=2025").mkdir()
    (tmp_path / "year=2025/wanted.csv").write_text("a\n3\n")
    listing = list_folder(spark, str(tmp_path)).filter("file_name = 'wanted.csv'")
    assert collect_sorted_rows(
        read_csv_files(
            listing, str(tmp_path), StructType.fromDDL(RECORD_SCHEMA)
        ).records,
        "a",
    ) == [("1",)]


def test_empty_folder_returns_no_rows_and_preserves_schema(spark, tmp_path):
    empty_df = scan_shipments(spark, str(tmp_path))
    write_shipments(tmp_path / "one.csv", {"weight_kg": "8 kg", "customer_id": "NA"})
    populated_df = scan_shipments(spark, str(tmp_path))
    assert empty_df.count() == 0
    assert empty_df.dtypes == populated_df.dtypes
    assert collect_sorted_rows(
        populated_df,
        "source_file",
        "record_no",
        "weight_kg",
        "customer_id",
        "distance_km",
    ) == [("one.csv", 1, None, None, 100.0)]


def test_write_csv_files_preserves_headers_row_order_and_values(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(0)
    large_file_rows = [
        ("large.csv", line_no, random_cell(rng) or None, random_cell(rng) + "\r")
        for line_no in range(1, 2001)
    ]
    records = make_df(
        spark,
        RECORD_SCHEMA,
        [
            *rng.sample(large_file_rows, len(large_file_rows)),
            ("narrow.csv", 5, None, "dropped"),
        ],
    )
    headers = {
        "large.csv": ["b", 'odd, "name"', "a"],
        "narrow.csv": ["a"],
        "no_rows.csv": ["a", "b"],
        "empty.csv": [],
    }
    write_csv_files(
        records,
        make_df(spark, "file_name string, columns array<string>", headers.items()),
        str(tmp_path),
    )

    output_files = {
        path.name: parse_csv(path.read_bytes().decode()) for path in tmp_path.iterdir()
    }
    assert {name: header for name, (header, _) in output_files.items()} == headers
    assert [(record["a"], record["b"]) for record in output_files["large.csv"][1]] == [
        row[2:] for row in large_file_rows
    ]
    assert output_files["narrow.csv"][1] == [{"a": None}]


def test_export_overwrites_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for text in "first", ' say "NA",\n\\ ':
        df = make_df(spark, RECORD_SCHEMA, [("out.csv", 1, text, None)])
        export_csv(df, str(tmp_path), col("source_file"), ["a", "b"], col("line_no"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["notes.txt", "out.csv"]
    assert parse_csv((tmp_path / "out.csv").read_text()) == (
        ["a", "b"],
        [{"a": text, "b": None}],
    )


def test_reexport_removes_stale_daily_files_and_reports_only_current_output(
    spark, tmp_path
):
    write_shipments(tmp_path / "shipments_foreign.csv", {})
    master_dfs = make_df(spark, CARRIER_MASTER, []), make_df(
        spark, WAREHOUSE_MASTER, []
    )
    for shipment_date in "unknown", "2026-07-01":
        export_feed(
            make_feed(spark, {"shipment_date": shipment_date}),
            *master_dfs,
            str(tmp_path),
        )
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "shipments_2026_07_01.csv",
        "shipments_foreign.csv",
    ]
    assert collect_sorted_rows(
        measure_export(spark, str(tmp_path)), "file_name", "row_count"
    ) == [("shipments_2026_07_01.csv", 1)]


def test_export_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(PySparkException, match="not a plain file name"):
        export_csv(
            spark.range(1),
            str(tmp_path / "out"),
            lit("../escape.csv"),
            ["id"],
            col("id"),
        )
