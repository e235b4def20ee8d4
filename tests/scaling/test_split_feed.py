from pyspark.sql.functions import col, expr

from freightmart.quality.jobs import split_feed
from freightmart.schemas import FEED_CELLS, FEED_ORDER
from freightmart.sources.filesystem import FileSystem
from tests.builders import dimensions, make_feed, collect_sorted_rows
from tests.growth import shuffles_only_keys, capture_write_shuffles


def test_split_feed_shuffles_only_keys(spark, tmp_path):
    with capture_write_shuffles(spark) as shuffles:
        tagged_df = split_feed(
            make_feed(spark, {}, {}, {"shipment_id": "S1"}),
            *dimensions(spark),
            str(tmp_path),
        )
    assert tagged_df.columns == [*FEED_ORDER, *FEED_CELLS, "verdict", "first_line_no"]
    expected = [(1, "clean", 1), (2, "clean", 2), (3, "duplicate", 1)]
    assert (
        collect_sorted_rows(tagged_df, "line_no", "verdict", "first_line_no")
        == expected
    )
    assert shuffles_only_keys(shuffles)


def test_split_feed_scratch_usage_does_not_exceed_output_size(
    spark, tmp_path, monkeypatch
):
    scratch_bytes = []
    original_remove_folder = FileSystem.remove_folder

    def remove_folder_spy(fs, folder):
        scratch_bytes.append(fs.measure(folder)[1])
        original_remove_folder(fs, folder)

    monkeypatch.setattr(FileSystem, "remove_folder", remove_folder_spy)
    varied_columns = (
        "customer_id",
        "origin_city",
        "destination_city",
        "vehicle_type",
        "status",
        "remarks",
    )
    column_exprs = {
        name: expr(f"concat('{name} ', pmod(hash(id, '{name}'), 30))")
        for name in varied_columns
    }
    column_exprs |= {"line_no": col("id"), "shipment_id": expr("concat('S', id)")}
    feed = (
        spark.range(50_000, numPartitions=1)
        .crossJoin(make_feed(spark, {}))
        .withColumns(column_exprs)
        .drop("id")
    )
    assert split_feed(feed, *dimensions(spark), str(tmp_path)).count() == 50_000
    assert (
        0
        < sum(scratch_bytes)
        <= FileSystem(spark, str(tmp_path)).measure(str(tmp_path))[1]
    )
