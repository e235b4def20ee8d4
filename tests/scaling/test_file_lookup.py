from freightmart.operators import joins
from freightmart.schemas import SHIPMENT_FEED
from freightmart.sources.csv_reader import list_folder, read_csv_files
from tests.builders import write_shipments
from tests.growth import get_shuffle_columns


def test_records_are_not_shuffled_with_broadcast_limit_of_150_bytes_per_file(
    spark, tmp_path, monkeypatch
):
    for file_index in range(20):
        write_shipments(tmp_path / f"shipments_2026_07_01_{file_index:07}.csv", {})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20 * 150)
    records = read_csv_files(
        list_folder(spark, str(tmp_path)), str(tmp_path), SHIPMENT_FEED
    ).records
    assert get_shuffle_columns(records) == []
    assert records.count() == 20
