from pathlib import Path

from freightmart.session import session_setting
from freightmart.sources import text_files
from freightmart.sources.filesystem import FileSystem


def test_writing_many_files_does_not_create_a_temp_directory_per_file(
    spark, tmp_path, monkeypatch
):
    temp_paths = []
    original_remove_folder = FileSystem.remove_folder

    def remove_folder_spy(fs, folder):
        temp_paths.extend(Path(folder.removeprefix("file:")).rglob("*"))
        original_remove_folder(fs, folder)

    monkeypatch.setattr(FileSystem, "remove_folder", remove_folder_spy)
    lines = spark.range(600).selectExpr(
        "concat(id % 300, '.csv') AS file_name", "-id AS position", "string(id) text"
    )
    assert len(text_files.write_text_files(lines, str(tmp_path))) == 300
    expected = {f"{i}.csv": f"{i + 300}\n{i}\n" for i in range(300)}
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == expected
    assert len(temp_paths) <= spark.sparkContext.defaultParallelism


def test_large_file_preserves_line_order_across_tasks_and_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "_LINES_PER_TASK", 50)
    lines = spark.range(600).selectExpr(
        "'long.csv.gz' AS file_name", "-id AS position", "concat('é', id) AS text"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert text_files.write_text_files(lines, str(tmp_path)) == ["long.csv.gz"]
    assert (tmp_path / "long.csv.gz").read_text("utf-8") == "".join(
        f"é{i}\n" for i in reversed(range(600))
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    lines = spark.range(0).selectExpr(
        "'a.csv' AS file_name", "id AS position", "'x' AS text"
    )
    assert text_files.write_text_files(lines, str(tmp_path / "out")) == []
    assert list((tmp_path / "out").iterdir()) == []
