from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from freightmart.sources.filesystem import FileSystem
from freightmart.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    stage,
    with_scratch_scope,
)
from freightmart.sources.star_schema import StarSchema, create_star_schema
from freightmart.sources.stored_table import StoredTable
from tests.builders import make_facts, make_df, collect_sorted_rows

SCHEMA = "key long, label string"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "a table [1]%20"), make_df(spark, SCHEMA, []).schema
    ).create()
    table.append(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, None)]).repartitionByRange(
            3, "key"
        )
    )
    return table


def test_create_preserves_existing_rows(table):
    assert table.create().read().count() == 3


def test_self_overwrite_removes_superseded_files(table, tmp_path):
    table.replace(table.read().filter("key > 1"))
    assert collect_sorted_rows(table.read(), "key") == [(2,), (3,)]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 2
    )


def test_replace_archives_externally_written_files(table, tmp_path):
    pq.write_table(
        pa.table({"key": [9], "label": ["z"]}),
        f"{table.location.removeprefix('file:')}/foreign.parquet",
    )
    table.replace(table.read().filter("key > 2"))
    assert collect_sorted_rows(table.read(), "key") == [(3,), (9,)]
    assert len(list(tmp_path.glob("_retired/*/foreign.parquet"))) == 1


@pytest.mark.parametrize("renames", [1, 2, 3])
@pytest.mark.parametrize("is_whole", [True, False])
def test_interrupted_commit_is_completed_on_next_read(
    spark, tmp_path, monkeypatch, renames, is_whole
):
    fact_table = create_star_schema(spark, str(tmp_path))["fact_shipment"]
    fact_table.append(make_facts(spark, {}, {"date_key": None}))
    corrected_df = make_facts(spark, {"customer_id": "new"}, {"customer_id": "new"})
    original_move = FileSystem.move
    allowed_moves = iter(range(renames))
    with monkeypatch.context() as patch, suppress(StopIteration):
        patch.setattr(
            FileSystem,
            "move",
            lambda *args: (next(allowed_moves), original_move(*args)),
        )
        (
            fact_table.replace(corrected_df)
            if is_whole
            else fact_table.upsert(corrected_df, ["shipment_id"])
        )
    assert collect_sorted_rows(fact_table.read()) == collect_sorted_rows(corrected_df)


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "label", when(col("key") == 2, raise_error("disk full")).otherwise("x")
    )
    for write in table.replace, table.append, lambda df: table.upsert(df, ["key"]):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, None)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    fact_table = create_star_schema(spark, str(tmp_path))["fact_shipment"]
    fact_table.append(
        make_facts(
            spark,
            {"date_key": None},
            {"date_key": date(2026, 2, 1)},
            {"date_key": date(2026, 3, 1)},
        )
    )
    files_before = set(fact_table.read().inputFiles())
    fact_table.upsert(
        make_facts(spark, {"date_key": date(2026, 2, 2)}), ["shipment_id"]
    )
    assert collect_sorted_rows(fact_table.read(), "date_key") == [
        (date(2026, 2, 1),),
        (date(2026, 2, 2),),
        (date(2026, 3, 1),),
    ]
    assert [
        "ship_month=2026-03-01" in path
        for path in files_before & set(fact_table.read().inputFiles())
    ] == [True]


def test_replace_groups_and_keep_groups_are_null_safe(spark, table):
    groups_df = make_df(spark, "label string", [("a",), (None,)])
    table.replace_groups(
        groups_df, make_df(spark, SCHEMA, [(9, None)]), spread_by=["key"]
    )
    assert collect_sorted_rows(table.read()) == [(2, "b"), (9, None)]
    table.keep_groups(groups_df, spread_by=["key"])
    assert collect_sorted_rows(table.read()) == [(9, None)]


def test_insert_missing_does_not_overwrite_existing_rows(spark, table):
    table.insert_missing(make_df(spark, SCHEMA, [(1, "new"), (4, "d")]), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "d"),
    ]


def test_star_schema_is_writable_when_catalog_namespace_is_missing(spark, tmp_path):
    star = StarSchema(
        spark, create_star_schema(spark, str(tmp_path)).location, "reopened"
    )
    star["fact_shipment"].append(make_facts(spark, {}))
    assert spark.table("reopened.fact_shipment").count() == 1


def staged_file_exists(staged_df):
    return Path(urlparse(staged_df.inputFiles()[0]).path).exists()


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        inner_df = stage(outer_df)
        assert staged_file_exists(inner_df)
    assert not staged_file_exists(inner_df)
    assert outer_df.count() == 3


def test_keep_retains_staged_files_until_enclosing_scope_exits(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as scope:
            intermediate_df = stage(spark.range(3))
            retained_df = scope.keep(stage(intermediate_df).filter("id > 0"))
        assert not staged_file_exists(intermediate_df)
        assert retained_df.count() == 2
    assert not staged_file_exists(retained_df)


def test_with_scratch_scope_retains_only_files_read_by_result(spark):
    intermediate_dfs = []

    @with_scratch_scope
    def run_job(df):
        intermediate_dfs.append(stage(df))
        return stage(intermediate_dfs[0]).groupBy().count()

    assert collect_sorted_rows(run_job(spark.range(3))) == [(3,)]
    assert not staged_file_exists(intermediate_dfs[0])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    conf = {"spark.checkpoint.dir": "hdfs:/shared/"}
    cluster_session = SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    assert new_scratch_path(cluster_session, "stage").startswith(
        "hdfs:/shared/freightmart-stage-"
    )
    conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "stage")
