"""Helpers that inspect query plans on small tables to check what a job would shuffle at scale."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from freightmart.session import session_setting


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan, excluding the rebalance that partitions facts by month."""
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    return [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns, args in exchanges
        if "REBALANCE" not in args
    ]


@contextmanager
def capture_write_shuffles(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Capture the shuffle columns of all Parquet writes, with automatic broadcast joins disabled."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield shuffles


def shuffles_only_keys(shuffles: list[set[str]]) -> bool:
    return bool(shuffles) and not any(
        columns & {"customer_id", "record"} for columns in shuffles
    )
