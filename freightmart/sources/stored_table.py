"""Tables stored as plain Parquet directories, readable by any Parquet reader and optionally registered in the catalog.

Spark's overwrite mode deletes a directory before writing, so a job cannot read the path it overwrites. New data is
therefore written to a sibling staging directory and committed by renaming the whole table or individual partitions.
Interrupted commits are completed the next time the table is opened. Only one job may use a table at a time.
"""

import io
import random
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from freightmart.functions.text import to_sql_literals
from freightmart.operators.joins import join_lookup, join_null_safe, prune_by_key_range
from freightmart.operators.key_filter import join_prefiltered
from freightmart.sources.filesystem import RETIRED_FOLDER, FileSystem, escape_glob

_Filter = Callable[[DataFrame], DataFrame]
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Last known (file count, bytes) of each table written entirely by this process. No other files are ever deleted.
_own_content: dict[str, tuple[int, int]] = {}


class Partitioning(NamedTuple):
    """A partition column, the SQL expression it is derived from, and the sort order within each partition."""

    column: str
    data_type: DataType
    expression: str
    order: tuple[str, ...] = ()


class StoredTable:
    """A Parquet table at ``location``. If ``catalog_name`` is set, its catalog entry is updated on every write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        catalog_name: str | None = None,
    ):
        self._spark = spark
        self._files = FileSystem(spark, location)
        self._catalog_name = catalog_name
        self.location = self._files.qualify(location)
        self.schema = schema.toNullable()
        self.partitioning = partitioning
        self._parent, _, self._name = self.location.rpartition("/")
        self._layout = StructType(
            [*self.schema, *([StructField(*partitioning[:2])] if partitioning else [])]
        )

    def create(self) -> "StoredTable":
        """Create the table if it does not exist."""
        self._finish_switch()
        is_new = not self._files.exists(self.location)
        self._files.make_folder(self.location)
        self._written(is_new)
        return self

    def size(self) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        self._finish_switch()
        return self._files.measure(self.location)

    def read(self, with_partition: bool = False) -> DataFrame:
        """Read the table. The DataFrame is only valid until rows in the table are overwritten."""
        self._finish_switch()
        df = self._spark.read.schema(self._layout).parquet(escape_glob(self.location))
        return (
            df
            if with_partition or not self.partitioning
            else df.drop(self.partitioning.column)
        )

    def append(self, df: DataFrame) -> None:
        is_owned = self._is_own()
        # Use a unique attempt ID so that this write cannot commit task output left behind by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.getrandbits(31)
        }
        self._writer(self._laid_out(df)).options(**attempt_options).mode(
            "append"
        ).parquet(self.location)
        self._written(is_owned)

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows whose key is not in the table, leaving existing rows unchanged. ``df`` must be unique by key."""
        self.append(df.join(self.read(), list(key), "left_anti"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._switch_to(self._writer(self._laid_out(df)), "table")
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions_to_clear: Iterable = (), **options
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``partitions_to_clear``."""
        self._switch_to(
            self._writer(df).options(**options), "partitions", partitions_to_clear
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], replaced: DataFrame | None = None
    ) -> None:
        """Insert rows, replacing existing rows that have the same unique key.

        If the matching stored keys are already known, pass them as ``replaced`` to keep other rows out of the joins.
        """
        keys, join = (
            (df.select(*key), join_null_safe)
            if replaced is None
            else (replaced.select(*key), join_prefiltered)
        )
        self.rewrite(
            lambda existing_df: join(
                prune_by_key_range(existing_df, keys, key[0]), keys, key, "left_semi"
            ),
            lambda existing_df: join(existing_df, keys, key, "left_anti"),
            df,
        )

    def replace_groups(
        self, groups: DataFrame, df: DataFrame | None, *, spread_by: Sequence[str]
    ) -> None:
        """Delete rows that match ``groups`` on all of its columns, and insert ``df`` if given."""
        join = partial(
            join_lookup, lookup=groups, on=groups.columns, spread_by=spread_by
        )
        self.rewrite(partial(join, how="left_semi"), partial(join, how="left_anti"), df)

    def keep_groups(self, groups: DataFrame, *, spread_by: Sequence[str]) -> None:
        """Retain only the rows that match ``groups`` on all of its columns."""
        join = partial(
            join_lookup, lookup=groups, on=groups.columns, spread_by=spread_by
        )
        self.rewrite(partial(join, how="left_anti"), partial(join, how="left_semi"))

    def rewrite(
        self,
        delete_filter: _Filter,
        keep_filter: _Filter,
        new_df: DataFrame | None = None,
    ) -> None:
        """Delete and insert rows in a single write. Partitions with no deletes or inserts are not rewritten."""
        existing_df = self.read(with_partition=True)
        partition_col = col(self.partitioning.column) if self.partitioning else lit(0)
        affected = (
            _collect_partition_values(delete_filter(existing_df), partition_col)
            if self.size()[1]
            else set()
        )
        if not affected:
            if new_df is not None:
                self.append(new_df)
        elif not self.partitioning:
            self.replace(
                keep_filter(existing_df)
                if new_df is None
                else keep_filter(existing_df).unionByName(self._laid_out(new_df))
            )
        else:
            inserts_df = (
                existing_df.limit(0) if new_df is None else self._with_partition(new_df)
            )
            affected |= _collect_partition_values(inserts_df, partition_col)
            retained_df = keep_filter(
                existing_df.where(in_partitions(partition_col, affected))
            )
            self.replace_partitions(
                self._clustered(retained_df.unionByName(inserts_df)), affected
            )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names,
            expr(self.partitioning.expression).alias(self.partitioning.column),
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort by partition to avoid small files. Spark splits partitions too large for one task."""
        column, *_, sort_columns = self.partitioning
        return df.hint("rebalance", column).sortWithinPartitions(column, *sort_columns)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            self._clustered(self._with_partition(df))
            if self.partitioning
            else df.select(*self.schema.names)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.to(self._layout).write.partitionBy(
            self._layout.names[len(self.schema) :]
        )

    def _switch_to(
        self, writer: DataFrameWriter, scope: str, partitions_to_clear: Iterable = ()
    ) -> None:
        is_owned = self._is_own()
        staging_dir = self._beside(uuid.uuid4().hex)
        try:
            writer.parquet(staging_dir)
            for value in partitions_to_clear:
                path_value = _NULL_PARTITION if value is None else value
                self._files.make_folder(
                    f"{staging_dir}/{self.partitioning.column}={path_value}"
                )
        except BaseException:
            self._files.remove_folder(staging_dir)
            raise
        self._files.move(staging_dir, self._beside(f"next-{scope}"))
        self._finish_switch(staging_dir if is_owned else None)
        self._files.remove_folder(staging_dir)
        self._written(is_owned or scope == "table")

    def _finish_switch(self, retired_dir: str | None = None) -> None:
        """Complete any pending commit: move staged data into the table and the data it replaces to ``retired_dir``."""
        fs = self._files
        retired_dir = (
            retired_dir
            or f"{self._parent}/{RETIRED_FOLDER}/{self._name}-{uuid.uuid4().hex}"
        )
        if fs.exists(pending_dir := self._beside("next-table")):
            if fs.exists(self.location):
                fs.move(self.location, retired_dir)
            fs.move(pending_dir, self.location)
        elif self.partitioning and fs.exists(
            pending_dir := self._beside("next-partitions")
        ):
            for name in fs.subfolders(pending_dir):
                if fs.exists(f"{self.location}/{name}"):
                    fs.move(f"{self.location}/{name}", f"{retired_dir}/{name}")
                if fs.measure(f"{pending_dir}/{name}")[0]:
                    fs.move(f"{pending_dir}/{name}", f"{self.location}/{name}")
            fs.move(pending_dir, f"{retired_dir}/_emptied")

    def _beside(self, suffix: str) -> str:
        return f"{self._parent}/_{self._name}.{suffix}"

    def _is_own(self) -> bool:
        return self.size() == _own_content.get(self.location) or not self._files.exists(
            self.location
        )

    def _written(self, is_owned: bool) -> None:
        if self._catalog_name and not self._files.measure(self.location)[1]:
            self._write_schema_file()
        if is_owned:
            _own_content[self.location] = self._files.measure(self.location)
        self._update_catalog()

    def _write_schema_file(self) -> None:
        """Write a zero-row file so that plain Parquet readers can infer the schema of an empty table."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow_schema(self.schema).empty_table(), buffer)
        partition_path = (
            f"/{self.partitioning.column}={_NULL_PARTITION}"
            if self.partitioning
            else ""
        )
        self._files.write_bytes(
            f"{self.location}{partition_path}/schema.parquet", buffer.getvalue()
        )

    def _update_catalog(self) -> None:
        if name := self._catalog_name:
            partition_clause = (
                f"PARTITIONED BY ({self.partitioning.column})"
                if self.partitioning
                else ""
            )
            storage_clause = f"USING parquet {partition_clause} LOCATION {to_sql_literals([self.location])}"
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({self._layout.toDDL()}) {storage_clause}"
            )
            self._spark.sql(
                f"REPAIR TABLE {name} SYNC PARTITIONS"
                if self.partitioning
                else f"REFRESH TABLE {name}"
            )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` with ``df`` and return the stored rows."""
    return StoredTable(df.sparkSession, location, df.schema).replace(df)


def in_partitions(partition_col: Column, values: set) -> Column:
    """Return a null-safe ``isin`` condition, where ``None`` in ``values`` matches null."""
    return partition_col.isin(values) | (partition_col.isNull() & lit(None in values))


def _collect_partition_values(df: DataFrame, partition_col: Column) -> set:
    return {value for (value,) in df.select(partition_col).distinct().collect()}
