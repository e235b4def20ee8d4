"""An incremental streaming sink where the cost of adding a micro-batch depends only on that batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import LongType, StructType

from freightmart.operators.groups import first_per_group
from freightmart.sources.stored_table import Partitioning, StoredTable

BATCHES_BETWEEN_COMPACTIONS = 100

_BY_BATCH = Partitioning("batch_id", LongType(), "batch_id")


class BatchLog:
    """A Parquet table partitioned by ``batch_id``. Writes are idempotent: a replayed batch overwrites its partition.

    ``merge`` reduces the log rows, which include ``batch_id``, to the current state. It is applied on every read and
    during periodic compaction, which limits the log's growth. Without it, rows simply accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        merge: (
            Callable[
                [DataFrame],
                DataFrame,
            ]
            | None
        ) = None,
    ):
        self._table = StoredTable(spark, location, schema, _BY_BATCH).create()
        self._merge = merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if self._merge and batch_id and batch_id % BATCHES_BETWEEN_COMPACTIONS == 0:
            compacted_df = self.read(
                lambda log_df: log_df.filter(col("batch_id") < batch_id)
            )
            self._table.replace(compacted_df.withColumn("batch_id", lit(batch_id - 1)))
        self._table.replace_partitions(
            rows.withColumn("batch_id", lit(batch_id)), [batch_id]
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current state. ``prefilter`` is applied to the log rows before they are merged."""
        df = self._table.read(with_partition=True)
        for transform in filter(None, (prefilter, self._merge)):
            df = transform(df)
        return df.select(*self._table.schema.names)


def merge_latest_by(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""
    return lambda log_df: first_per_group(log_df, key, [desc("batch_id")])
