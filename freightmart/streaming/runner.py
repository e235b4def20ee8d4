"""Helpers for creating streaming sources and starting streaming queries.

Each job stores its checkpoint and tables under one output directory. When restarted with that directory,
it resumes from the checkpoint. Writes are idempotent, so replaying a batch has no further effect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from freightmart.sources.scratch import scratch_scope, stage


def stream_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream. By default, each micro-batch includes all new files."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(schema).options(**options).parquet(str(input_dir))


def start_stream(
    df: DataFrame,
    output_mode: str,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its ID.

    The query triggers every ``interval`` or, if none is given, processes all available input and stops.
    Each batch is staged first, so it is computed only once even if ``write_batch`` reads it several times.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(stage(batch_df, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
