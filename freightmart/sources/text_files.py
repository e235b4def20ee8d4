"""Write text files with exact file names, which Spark's built-in writers do not support."""

import math
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from freightmart.sources.filesystem import FileSystem, arrow_location

# Limit how much each task sorts and writes, so that its partition fits in memory regardless of input size.
_LINES_PER_TASK = 500_000
_FILES_PER_TASK = 2_000


def write_text_files(lines: DataFrame, output_dir: str) -> list[str]:
    """Write each ``text`` as a line of ``file_name``, ordered by ``position``, and return the file names.

    Lines are partitioned and sorted, and each task writes part files to a hidden staging directory. Once all parts
    are written, single-part files are renamed into place; multi-part files are first concatenated on an executor.
    Existing files with the same name are overwritten, and other files in ``output_dir`` are left unchanged.
    """
    spark = lines.sparkSession
    hadoop_fs = FileSystem(spark, output_dir)
    staging_uri = f"{hadoop_fs.qualify(output_dir)}/_pieces-{uuid.uuid4().hex}"
    arrow_fs, staging_path = arrow_location(staging_uri)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            names = pc.run_end_encode(batch["file_name"])
            for name, offsets in zip(
                names.values.to_pylist(), pairwise([0, *names.run_ends.to_pylist()])
            ):
                yield name, pc.binary_join(
                    pa.ListArray.from_arrays(offsets, batch["text"]), ""
                )[0].as_buffer()

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_dir = f"{staging_path}/{uuid.uuid4().hex}"
        part_paths = {}
        arrow_fs.create_dir(attempt_dir)
        for name, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            part_paths[name] = f"{attempt_dir}/{len(part_paths)}"
            with arrow_fs.open_output_stream(part_paths[name]) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
        if part_paths:
            yield pa.record_batch(
                {"file_name": list(part_paths), "piece": list(part_paths.values())}
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, (temp_path, *other_parts) in zip(*batch.to_pydict().values()):
                target_path = f"{staging_path.rpartition('/')[0]}/{name}"
                if other_parts:
                    part_paths = [temp_path, *other_parts]
                    temp_path = f"{staging_path}/{uuid.uuid4().hex}"
                    with arrow_fs.open_output_stream(temp_path) as stream:
                        for part_path in part_paths:
                            with arrow_fs.open_input_file(part_path) as source:
                                shutil.copyfileobj(source, stream)
                # A previous attempt of this task may have already moved the file.
                if (
                    arrow_fs.get_file_info(temp_path).is_file
                    or not arrow_fs.get_file_info(target_path).is_file
                ):
                    arrow_fs.move(temp_path, target_path)
            yield batch.select(["file_name"])

    try:
        hadoop_fs.make_folder(staging_uri)
        written_files = (
            _partition_and_sort_lines(lines)
            .mapInArrow(write_part_files, "file_name string, piece string")
            .withColumn("share", spark_partition_id())
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
            .groupBy("file_name")
            .agg(
                sort_array(collect_list(struct("share", "piece")))["piece"].alias(
                    "pieces"
                )
            )
            .mapInArrow(commit_files, "file_name string")
        )
        return written_files.toArrow()["file_name"].to_pylist()
    finally:
        hadoop_fs.remove_folder(staging_uri)


def _partition_and_sort_lines(lines: DataFrame) -> DataFrame:
    """Return newline-terminated ``(file_name, text)`` rows, sorted within partitions of bounded size.

    Range partitioning needs a sampling pass over the whole input, so it is only used if a file is too long for one task.
    """
    line_counts = lines.groupBy("file_name").count()
    file_count, line_count, max_lines = (
        line_counts.agg(count("*"), F.sum("count"), F.max("count")).fillna(0).first()
    )
    min_partitions = math.ceil(
        max(line_count / _LINES_PER_TASK, file_count / _FILES_PER_TASK)
    )
    num_partitions = max(
        min_partitions,
        min(file_count, lines.sparkSession.sparkContext.defaultParallelism),
        1,
    )

    is_valid = col("file_name").rlike(r"\A(?!\.\.?\z)[^/]+\z")
    validated_name = when(is_valid, col("file_name")).otherwise(
        raise_error(lit("a name is not a plain file name"))
    )
    lines = lines.withColumn("file_name", validated_name)
    if max_lines > _LINES_PER_TASK:
        partitioned_df = lines.repartitionByRange(
            num_partitions, "file_name", "position"
        )
    else:
        partitioned_df = lines.repartition(num_partitions, "file_name")
    text_with_newline = concat_ws("", "text", lit("\n")).alias("text")
    return partitioned_df.sortWithinPartitions("file_name", "position").select(
        "file_name", text_with_newline
    )
