"""Read a directory of CSV files with differing headers.

Spark binds CSV columns by position, so reading such a directory directly silently misaligns values. Instead, a first
pass reads only the headers. All accepted files are then scanned together, and each record's fields are mapped
using its own file's column positions, so the query plan is the same regardless of the number of header layouts.
"""

import csv
import io
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, array_position, nullif, transform
from pyspark.sql.types import StructType

from freightmart.functions.text import string_array_literal
from freightmart.operators.codegen import split_generated_code
from freightmart.operators.joins import join_lookup
from freightmart.schemas import FEED_ORDER
from freightmart.sources.csv_records import (
    parse_cells,
    positional_column_names,
    scan_large_files,
    scan_small_files,
)
from freightmart.sources.filesystem import FileSystem, arrow_location
from freightmart.sources.scratch import new_scratch_path, stage

# Spark skips file names starting with _ or a dot, fails on a colon, and infers compression from other extensions.
_SCANNABLE_NAME = re.compile(r"[^_.:][^:]*\.csv", re.IGNORECASE)

# Spark's parser raises an error if a record exceeds the widest header by this many fields.
_MAX_EXTRA_COLUMNS = 20_480


@dataclass(frozen=True)
class CsvFiles:
    """``headers`` has ``(file_name, columns)`` for every file; ``records`` has the declared schema.

    Each action on ``records`` rescans the files, so stage it if it is used more than once.
    """

    headers: DataFrame
    records: DataFrame


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List ``(file_name, size_bytes, arrived_at)`` for a directory's files, without recursing or opening them."""
    fs, path = arrow_location(FileSystem(spark, directory).qualify(directory))
    entries = {
        info.base_name: info
        for info in fs.get_file_info(arrow_fs.FileSelector(path))
        if info.is_file
    }
    checksum_names = {f".{name}.crc" for name in entries}
    entries = [info for name, info in entries.items() if name not in checksum_names]
    listing = {
        "file_name": pa.array([info.base_name for info in entries], pa.string()),
        "size_bytes": pa.array([info.size for info in entries], pa.int64()),
        "arrived_at": pa.array(
            [info.mtime_ns // 1000 for info in entries], pa.timestamp("us")
        ),
    }
    return spark.createDataFrame(
        pa.table(listing), "file_name string, size_bytes long, arrived_at timestamp_ntz"
    )


def read_csv_files(
    listing_df: DataFrame,
    directory: str,
    schema: StructType,
    required: Sequence[str] = (),
    split_above_bytes: int = 32 * 1024 * 1024,
) -> CsvFiles:
    """Read only the files in ``listing_df``, which is all or part of ``list_folder(spark, directory)``.

    ``schema`` declares ``source_file``, ``line_no`` (the 1-based record number) and the string columns to select.
    Names must match exactly, and a duplicate name resolves to its first occurrence. Empty fields, missing columns
    and missing trailing fields become null. If a file lacks a ``required`` column, only its header is read.
    Files larger than ``split_above_bytes`` are split across tasks, which does not affect the result.
    """
    spark = listing_df.sparkSession
    data_columns = [name for name in schema.names if name not in FEED_ORDER]
    files_df = stage(_read_headers(listing_df, directory))
    headers_df = files_df.select("file_name", "columns")
    accepted_df = files_df.filter(
        (F.size("columns") > 0)
        & (F.size(array_except(string_array_literal(required), "columns")) == 0)
    )
    # Spark plans scans from a file list on the driver, so collect every path, but only the distinct layouts.
    file_sizes = dict(
        zip(*accepted_df.select("path", "size_bytes").toArrow().to_pydict().values())
    )
    if not file_sizes:
        return CsvFiles(headers_df, spark.createDataFrame([], schema).limit(0))

    small_file_sizes = {
        path: size for path, size in file_sizes.items() if size <= split_above_bytes
    }
    large_file_paths = [path for path in file_sizes if path not in small_file_sizes]
    scans = (
        [
            scan_small_files(
                spark, list(small_file_sizes), sum(small_file_sizes.values())
            )
        ]
        if small_file_sizes
        else []
    )
    scans += [scan_large_files(spark, large_file_paths)] if large_file_paths else []
    layouts = {
        tuple(columns)
        for (columns,) in accepted_df.select("columns").distinct().collect()
    }
    return CsvFiles(
        headers_df,
        _map_cells_by_position(
            reduce(DataFrame.union, scans), accepted_df, layouts, data_columns
        ),
    )


def _read_headers(listing_df: DataFrame, directory: str) -> DataFrame:
    """Add each file's header ``columns``, and the ``path`` and ``stored_name`` under which Spark can scan it.

    Files with names Spark cannot read are copied to scratch space; ``path`` and ``stored_name`` then refer to the copy.
    """
    spark = listing_df.sparkSession
    directory, scratch_dir = (
        FileSystem(spark, path).qualify(path)
        for path in (directory, new_scratch_path(spark, "renamed"))
    )
    (source_fs, source_dir), (target_fs, target_dir) = arrow_location(
        directory
    ), arrow_location(scratch_dir)

    def prepare_file(name: str) -> tuple[list[str], str, str]:
        with source_fs.open_input_file(f"{source_dir}/{name}") as source:
            text_stream = io.TextIOWrapper(
                source, "utf-8-sig", errors="replace", newline=""
            )
            csv.field_size_limit(2**31 - 1)
            columns = next(filter(None, csv.reader(text_stream)), [])
            if _SCANNABLE_NAME.fullmatch(name):
                return columns, f"{directory}/{name}", name
            stored_name = f"{uuid.uuid4().hex}.csv"
            target_fs.create_dir(target_dir)
            source.seek(0)
            with target_fs.open_output_stream(f"{target_dir}/{stored_name}") as target:
                shutil.copyfileobj(source, target)
            return columns, f"{scratch_dir}/{stored_name}", stored_name

    def read_batch_headers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, paths, stored_names = zip(
                *map(prepare_file, batch["file_name"].to_pylist())
            )
            metadata = {
                "columns": pa.array(columns, pa.list_(pa.string())),
                "path": paths,
                "stored_name": stored_names,
            }
            yield pa.record_batch(batch.to_pydict() | metadata)

    output_schema = "file_name string, size_bytes long, columns array<string>, path string, stored_name string"
    return listing_df.select("file_name", "size_bytes").mapInArrow(
        read_batch_headers, output_schema
    )


def _map_cells_by_position(
    records_df: DataFrame,
    headers_df: DataFrame,
    layouts: set[tuple[str, ...]],
    columns: Sequence[str],
) -> DataFrame:
    """Map fields to columns using each file's header, with generated code that does not grow with the layout count.

    The per-file lookup is kept narrow because the records are shuffled if it is too large to broadcast.
    """
    num_fields = 1 + max(
        (
            layout.index(name)
            for layout in layouts
            for name in columns
            if name in layout
        ),
        default=0,
    )
    positions_df = headers_df.select(
        "stored_name",
        nullif("file_name", "stored_name").alias("_renamed"),
        transform(
            string_array_literal(columns),
            lambda name: array_position("columns", name).cast("int") - 1,
        ).alias("_places"),
    )
    # Embed the lookup in the plan, like the paths, so that the records depend only on their own source files.
    positions_df = records_df.sparkSession.createDataFrame(positions_df.toArrow())
    column_exprs = [
        f"nullif(get(_cells, get(_places, {index})), '') `{name}`"
        for index, name in enumerate(columns)
    ]
    return (
        join_lookup(
            records_df.filter("line_no > 0"),
            positions_df,
            ["stored_name"],
            "inner",
            spread_by=["line_no"],
        )
        .withColumn(
            "_cells",
            parse_cells(
                "record", num_fields, max(map(len, layouts)) + _MAX_EXTRA_COLUMNS
            ),
        )
        .withColumn(
            "_cells",
            array(
                *(
                    f"_cells.{field_name}"
                    for field_name in positional_column_names(num_fields)
                )
            ),
        )
        .selectExpr(
            "coalesce(_renamed, stored_name) AS source_file",
            "bigint(line_no) AS line_no",
            *column_exprs,
        )
        .transform(split_generated_code)
    )
