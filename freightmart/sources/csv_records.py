"""Detect record boundaries in CSV files. Spark's CSV parser then parses the fields of each record.

Records end with LF or CRLF outside a quoted field. Byte-order marks and empty lines are skipped. Spark's file
reader cannot do this: it supports one line terminator per file, and uses one task per file for multiline fields.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_csv,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from freightmart.operators.joins import join_lookup
from freightmart.operators.numbering import with_row_number, with_running_total
from freightmart.session import session_setting
from freightmart.sources.filesystem import escape_glob
from freightmart.sources.scratch import stage

CSV_DIALECT = {"escape": '"', "multiLine": "true", "lineSep": "\n"}

# Spark reports URI-encoded file names, in which a plus sign is literal and must not be decoded as a space.
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Only a leading quote opens a quoted field, so a quote elsewhere (such as an inch mark) is literal text.
_QUOTED_CELL_PREFIX = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"?)?+[^,\n]*+'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\r?\z)({_CELL}(?:,{_CELL})*+)"
_ENDS_IN_QUOTES = rf"\A(?:{_CELL},)*+{_QUOTED_CELL_PREFIX}\z"

# Target input size per task for small files, and the estimated cost in bytes of opening each file.
_BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024


def positional_column_names(num_fields: int) -> list[str]:
    """Return positional column names: ``c0``, ``c1`` and so on."""
    return [f"c{index}" for index in range(num_fields)]


def text_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def parse_cells(record_col: str, num_fields: int, max_columns: int) -> Column:
    """Parse a record's first ``num_fields`` fields into a struct. A trailing CR is stripped before unquoting."""
    stripped = expr(
        rf"IF(endswith({record_col}, '\r'), left({record_col}, length({record_col}) - 1), {record_col})"
    )
    # The parser is much slower on records with too few fields, so pad every record.
    padded = concat(stripped, lit("," * num_fields))
    return from_csv(
        padded,
        text_schema(positional_column_names(num_fields)),
        CSV_DIALECT | {"maxColumns": str(max_columns + num_fields)},
    )


def scan_small_files(
    spark: SparkSession, paths: Sequence[str], total_bytes: int
) -> DataFrame:
    """Return ``(stored_name, line_no, record)`` for files that each fit in one task. The header is record 0.

    Partitions are coalesced because Spark counts each file as at least 4 MB and would start a task per few dozen files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        (total_bytes + len(paths) * _FILE_OPEN_COST_BYTES)
        / (parallelism * _BYTES_PER_TASK)
    )
    records = posexplode(regexp_extract_all("value", lit(_RECORD), 1)).alias(
        "line_no", "record"
    )
    return (
        _load_text(spark, paths, wholetext=True)
        .coalesce(num_partitions)
        .select("stored_name", records)
    )


def scan_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the same records as ``scan_small_files`` for files of any size, reading lines across input splits."""
    order_cols = ["stored_name", "split", "line"]
    lines_df = _load_text(spark, paths, lineSep="\n").withColumn(
        "line", monotonically_increasing_id()
    )
    lines_df = _mark_record_bounds(lines_df)
    is_complete_record = col("starts") & col("ends")
    fragments_df = lines_df.filter(~is_complete_record).withColumn(
        "starts", col("starts").cast("int")
    )
    multiline_df = (
        with_running_total(
            fragments_df, order_cols, "starts", number="part_no", total="record_no"
        )
        .groupBy("record_no")
        .agg(sort_array(collect_list(struct(*order_cols, "value"))).alias("parts"))
        .select(
            *(col("parts")[0][name] for name in order_cols),
            array_join("parts.value", "\n"),
        )
    )
    single_line_df = lines_df.filter(
        is_complete_record & ~col("value").isin("", "\r")
    ).select(*order_cols, "value")
    records_df = with_row_number(
        single_line_df.union(multiline_df), order_cols, "place"
    )
    header_positions_df = stage(
        records_df.groupBy("stored_name").agg(F.min("place").alias("header_place"))
    )
    joined_df = join_lookup(
        records_df, header_positions_df, ["stored_name"], "inner", spread_by=["place"]
    )
    return joined_df.selectExpr(
        "stored_name", "place - header_place AS line_no", "value AS record"
    )


def _load_text(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Read exactly these files as text, passing the paths to the JVM in one call and capping file listing tasks."""
    reader = spark.read.format("text").options(**options)
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(map(escape_glob, paths))
    )
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        text_df = DataFrame(reader._jreader.load(java_paths), spark)
    return text_df.selectExpr(
        f"{FILE_NAME} AS stored_name", "_metadata.file_block_start AS split", "value"
    )


def _mark_record_bounds(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ``starts`` and ``ends`` a record, that is, starts and ends outside quotes.

    Each split is evaluated for both possible initial quote states. Chaining the splits then resolves the actual state.
    """
    ends_in_quotes = col("value").rlike(_ENDS_IN_QUOTES), concat(
        lit('"'), "value"
    ).rlike(_ENDS_IN_QUOTES)
    split_window = Window.partitionBy("stored_name", "split").orderBy("line")
    file_window = Window.partitionBy("stored_name")
    lines_df = stage(
        _propagate_quote_state(
            lines_df.withColumn("effect", array(*ends_in_quotes)), split_window
        )
    )
    splits_df = lines_df.groupBy("stored_name", "split").agg(
        max_by("after", "line").alias("effect")
    )
    splits_df = _propagate_quote_state(splits_df, file_window.orderBy("split"))
    initial_states_df = splits_df.selectExpr(
        "stored_name", "split", "int(before[0]) AS entry"
    )
    joined_df = join_lookup(
        lines_df,
        stage(initial_states_df),
        ["stored_name", "split"],
        "inner",
        spread_by=["line"],
    )
    return joined_df.withColumns(
        {"starts": expr("NOT before[entry]"), "ends": expr("NOT after[entry]")}
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row state transitions (``effect``) into cumulative transitions ``before`` and ``after`` each row.

    A transition is a pair: whether the text ends inside quotes if it starts outside them, and if it starts inside.
    Each one preserves, flips or resets the state, so the result depends only on the last reset and the flips since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    reset_state = expr("IF(effect[0] = effect[1], effect[0] <> flipped, NULL)")
    return (
        transitions_df.withColumn(
            "flipped",
            count_if(expr("effect[0] AND NOT effect[1]")).over(running_window) % 2 == 1,
        )
        .withColumn("setting", last(reset_state, ignorenulls=True).over(running_window))
        .withColumn(
            "after",
            expr(
                "array(coalesce(setting, false) <> flipped, coalesce(setting, true) <> flipped)"
            ),
        )
        .withColumn("before", coalesce(lag("after").over(window), lit([False, True])))
        .drop("effect", "flipped", "setting")
    )
