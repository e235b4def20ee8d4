"""Data quality jobs that read or write files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    format_string,
    map_keys,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from freightmart.concurrency import run_concurrently
from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.functions.text import string_array_literal
from freightmart.operators.groups import mark_repeats
from freightmart.operators.joins import join_lookup
from freightmart.operators.notes import ROW_ID, with_row_ids
from freightmart.quality import rules
from freightmart.quality.files import check_required_columns
from freightmart.quality.quarantine import (
    RELEASED,
    get_known_names,
    build_quarantine_rows,
    recheck_quarantine,
)
from freightmart.schemas import FEED_CELLS, FEED_ORDER, SHIPMENT_FEED
from freightmart.settings import CORE_COLUMNS, SHIPMENT_FILE_PREFIX
from freightmart.sources.csv_reader import list_folder, read_csv_files
from freightmart.sources.csv_writer import write_csv_files
from freightmart.sources.scratch import scratch_scope, stage
from freightmart.sources.star_schema import StarSchema
from freightmart.sources.stored_table import write_table

_RULE_COUNTS = {
    "duplicates_removed": rules.DUPLICATE,
    "customers_removed": rules.MISSING_CUSTOMER,
    "weights_removed": rules.BAD_WEIGHT,
    "masters_removed": rules.UNKNOWN_MASTER,
    "rows_clean": rules.CLEAN,
}

# Most columns have low cardinality. Without these options, the staged feed would be twice the size of both outputs combined.
_PARQUET_COMPRESSION_OPTIONS = {
    "parquet.enable.dictionary": True,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def split_feed(
    feed: DataFrame, warehouses: DataFrame, carriers: DataFrame, output_dir: str
) -> DataFrame:
    """Tag rows with verdicts, write the ``clean`` and ``removed`` tables, and return the union of the stored tables."""
    is_clean = col("verdict") == rules.CLEAN
    with scratch_scope(feed.sparkSession):
        tagged = rules.tag_row_level_verdicts(feed, warehouses, carriers).select(
            *FEED_ORDER, *FEED_CELLS, "verdict"
        )
        tagged = rules.tag_duplicates(
            stage(with_row_ids(tagged), **_PARQUET_COMPRESSION_OPTIONS)
        ).drop(ROW_ID)
        clean, removed = run_concurrently(
            feed.sparkSession,
            lambda: write_table(tagged.filter(is_clean), f"{output_dir}/clean"),
            lambda: write_table(tagged.filter(~is_clean), f"{output_dir}/removed"),
        )
    return clean.unionByName(removed)


def validate_folder(
    spark: SparkSession,
    input_dir: str,
    warehouses: DataFrame,
    carriers: DataFrame,
    output_dir: str,
    required: Sequence[str] = CORE_COLUMNS,
) -> DataFrame:
    """Validate the header and rows of every CSV file in a directory without loading them.

    Returns the number of rows each rule removes per file; counts are null for files missing required
    columns. The rows are written to ``output_dir`` by ``split_feed``.
    """
    with scratch_scope(spark) as scope:
        files = read_csv_files(
            list_folder(spark, input_dir), input_dir, SHIPMENT_FEED, required
        )
        header_checks = scope.keep(check_required_columns(files.headers, required))
        tagged = split_feed(files.records, warehouses, carriers, output_dir)
    counts = tagged.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("rows_read"),
        *(
            count_if(col("verdict") == verdict).alias(name)
            for name, verdict in _RULE_COUNTS.items()
        ),
    )
    count_columns = [
        when(col("is_accepted"), zeroifnull(name)).alias(name)
        for name in ("rows_read", *_RULE_COUNTS)
    ]
    return header_checks.join(counts, "file_name", "left").select(
        "file_name", "missing_columns", *count_columns
    )


def store_quarantine(
    star: StarSchema, tagged: DataFrame, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Replace the quarantine rows for ``files`` with the rows tagged as unknown master, and return the new rows."""
    quarantine_rows = build_quarantine_rows(tagged, run_time)
    source_files = files.select(col("file_name").alias("source_file"))
    star["shipment_quarantine"].replace_groups(
        source_files, quarantine_rows, spread_by=["raw_row"]
    )
    return quarantine_rows


def replay_quarantine(
    star: StarSchema,
    warehouse_master: DataFrame,
    carrier_master: DataFrame,
    landing_dir: str,
) -> DataFrame:
    """Release quarantined rows whose warehouse and carrier are now known, and return every row's outcome.

    Released rows are written to new shipment files in ``landing_dir`` before they are deleted from quarantine,
    so a failure between the two steps loses no data. The remaining rows are deduplicated by file and shipment
    and stay in quarantine with an updated reason.
    """
    quarantine = star["shipment_quarantine"]
    warehouse_names = get_known_names(
        star[WAREHOUSE.table].read(), warehouse_master, WAREHOUSE
    )
    carrier_names = get_known_names(star[CARRIER.table].read(), carrier_master, CARRIER)
    rechecked = stage(
        recheck_quarantine(quarantine.read(), warehouse_names, carrier_names)
    )

    is_released = col("outcome") == RELEASED
    _write_released(rechecked.filter(is_released), landing_dir)
    quarantine.replace(
        rechecked.filter(~is_released).withColumn("reason", col("outcome"))
    )
    return rechecked.select(
        *rules.DEDUP_KEY, "copies", "warehouse", "carrier", "outcome"
    )


def _write_released(released: DataFrame, landing_dir: str) -> None:
    """Write released rows with all their columns to one CSV per source file and prefix, named by content hash.

    A shipment ID can be loaded only once. When released rows share an ID, the last in feed order (the correction)
    goes to ``shipments_released_*.csv`` and the earlier ones go to ``superseded_*.csv``, which loads ignore.
    """
    source = struct("source_file")
    is_id_missing = col("shipment_id").isNull()
    released = mark_repeats(
        released,
        ["shipment_id"],
        F.max(source).alias("last"),
        spread_by=["source_file"],
    )
    prefix = when(~is_id_missing & (source < col("last")), "superseded_").otherwise(
        f"{SHIPMENT_FILE_PREFIX}released_"
    )
    released = released.withColumn("prefix", prefix)

    content_hash = bit_xor(xxhash64(*rules.DEDUP_KEY, "raw_row", "quarantined_at"))
    column_names = sort_array(flatten(collect_set(map_keys("cells"))))
    files = stage(
        released.groupBy("source_file", "prefix").agg(
            format_string("%s%016x.csv", "prefix", content_hash).alias("file_name"),
            array_union(string_array_literal(FEED_CELLS), column_names).alias(
                "columns"
            ),
        )
    )
    with_file_names = join_lookup(
        released,
        files.drop("columns"),
        ["source_file", "prefix"],
        "inner",
        spread_by=["shipment_id"],
    )
    records = with_file_names.selectExpr(
        "file_name AS source_file", "hash(shipment_id) AS line_no", "cells"
    )
    write_csv_files(records, files, landing_dir)
