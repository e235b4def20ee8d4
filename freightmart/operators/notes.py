"""Annotate a small subset of a large staged table without shuffling the table.

Rows are assigned IDs before staging. A step that needs only the key columns produces annotations by row ID, which are
then joined back. Adjacent rows have consecutive IDs, so annotations packed into blocks take only a few bytes each.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_element_at,
)

from freightmart.operators.joins import fits_broadcast
from freightmart.sources.scratch import stage

ROW_ID = "_row_id"

_BLOCK_ROWS = 1024


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``ROW_ID``. The IDs are stable only after the rows are staged."""
    return rows.withColumn(ROW_ID, monotonically_increasing_id())


def attach_annotations(
    rows: DataFrame, annotations: DataFrame, column: str
) -> DataFrame:
    """Left-join ``column`` from ``annotations``, which must have at most one row per ``ROW_ID``.

    The result can be read repeatedly without a shuffle: annotations too large to broadcast are joined once and staged.
    """
    position_columns = {
        "_block": expr(f"{ROW_ID} DIV {_BLOCK_ROWS}"),
        "_offset": (col(ROW_ID) % _BLOCK_ROWS).cast("short"),
    }
    annotation_map = map_from_entries(collect_list(struct("_offset", column))).alias(
        "_notes"
    )
    blocks = stage(
        annotations.withColumns(position_columns).groupBy("_block").agg(annotation_map)
    )
    rows = rows.withColumns(position_columns)
    if fits_broadcast(blocks):
        joined = rows.join(broadcast(blocks), "_block", "left")
        return joined.withColumn(column, try_element_at("_notes", "_offset")).drop(
            "_notes", *position_columns
        )
    exploded = blocks.select("_block", explode("_notes").alias("_offset", column))
    return stage(
        rows.join(exploded.hint("merge"), list(position_columns), "left").drop(
            *position_columns
        )
    )
