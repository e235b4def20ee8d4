"""Write CSV files with explicit file names, each with its own header and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    lit,
    size,
    struct,
    to_csv,
)

from freightmart.functions.text import to_sql_literals, string_array_literal
from freightmart.operators.joins import join_lookup
from freightmart.schemas import FEED_ORDER
from freightmart.sources.text_files import write_text_files

_HEADER_POSITION = -(2**63)
_WRITER_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_lines(
    df: DataFrame, file_name: Column, columns: Sequence[str], position: Column
) -> DataFrame:
    """Serialize rows as lines of CSV files that share one header, in the format ``write_text_files`` expects.

    ``position`` is the numeric sort key for rows within a file.
    """
    text = to_csv(struct(*columns), _WRITER_OPTIONS)
    headers_df = (
        df.select(file_name.alias("file_name"))
        .distinct()
        .withColumn("columns", string_array_literal(columns))
    )
    return _build_lines(df, file_name, position, text).union(_header_lines(headers_df))


def export_csv(
    df: DataFrame,
    output_dir: str,
    file_name: Column,
    columns: Sequence[str],
    position: Column,
) -> None:
    """Write the ``columns`` of each row to the CSV file given by its ``file_name``."""
    write_text_files(csv_lines(df, file_name, columns, position), output_dir)


def write_csv_files(
    records_df: DataFrame, headers_df: DataFrame, output_dir: str
) -> None:
    """Write one file per row of ``headers_df (file_name, columns)``: the inverse of ``read_csv_files``.

    ``records_df`` has ``source_file``, ``line_no`` and string fields, as columns or a single ``cells`` map. A header
    name with no matching field produces an empty column, and a file with no columns contains only a newline.
    """
    data_columns = [name for name in records_df.columns if name not in FEED_ORDER]
    field_keys_expr = "columns"
    if data_columns != ["cells"]:
        field_keys_expr = f"transform(columns, name -> int(array_position(array({to_sql_literals(data_columns)}), name)))"
        records_df = records_df.select(
            *FEED_ORDER, array(lit(None), *data_columns).alias("cells")
        )
    layouts_df = headers_df.filter(size("columns") > 0).selectExpr(
        "file_name AS source_file", f"{field_keys_expr} AS picks"
    )
    records_df = join_lookup(
        records_df, layouts_df, ["source_file"], "inner", spread_by=["line_no"]
    )
    # The field count varies by file, which rules out ``to_csv``. Quoting every field is always safe.
    escaped = expr("""transform(picks, pick -> replace(cells[pick], '"', '""'))""")
    text = concat(lit('"'), array_join(escaped, '","', ""), lit('"'))
    lines_df = _build_lines(records_df, col("source_file"), col("line_no"), text)
    write_text_files(lines_df.union(_header_lines(headers_df)), output_dir)


def _header_lines(headers_df: DataFrame) -> DataFrame:
    quoted = r"""IF(name RLIKE '[",\r\n]', concat('"', replace(name, '"', '""'), '"'), name)"""
    text = expr(f"array_join(transform(columns, name -> {quoted}), ',')")
    return _build_lines(headers_df, col("file_name"), lit(_HEADER_POSITION), text)


def _build_lines(
    df: DataFrame, file_name: Column, position: Column, text: Column
) -> DataFrame:
    return df.select(
        file_name.alias("file_name"),
        position.cast("long").alias("position"),
        text.alias("text"),
    )
