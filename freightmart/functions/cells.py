"""Parsers for raw CSV cell values.

Cells remain strings until a job needs a typed value. A cell is *missing* if it is null or one of the null
markers written by spreadsheets and export tools. Any other string is *present*, even a single space.
A present cell that does not match the strict number or date format is *malformed* and parses to null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    substr,
    substring,
    when,
)

from freightmart.functions.text import to_sql_literals
from freightmart.schemas import FEED_CELLS
from freightmart.settings import ISO_DATE

# Strings treated as null; these are the default NA values of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
DELIVERED = "Delivered"

_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]{1,6})?\z"
_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def nullify_missing_values(
    records: DataFrame, cells: Sequence[str] = FEED_CELLS
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    tokens = to_sql_literals(MISSING_TOKENS)
    max_length = max(map(len, MISSING_TOKENS))
    # Most values are longer than any token, so checking the length first avoids hashing them.
    return records.withColumns(
        {
            cell: expr(
                f"IF(octet_length(`{cell}`) <= {max_length} AND `{cell}` IN ({tokens}), NULL, `{cell}`)"
            )
            for cell in cells
        }
    )


def parse_decimal(cell: str) -> Column:
    """Parse an exact decimal with an optional minus sign, up to 15 integer digits and up to 6 decimal places."""
    text = col(cell)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(21,6)"))


def parse_timestamp(cell: str, date_format: str = ISO_DATE) -> Column:
    """Parse a date, optionally followed by a space or T and ``HH:mm:ss``, as ``timestamp_ntz``.

    ``date_format`` must contain ``yyyy``, ``MM`` and ``dd``, in any order and with any separators.
    """
    text = (
        col(cell) if date_format == ISO_DATE else _to_iso_format(col(cell), date_format)
    )
    return when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(cell: str) -> Column:
    """Parse a date, discarding any time component."""
    return parse_timestamp(cell).cast("date")


def parse_boolean(cell: str) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Any other value becomes null."""
    text = col(cell)
    return when(text.rlike(r"(?i)\Atrue\z"), True).when(
        text.rlike(r"(?i)\Afalse\z"), False
    )


def is_exception(status_col: str = "status") -> Column:
    """Return true for any status that is not exactly ``Delivered``, including a missing status."""
    return ~col(status_col).eqNullSafe(DELIVERED)


def _to_iso_format(text: Column, date_format: str) -> Column:
    fields = "yyyy", "MM", "dd"
    if any(date_format.count(field) != 1 for field in fields):
        raise ValueError(
            f"the date format {date_format!r} must have each of yyyy, MM and dd once"
        )
    pattern = re.sub(
        "|".join(fields), lambda match: "." * len(match[0]), re.escape(date_format)
    )
    iso_date = concat_ws(
        "-",
        *(
            substring(text, date_format.index(field) + 1, len(field))
            for field in fields
        ),
    )
    return when(
        text.rlike(rf"\A{pattern}"),
        concat(iso_date, substr(text, lit(len(date_format) + 1))),
    )
