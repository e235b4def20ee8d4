"""String expressions and SQL quoting helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape dollar signs too, because Spark substitutes ``${name}`` even inside a literal.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals, so a long list can be passed to Spark in one call."""
    return ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return expr(f"CAST(array({to_sql_literals(values)}) AS ARRAY<STRING>)")


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"
