"""Helpers for building Spark SQL expressions from Python values."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape dollar signs because Spark substitutes "${name}" even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``, as in ``agg(*named_columns(calls="count(*)"))``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name so it can contain spaces, dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float | date | datetime) -> str:
    """Format a value as a SQL literal. Datetimes use ``TIMESTAMP_NTZ`` so the session time zone cannot shift them."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate. It is null for null input, or always false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
