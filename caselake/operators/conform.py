"""Conform tables to a declared schema, handling drift in column names, presence and types."""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from caselake.functions.expressions import literal, quoted
from caselake.functions.times import truncate_to_millis, day_of, parse_timestamp

# Holds the reason a row could not be conformed; null for valid rows.
ERROR_COLUMN = "conform fault"
LOAD_TIME_COLUMN = "load_timestamp"
TIME_TYPES = ("date", "timestamp_ntz")


def normalize_name(name: str, remove: str = " ") -> str:
    """Lowercase a column name and delete the characters in ``remove``."""
    return name.lower().translate(str.maketrans("", "", remove))


@dataclass(frozen=True)
class HeaderRule:
    """Map source header fields to column names by normalizing them and then resolving aliases."""

    remove: str = " "
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, header_field: str) -> str:
        name = normalize_name(header_field, self.remove)
        return self.aliases.get(name, name)

    def sql(self, header_field: str) -> str:
        """Return the rule as a SQL expression, for headers stored as table rows."""
        name_expr = f"translate(lower({header_field}), {literal(self.remove)}, '')"
        cases = " ".join(
            f"WHEN {literal(alias)} THEN {literal(canonical)}"
            for alias, canonical in self.aliases.items()
        )
        return f"CASE {name_expr} {cases} ELSE {name_expr} END" if cases else name_expr


def deduplicate_column_names(
    header: Iterable[str | None], reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique column names, adding a position suffix to blank, reserved and previously seen names."""
    names, seen = [], set(reserved)
    for position, raw_name in enumerate(header):
        name = raw_name or f"unnamed_{position}"
        while name.lower() in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names


def normalize_headers(df: DataFrame, remove: str = " ") -> DataFrame:
    """Normalize all column names, raising ``ValueError`` if the results collide."""
    names = [normalize_name(name, remove) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns are named {duplicates} after normalizing")
    return df.toDF(*names)


def drop_required_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column, raising ``ValueError`` if it is missing, since that indicates a source schema change."""
    if name not in df.columns:
        raise ValueError(f"the source has no column named {name}")
    return df.drop(name)


def conform_schema(
    df: DataFrame, columns: Mapping[str, str], keep_extra: bool = False
) -> DataFrame:
    """Select and cast the declared columns in order. Missing columns become null; invalid values raise an error."""
    source_columns = set(df.columns)
    cast_exprs = [
        f"CAST({quoted(name) if name in source_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
        for name, dtype in columns.items()
    ]
    extra_columns = [
        quoted(name) for name in df.columns if keep_extra and name not in columns
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)


def parse_time_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    on_error: Literal["raise", "null", "flag"] = "raise",
) -> DataFrame:
    """Parse string columns declared as dates or timestamps, with millisecond precision.

    Nulls and empty strings are treated as missing. Any other unparseable value fails the job (``raise``), becomes
    null (``null``), or becomes null and is reported in an added ``ERROR_COLUMN`` (``flag``).
    """
    parsed_columns = {
        name: quoted(f"parsed {name}")
        for name, dtype in columns.items()
        if dtype in TIME_TYPES
    }
    exprs = {name: quoted(name) for name in df.columns}
    error_exprs = [quoted(ERROR_COLUMN)] if ERROR_COLUMN in exprs else []
    for name, parsed in parsed_columns.items():
        is_invalid = f"{quoted(name)} != '' AND {parsed} IS NULL"
        reason = literal(f"unreadable {name}")
        exprs[name] = (
            day_of(parsed) if columns[name] == "date" else truncate_to_millis(parsed)
        )
        error_exprs.append(f"if({is_invalid}, {reason}, NULL)")
        if on_error == "raise":
            exprs[name] = (
                f"if({is_invalid}, raise_error(concat({reason}, ': ', {quoted(name)})), {exprs[name]})"
            )
    if on_error == "flag":
        exprs[ERROR_COLUMN] = f"coalesce({', '.join([*error_exprs, 'string(NULL)'])})"
    parsed_df = df.selectExpr(
        "*",
        *[
            f"{parse_timestamp(quoted(name))} AS {parsed}"
            for name, parsed in parsed_columns.items()
        ],
    )
    return parsed_df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
    )


def invalid_time_columns_sql(columns: Mapping[str, str]) -> str:
    """Return a SQL expression listing the date and timestamp columns whose string value in a row is unparseable."""
    time_columns = [name for name, dtype in columns.items() if dtype in TIME_TYPES]
    conditions = (
        f"{quoted(name)} != '' AND {parse_timestamp(quoted(name))} IS NULL"
        for name in time_columns
    )
    name_exprs = [
        f"if({is_invalid}, {literal(name)}, NULL)"
        for name, is_invalid in zip(time_columns, conditions)
    ]
    return f"array_compact(array({', '.join([*name_exprs, 'string(NULL)'])}))"


def with_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Append the run's load timestamp as the last column, replacing any source column with the same name."""
    return df.drop(LOAD_TIME_COLUMN).selectExpr(
        "*", f"{literal(load_time)} AS {LOAD_TIME_COLUMN}"
    )


def bind_by_name(source: Mapping[str, str], columns: Mapping[str, str]) -> list[str]:
    """Return select expressions that map source columns to the declared columns by name.

    Matching ignores underscores and case, so ``callid`` maps to ``call_id``. If files spell a column name
    differently, the variants are coalesced.
    """
    exprs = []
    for name, dtype in columns.items():
        matches = [
            candidate
            for candidate in source
            if normalize_name(candidate, "_") == normalize_name(name, "_")
        ]
        variants = [
            quoted(candidate)
            for candidate in matches
            if source[candidate] == source[matches[0]]
        ]
        exprs.append(
            f"CAST(coalesce({', '.join([*variants, 'NULL'])}) AS {dtype}) AS {quoted(name)}"
        )
    return exprs


def bind_by_position(
    source: Mapping[str, str], columns: Mapping[str, str]
) -> list[str]:
    """Return select expressions that map source columns to the declared columns by position.

    Only the load timestamp is matched by name. Intended for manually maintained sources, so values that
    cannot be cast become null.
    """
    source_columns = iter(quoted(name) for name in source if name != LOAD_TIME_COLUMN)
    load_time = LOAD_TIME_COLUMN if LOAD_TIME_COLUMN in source else "NULL"
    return [
        f"try_cast({load_time if name == LOAD_TIME_COLUMN else next(source_columns, 'NULL')} AS {dtype}) AS {quoted(name)}"
        for name, dtype in columns.items()
    ]
