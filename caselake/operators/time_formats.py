"""Parse timestamps that have no declared format.

Each value is split, using the layout for its shape, into three date fields and an optional time of day, time zone and
AM/PM marker. Month names, weekdays, two-digit years, compact digits and Unix timestamps are supported. The date field
order can be ambiguous for a single value: ``03/04/2026`` has two valid interpretations. Values are therefore grouped by
shape, and the order that yields the most valid dates is used for the whole group. Day and month are swapped only for
values that are invalid in that order.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from caselake.executors import Batches, map_batches
from caselake.functions.expressions import column_list, literal, named_columns, quoted
from caselake.functions.times import MICROSECOND, from_micros
from caselake.operators.skew import lookup_join
from caselake.operators.time_layouts import LAYOUT_TYPE, MONTHS, PARTS, layout_of
from caselake.storage.scratch import materialize

# Two-digit years below the pivot belong to the 21st century.
CENTURY_PIVOT = 69

# Supported date field orders and their patterns, with a space as the separator placeholder.
_DATE_ORDER_FORMATS = {"ymd": "yyyy MM dd", "mdy": "MM dd yyyy", "dmy": "dd MM yyyy"}
_SWAPPED_DATE_ORDERS = {"ymd": "ymd", "mdy": "dmy", "dmy": "mdy"}

_ISO_PATTERN = r"^[1-9]\d{3}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def _normalize_text_sql(text_expr: str) -> str:
    """Build SQL that trims and lowercases text, and converts Unix seconds or milliseconds to ISO 8601."""
    text_expr = f"trim({text_expr})"
    unix_time = from_micros(f"bigint(rpad(replace({text_expr}, '.', ''), 16, '0'))")
    return rf"if({text_expr} RLIKE r'^(\d{{10}}|\d{{13}})(\.\d+)?\z', string({unix_time}), lower({text_expr}))"


def _text_shape_sql(normalized_expr: str) -> str:
    return f"translate({normalized_expr}, '012345678', '999999999')"


def _detect_layouts(df: DataFrame, text_col: str) -> DataFrame:
    """Return the ``layout`` of each distinct ``text_shape`` that is recognized as a timestamp."""

    def append_layouts(batches: Batches) -> Batches:
        arrow_type = pa.list_(
            pa.struct({"start": pa.int32(), "length": pa.int32(), "fixed": pa.string()})
        )
        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(layout_of, batch[0].to_pylist()), arrow_type)
            )

    shapes_df = (
        df.selectExpr(f"{_text_shape_sql(_normalize_text_sql(text_col))} AS text_shape")
        .dropna()
        .distinct()
    )
    return materialize(
        map_batches(
            shapes_df, append_layouts, f"text_shape string, layout {LAYOUT_TYPE}"
        ).dropna(),
        "layouts",
    )


def _extract_parts(
    df: DataFrame, text_col: str, layouts_df: DataFrame, parts_col: str
) -> DataFrame:
    """Add ``parts_col``, an array of each value's ``PARTS``, with empty strings for missing parts or unknown shapes."""
    shaped_df = df.selectExpr(
        "*",
        f"{_normalize_text_sql(text_col)} AS spelled",
        f"{_text_shape_sql('spelled')} AS text_shape",
    )
    parts_expr = "transform(layout, part -> concat(substr(spelled, part.start, part.length), part.fixed))"
    return lookup_join(shaped_df, layouts_df, ["text_shape"]).selectExpr(
        *map(quoted, df.columns),
        f"coalesce({parts_expr}, array_repeat('', {len(PARTS)})) AS {parts_col}",
    )


class _TimeExpressions:
    """SQL expressions over a parts array from ``_extract_parts``, or over just its date fields."""

    def __init__(self, parts_col: str):
        self.part = {name: f"{parts_col}[{index}]" for index, name in enumerate(PARTS)}
        self.date_fields = f"slice({parts_col}, 1, {PARTS.index('hour')})"

    @property
    def shape(self) -> str:
        """SQL for the key that groups similarly formatted values: their date field types and separator."""
        field_type_sql = "CASE WHEN {0} >= 'A' THEN 'a' WHEN length({0}) > 2 THEN '4' ELSE '2' END".format
        field_types = ", ".join(
            field_type_sql(self.part[f"field{index}"]) for index in range(3)
        )
        return f"concat({field_types}, {self.part['separator']})"

    def date(self, order: str) -> str:
        """Build SQL that parses the date fields in the given order, yielding null for an invalid date."""
        year, month, day = (
            self.part[f"field{order.index(letter)}"] for letter in "ymd"
        )
        abbreviations = literal(",".join(name[:3] for name in MONTHS))
        month_no = f"if({month} >= 'A', find_in_set(lower(left({month}, 3)), {abbreviations}), int({month}))"
        century = f"CASE WHEN length({year}) = 4 THEN '' WHEN {year} < '{CENTURY_PIVOT}' THEN '20' ELSE '19' END"
        is_in_range = (
            f"{year} < 'A' AND length({year}) IN (2, 4) AND {year} != '0000'"
            f" AND length({day}) <= 2 AND lpad({day}, 2, '0') <= '31' AND {month_no} <= 12"
        )
        return f"if({is_in_range}, try_cast(concat({century}, {year}, '-', {month_no}, '-', {day}) AS DATE), NULL)"

    def date_or_swapped(self, order: str) -> str:
        return f"coalesce({', '.join(map(self.date, dict.fromkeys([order, _SWAPPED_DATE_ORDERS[order]])))})"

    @property
    def time_of_day(self) -> str:
        """SQL for the interval from the date's midnight to the time in UTC, or null if the time is invalid."""
        int_parts = {
            name: f"if({part} = '', 0, int({part}))" for name, part in self.part.items()
        }
        am_pm = self.part["half"]
        hour = int_parts["hour"]
        minute = int_parts["minute"]
        hour_24 = f"if({am_pm} = '', {hour}, mod({hour}, 12) + if({am_pm} IN ('p', 'P'), 12, 0))"
        offset = f"if({self.part['sign']} = '-', -1, 1) * (60 * {int_parts['zone_hours']} + {int_parts['zone_minutes']})"
        seconds = (
            f"3600 * {hour_24} + 60 * ({minute} - {offset}) + {int_parts['second']}"
        )
        micros = f"1000000L * ({seconds}) + int(rpad({self.part['fraction']}, 6, '0'))"
        is_valid = f"{hour} <= if({am_pm} = '', 23, 12) AND {minute} < 60 AND {int_parts['second']} < 60"
        return f"if({is_valid}, {MICROSECOND} * ({micros}), NULL)"


def _infer_date_order(
    parts_df: DataFrame, field_keys: Sequence[str], source_keys: Sequence[str]
) -> DataFrame:
    """Return distinct ``date_fields`` with their ``shape``, their date in each order, and the ``elected`` order.

    Orders are ranked by the number of valid dates for the field within its source. Ties are broken by the count for
    the whole source, then the count for the field across all sources, and finally by conventional precedence.
    """
    time_exprs = _TimeExpressions("date_fields")
    default_priority = {
        "ymd": "0",
        "mdy": "2",
        "dmy": "if(endswith(shape, '.') OR startswith(shape, '2a'), 3, 1)",
    }
    candidates_df = materialize(
        parts_df.groupBy(*field_keys, *source_keys, "date_fields")
        .count()
        .selectExpr(
            "*",
            f"{time_exprs.shape} AS shape",
            *[f"{time_exprs.date(order)} AS {order}" for order in _DATE_ORDER_FORMATS],
        )
    )
    fallback_windows = [
        f"OVER (PARTITION BY {column_list(keys)}, shape)"
        for keys in (source_keys, field_keys)
        if keys
    ]
    scores = {
        order: [
            order,
            *(f"sum({order}) {window}" for window in fallback_windows),
            default_priority[order],
        ]
        for order in _DATE_ORDER_FORMATS
    }
    score_structs = [
        f"named_struct('votes', array({', '.join(scores[order])}), 'name', '{order}')"
        for order in _DATE_ORDER_FORMATS
    ]
    group_keys = [*field_keys, *source_keys, "shape"]
    valid_counts_df = candidates_df.groupBy(*group_keys).agg(
        *named_columns(
            **{
                order: f"sum(if({order} IS NULL, 0, count))"
                for order in _DATE_ORDER_FORMATS
            }
        )
    )
    return candidates_df.join(
        valid_counts_df.selectExpr(
            *group_keys, f"greatest({', '.join(score_structs)}).name AS elected"
        ),
        group_keys,
        "left",
    )


def _with_parts(df: DataFrame, text_col: str, layouts_df: DataFrame) -> DataFrame:
    parts_df = _extract_parts(df, text_col, layouts_df, "parts")
    return parts_df.selectExpr(
        "*", f"{_TimeExpressions('parts').date_fields} AS date_fields"
    )


def detect_and_parse(
    df: DataFrame, text_col: str, field_keys: Sequence[str], source_keys: Sequence[str]
) -> DataFrame:
    """Add each value's detected ``date_format`` and ``parsed`` timestamp; both are null if it cannot be parsed.

    Args:
        text_col: The column to parse.
        field_keys: The columns that identify which field a value belongs to.
        source_keys: The columns that identify its source file. The date order is inferred per file; ambiguous
            cases fall back to the file's other fields, and then to the same field across all files.
    """
    parts_df = materialize(
        _with_parts(df, text_col, _detect_layouts(df, text_col)), "times"
    )
    format_cases = " ".join(
        f"WHEN '{order}' THEN '{pattern}'"
        for order, pattern in _DATE_ORDER_FORMATS.items()
    )
    format_expr = f"replace(CASE used {format_cases} END, ' ', right(shape, 1))"
    join_keys = [*field_keys, *source_keys, "date_fields"]
    fallback_order = "CASE WHEN elected = 'mdy' AND mdy IS NULL THEN 'dmy' WHEN elected = 'dmy' AND dmy IS NULL THEN 'mdy' END"
    dates_df = _infer_date_order(parts_df, field_keys, source_keys).selectExpr(
        "*", f"coalesce({fallback_order}, elected) AS used"
    )
    dates_df = dates_df.selectExpr(
        *join_keys,
        "CASE used WHEN 'ymd' THEN ymd WHEN 'mdy' THEN mdy ELSE dmy END AS day",
        f"replace({format_expr}, 'MM', if(contains(shape, 'a'), 'MMM', 'MM')) AS date_format",
    )
    return (
        lookup_join(parts_df, materialize(dates_df, "dates"), join_keys)
        .selectExpr(
            "*",
            f"CAST(day AS TIMESTAMP_NTZ) + {_TimeExpressions('parts').time_of_day} AS parsed",
        )
        .selectExpr(
            *map(quoted, df.columns),
            "if(parsed IS NULL, NULL, date_format) AS date_format",
            "parsed",
        )
    )


def parse_detected_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string columns to timestamps, detecting each column's formats. Unparseable text raises an error.

    One pass over ``df`` detects the shapes and another infers the date order. ISO 8601 columns skip the general parser.
    """
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in columns)
    non_iso_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (name, text)"
    ).filter(f"NOT text RLIKE r'{_ISO_PATTERN}'")
    layouts_df = _detect_layouts(non_iso_df, "text")
    orders_df = _infer_date_order(
        _with_parts(non_iso_df, "text", layouts_df), ["name"], []
    )
    # Safe to collect: one row per column and shape, and there are at most about a hundred shapes.
    inferred_orders = orders_df.select("name", "shape", "elected").distinct().collect()
    select_exprs = {name: quoted(name) for name in df.columns}
    for name in columns:
        text_col, time_exprs = quoted(name), _TimeExpressions(
            quoted(f"parts of {name}")
        )
        parse_exprs = [
            f"if({text_col} RLIKE r'{_ISO_PATTERN}', try_cast({text_col} AS TIMESTAMP_NTZ), NULL)"
        ]
        if order_by_shape := {
            shape: order for column, shape, order in inferred_orders if column == name
        }:
            df = _extract_parts(df, text_col, layouts_df, quoted(f"parts of {name}"))
            date_cases = [
                f"WHEN '{shape}' THEN {time_exprs.date_or_swapped(order)}"
                for shape, order in order_by_shape.items()
            ]
            parse_exprs.append(
                f"CAST(CASE {time_exprs.shape} {' '.join(date_cases)} END AS TIMESTAMP_NTZ) + {time_exprs.time_of_day}"
            )
        error_expr = (
            f"raise_error(concat({literal(f'unreadable {name}: ')}, {text_col}))"
        )
        select_exprs[name] = (
            f"if(trim({text_col}) != '', coalesce({', '.join(parse_exprs)}, {error_expr}), NULL) AS {text_col}"
        )
    return df.selectExpr(*select_exprs.values())
