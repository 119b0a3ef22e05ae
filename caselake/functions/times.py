"""SQL expressions for parsing, truncating and subtracting ``TIMESTAMP_NTZ`` values.

Several built-ins (``date_trunc``, ``timestampdiff``, ``unix_micros``) convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions give the same result in every time zone.
"""

# Timestamp formats used by the feeds: yyyy-MM-dd or MM/dd/yyyy, with an optional time of day.
_TIME_OF_DAY_PATTERN = r"([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
_YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}" + _TIME_OF_DAY_PATTERN
_MONTH_FIRST_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}" + _TIME_OF_DAY_PATTERN

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in one of the feeds' formats. Unsupported formats and invalid values become null."""
    iso_text = f"concat(substr({text}, 7, 4), '-', replace(left({text}, 5), '/', '-'), substr({text}, 11))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN {text}"
        f" WHEN {text} RLIKE r'{_MONTH_FIRST_PATTERN}' THEN {iso_text} END AS TIMESTAMP_NTZ)"
    )


def parse_date(text: str) -> str:
    """Parse a date from any format that ``parse_timestamp`` accepts."""
    return day_of(parse_timestamp(text))


def truncate_to_millis(timestamp: str) -> str:
    """Truncate a timestamp to millisecond precision."""
    return _truncate_timestamp(timestamp, 1_000)


def truncate_to_seconds(timestamp: str) -> str:
    """Truncate a timestamp to second precision."""
    return _truncate_timestamp(timestamp, 1_000_000)


def _truncate_timestamp(timestamp: str, unit_micros: int) -> str:
    return (
        f"({timestamp} - {MICROSECOND} * pmod({to_micros(timestamp)}, {unit_micros}))"
    )


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return _truncate_timestamp(timestamp, MICROS_PER_HOUR)


def truncate_to_week(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"date_sub({day_of(timestamp)}, weekday({day_of(timestamp)}))"


def micros_between(start: str, end: str) -> str:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return f"(({end} - {start}) DIV {MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return f"({micros_between(start, end)} / 1e6)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of whole 24-hour periods from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV INTERVAL 1 DAY)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + {MICROSECOND} * ({micros}))"
