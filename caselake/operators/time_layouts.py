"""Locate the parts of a timestamp from its shape: the lowercased text with every digit replaced by 9.

A column has few distinct shapes regardless of its size, so this runs once per shape and Spark extracts the substrings.
The time of day, time zone and weekday are recognized at any position. The remainder must be three date fields.
"""

import re

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# Time zone abbreviations and their UTC offsets in hours.
ZONE_OFFSETS = {
    "z": 0,
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "wet": 0,
    "west": 1,
    "bst": 1,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

PARTS = "field0 separator field1 field2 hour minute second fraction half sign zone_hours zone_minutes".split()

# Each part is the substring of ``length`` characters at ``start`` (1-based), followed by the literal ``fixed``.
LAYOUT_TYPE = "array<struct<start: int, length: int, fixed: string>>"

_TIME_PATTERNS = (
    r"(?<!9)(?P<hour>99?):(?P<minute>99)(?::(?P<second>99)(?:[.,](?P<fraction>9{1,6})9*)?)?(?!9)",
    r"(?<=^9{8})[ t_]?(?P<hour>99)(?P<minute>99)(?:(?P<second>99)(?:[.,](?P<fraction>9{1,6})9*)?)?(?!9)",
    r"(?<!9)(?P<hour>99?)(?= ?[ap]\.?m\b)",
)
_TIME_SUFFIX_PATTERN = (
    r"(?: ?(?P<half>[ap])\.?m\b\.?)?"
    r"(?: ?(?:utc|gmt)?(?P<sign>[+-])(?P<zone_hours>99):?(?P<zone_minutes>99)?(?![9/.-]))?"
)
_MONTH_NAMES = {*MONTHS, *(month[:3] for month in MONTHS), "sept"}
_IGNORED_TOKENS = {
    *WEEKDAYS,
    *(day[:3] for day in WEEKDAYS),
    "tues",
    "thur",
    "thurs",
    "st",
    "nd",
    "rd",
    "th",
    "t",
    "at",
    "of",
}


def layout_of(shape: str) -> list[tuple[int, int, str]] | None:
    """Return ``(start, length, fixed)`` for each of ``PARTS``, or None if the shape is not a timestamp."""
    spans, literals, date_spans = {}, {}, []
    if time_match := next(
        filter(
            None,
            (
                re.search(pattern + _TIME_SUFFIX_PATTERN, shape)
                for pattern in _TIME_PATTERNS
            ),
        ),
        None,
    ):
        spans = {
            part: time_match.span(part)
            for part, value in time_match.groupdict().items()
            if value
        }
        shape = (
            shape[: time_match.start()]
            + " " * len(time_match[0])
            + shape[time_match.end() :]
        )
    for token_match in re.finditer(r"9+|[a-z]+|[^-/.,:_ ]", shape):
        token, (start, end) = token_match[0], token_match.span()
        if token == "9" * 8:
            date_spans += [(start, start + 4), (start + 4, start + 6), (start + 6, end)]
        elif token in ("9", "99", "9999") or token in _MONTH_NAMES:
            date_spans.append((start, end))
        elif (
            token in ZONE_OFFSETS
            and time_match
            and not literals
            and "sign" not in spans
        ):
            literals = {
                "sign": "-" if ZONE_OFFSETS[token] < 0 else "+",
                "zone_hours": str(abs(ZONE_OFFSETS[token])),
            }
        elif token not in _IGNORED_TOKENS:
            return None
    if len(date_spans) != 3:
        return None
    spans |= {f"field{index}": span for index, span in enumerate(date_spans)}
    literals["separator"] = next(
        (char for char in shape[date_spans[0][1] : date_spans[1][0]] if char in "-/. "),
        "-",
    )
    return [
        (start + 1, end - start, literals.get(part, ""))
        for part in PARTS
        for start, end in [spans.get(part, (0, 0))]
    ]
