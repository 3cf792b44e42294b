"""Parse source values into their declared types. Unparseable values become null instead of raising an error.

These functions take and return Spark SQL expression strings, the same format as validation rules. This allows all
of a table's casts to be combined into a single expression, regardless of the number of fields.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StringType

from lakeconform.declarations import Field

# Source timestamp: a date with an optional HH:mm:ss time, fractional seconds and UTC offset.
_SOURCE_TIMESTAMP_PATTERN = (
    r"^\s*\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\s*\z"
)

# ISO 8601: a calendar, week or ordinal date with an optional time at any precision. Extended format (with
# separators) and basic format (without) cannot be mixed.
_ISO_EXTENDED_PATTERN = (
    r"\d{4}-(?:\d\d-\d\d|W\d\d-[1-7]|\d{3})"
    r"(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_ISO_BASIC_PATTERN = r"\d{4}(?:\d{4}|W\d\d[1-7]|\d{3})(?:[T ]\d\d(?:\d\d(?:\d\d(?:[.,]\d+)?)?)?(?:Z|[+-]\d\d(?:\d\d)?)?)?"
_ISO_8601_PATTERN = rf"^(?!0000)(?:{_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN})\z"
# Capture groups: hour, minute, second, fraction, offset.
_ISO_TIME_PARTS_PATTERN = r"^[^T ]+(?:[T ](\d\d):?(\d\d)?:?(\d\d)?[.,]?(\d+)?(.*))?"
# A cast would silently trim these characters along with leading and trailing whitespace.
_CONTROL_CHARACTER_PATTERN = r"[\x00-\x08\x0E-\x1F\x7F]"
_STRICT_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_field(field: Field, source_type: DataType) -> str:
    """Cast the source column for ``field`` to its declared type."""
    expr = f"`{field.name}`"
    if isinstance(source_type, StringType):
        if field.pattern:
            expr = f"try_to_timestamp(trim({expr}), {quote_sql_string(field.pattern)})"
        elif field.type == "timestamp":
            return parse_timestamp(expr)
        elif field.type != "string":
            is_safe_to_cast = f"{_starts_with_digit(expr)} AND {_starts_with_digit(f'substring({expr}, -1)')}"
            is_safe_to_cast += (
                f" OR {expr} NOT RLIKE {quote_sql_string(_CONTROL_CHARACTER_PATTERN)}"
            )
            return (
                f"CASE WHEN {is_safe_to_cast} THEN try_cast({expr} AS {field.type}) END"
            )
    return f"try_cast({expr} AS {field.type})"


def parse_timestamp(expr: str) -> str:
    """Parse a source timestamp, using the session time zone if it has no offset.

    The format is validated first because a plain cast also accepts year-only and time-only values. It resolves the
    latter against the *current date*, which would make reruns non-deterministic. Most values look like
    ``2025-10-24T07:45:32``, so a fast path checks length and separators to skip the more expensive regex match.
    """
    separator_checks = (
        f"substring({expr}, {pos}, 1) = '{sep}'"
        for pos, sep in ((5, "-"), (11, "T"), (17, ":"))
    )
    is_common_format = " AND ".join(
        [
            f"octet_length({expr}) = 19",
            *separator_checks,
            _starts_with_digit(f"substring({expr}, 19, 1)"),
        ]
    )
    return f"CASE WHEN {is_common_format} OR {expr} RLIKE {quote_sql_string(_SOURCE_TIMESTAMP_PATTERN)} THEN try_cast({expr} AS timestamp) END"


def parse_strict_date(expr: str) -> str:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return f"CASE WHEN {expr} RLIKE {quote_sql_string(_STRICT_DATE_PATTERN)} THEN try_cast({expr} AS date) END"


def parse_iso_timestamp(expr: str) -> str:
    """Parse a user-supplied ISO 8601 date or datetime. Omitted time components default to zero."""
    extended_time = f"regexp_replace({expr}, {quote_sql_string(_ISO_TIME_PARTS_PATTERN)}, 'T$1:$2:$3.$4$5')"
    time_expr = f"regexp_replace({extended_time}, '(?<=[T:.])(?![0-9])', '00')"
    date_expr = _parse_iso_date(f"replace(regexp_extract({expr}, '^[^T ]+', 0), '-')")
    return f"CASE WHEN {expr} RLIKE {quote_sql_string(_ISO_8601_PATTERN)} THEN try_cast(string({date_expr}) || {time_expr} AS timestamp) END"


def _parse_iso_date(expr: str) -> str:
    """Parse ``YYYYMMDD``, ``YYYYWwwD`` or ``YYYYDDD``, returning null if the date does not exist in that year."""

    def extract_int(pos: int, length: int) -> str:
        return f"try_cast(substring({expr}, {pos}, {length}) AS int)"

    year, week = extract_int(1, 4), extract_int(6, 2)
    # January 4 is always in ISO week 1.
    jan_4 = f"make_date({year}, 1, 4)"
    week_date = f"date_add({jan_4}, 7 * ({week} - 1) + {extract_int(8, 1)} - 1 - weekday({jan_4}))"
    ordinal_date = f"date_add({jan_4}, {extract_int(5, 3)} - 4)"
    return (
        f"CASE WHEN contains({expr}, 'W') THEN if(weekofyear({week_date}) = {week}, {week_date}, NULL) "
        f"WHEN length({expr}) = 7 THEN if(year({ordinal_date}) = {year}, {ordinal_date}, NULL) "
        f"ELSE try_cast(regexp_replace({expr}, '(....)(..)(..)', '$1-$2-$3') AS date) END"
    )


def _starts_with_digit(expr: str) -> str:
    """Check whether ``expr`` starts with a digit, without using a regex."""
    return f"{expr} >= '0' AND {expr} < ':'"
