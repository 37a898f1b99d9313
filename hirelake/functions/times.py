"""Strict date and timestamp parsing, and UTC conversions independent of the session time zone."""

from hirelake.functions.sqltext import literal

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_AND_TIME = _DATE + r"T\d\d:\d\d:\d\d(\.\d+)?"
_DATE_ONLY = literal(_DATE + r"\z")
_WITHOUT_ZONE = literal(_DATE_AND_TIME + r"\z")
_WITH_ZONE = literal(_DATE_AND_TIME + r"(Z|[+-]\d\d(:?\d\d)?)\z")


def iso_date(text: str) -> str:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    return f"CASE WHEN {text} RLIKE {_DATE_ONLY} THEN try_cast({text} AS date) END"


def iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp, returning null if invalid. The time zone defaults to UTC."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_WITH_ZONE} THEN {text}
        WHEN {text} RLIKE {_WITHOUT_ZONE} THEN concat({text}, 'Z')
    END AS timestamp)"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'MM')"


def utc_midnight(date: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({date}) * 86400L)"
