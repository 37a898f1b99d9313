"""Parse required years of experience and map them to seniority bands."""

from hirelake.functions.sqltext import literal
from hirelake.functions.text import ascii_digits

MAX_EXPERIENCE_YEARS = 60

_YEARS_PATTERN = literal(r"(?<!\d)(\d++)\p{IsWhite_Space}*+年")


def seniority_years(text: str) -> str:
    """Extract the first integer followed by 年 (years), or null if there is none."""
    return f"try_cast(get(regexp_extract_all({ascii_digits(text)}, {_YEARS_PATTERN}), 0) AS int)"


def seniority_band(years: str) -> str:
    """Map years to a seniority band. Calendar years misparsed as experience map to ``unknown``."""
    return f"""CASE WHEN {years} <= 2 THEN '0-2'
                    WHEN {years} <= 5 THEN '3-5'
                    WHEN {years} <= {MAX_EXPERIENCE_YEARS} THEN '6+'
                    ELSE 'unknown' END"""
