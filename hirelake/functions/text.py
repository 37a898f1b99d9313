"""String functions for mixed Chinese and English text."""

from collections.abc import Iterable

from hirelake.functions.sqltext import literal

# Every code point with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The range of common Chinese characters, for use inside a regex character class.
HAN = "\u4e00-\u9fff"

_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_ASCII_DIGIT_EQUIVALENTS = "".join(str(int(digit)) for digit in _NON_ASCII_DIGITS)
_LINE_BREAK = literal(r"[\r\n\x{2028}\x{2029}]")
_SPACE_RUN = literal(r"\p{IsWhite_Space}+")


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def split_lines(text: str) -> str:
    """Split on carriage returns, line feeds and the Unicode line and paragraph separators."""
    return f"split({text}, {_LINE_BREAK})"


def fold(text: str) -> str:
    """Normalize text for comparison: lowercase, collapse whitespace and trim."""
    return f"btrim(regexp_replace(lower({text}), {_SPACE_RUN}, ' '))"


def ascii_digits(text: str) -> str:
    """Convert all Unicode decimal digits, including full-width ones, to ASCII."""
    return f"translate({text}, '{_NON_ASCII_DIGITS}', '{_ASCII_DIGIT_EQUIVALENTS}')"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether ``text`` contains any of ``substrings`` (case-sensitive)."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def first_non_empty(*expressions: str) -> str:
    """Return the first value that is neither null nor empty, defaulting to an empty string."""
    return (
        "coalesce(" + "".join(f"nullif({expr}, ''), " for expr in expressions) + "'')"
    )


def first_where(array: str, alias: str, condition: str) -> str:
    """Return the first element (bound to ``alias``) matching ``condition``, or an empty string."""
    return f"coalesce(get(filter({array}, {alias} -> {condition}), 0), '')"


def distinct_items(array: str) -> str:
    """Remove nulls and duplicates from an array. A null array is treated as empty."""
    return f"array_distinct(array_compact(coalesce({array}, array())))"


def join_sorted(array: str) -> str:
    """Sort an array in code point order and join its elements with commas."""
    return f"array_join(sort_array({array}), ',')"
