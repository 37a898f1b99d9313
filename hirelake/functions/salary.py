"""Parse Taiwanese salary strings and normalize them to monthly amounts in NT$."""

from hirelake.functions.sqltext import let, literal
from hirelake.functions.text import ascii_digits, contains_any

# Markers for a negotiable salary. Any accompanying amount is a legal minimum, not an offer.
NEGOTIABLE_MARKERS = ("面議", "面試後", "依公司規定", "電議", "面談")
# Markers for yearly and hourly pay; the period defaults to monthly.
YEARLY_MARKERS = ("年薪", "/年", "/ 年", "/yr", "/ yr", "per year", "annual")
HOURLY_MARKERS = ("時薪", "/hr", "/ hr", "/小時", "/ 小時", "per hour", "hourly")
# Separators between range bounds, and the "and above" marker for open-ended ranges.
RANGE_SEPARATORS = r"~\-—到至"
OPEN_ENDED_MARKER = "以上"

HOURS_PER_MONTH = 176
MIN_PLAUSIBLE_MONTHLY = 20_000
MAX_PLAUSIBLE_MONTHLY = 500_000

_RANGE_BOUND_PATTERN = literal(rf"(\d+(?:\.\d+)?)[^{RANGE_SEPARATORS}]*")
_NUMBER_PATTERN = literal(r"\p{Nd}++(?:[,，.]\p{Nd}++)*+")


def parse_salary(text: str) -> str:
    """Parse a salary into a struct of raw text, pay period, amounts and monthly equivalents.

    Amounts are parsed as written: multipliers such as 萬 and K are not applied and reversed
    ranges are not swapped. The salary format audit shows where this causes incorrect results.
    """
    normalized = ascii_digits(f"replace(replace({text}, ','), '，')")
    extracted = f"""named_struct(
        'figures', IF({contains_any(text, NEGOTIABLE_MARKERS)}, NULL,
                      regexp_extract_all({normalized}, {_RANGE_BOUND_PATTERN})),
        'period', CASE WHEN {contains_any(text, YEARLY_MARKERS)} THEN 'yearly'
                       WHEN {contains_any(text, HOURLY_MARKERS)} THEN 'hourly'
                       ELSE 'monthly' END)"""
    bounds = f"""named_struct(
        'low', double(get(stated.figures, 0)),
        'high', double(get(stated.figures,
                           IF(size(stated.figures) > 1 OR contains({text}, '{OPEN_ENDED_MARKER}'), 1, 0))),
        'times', IF(stated.period = 'hourly', {HOURS_PER_MONTH}, 1),
        'per', IF(stated.period = 'yearly', 12, 1))"""
    monthly_min, monthly_max = (
        f"(pay.{bound} * pay.times / pay.per)" for bound in ("low", "high")
    )
    salary = f"""named_struct(
        'raw', {text},
        'salary_known', pay.low IS NOT NULL,
        'salary_period', IF(pay.low IS NULL, 'unknown', stated.period),
        'amount_min', pay.low,
        'amount_max', pay.high,
        'monthly_min', {monthly_min},
        'monthly_max', {monthly_max},
        'monthly_point', coalesce(({monthly_min} + {monthly_max}) / 2, {monthly_min}))"""
    return let("stated", extracted, let("pay", bounds, salary))


def salary_pattern(text: str) -> str:
    """Replace every number in a salary string with ``#``."""
    return f"regexp_replace({text}, {_NUMBER_PATTERN}, '#')"


def is_plausible(monthly_amount: str) -> str:
    """Check whether a monthly amount is within the plausible range for a full-time salary."""
    return f"({monthly_amount} >= {MIN_PLAUSIBLE_MONTHLY} AND {monthly_amount} <= {MAX_PLAUSIBLE_MONTHLY})"


def percent_above(amount: str, baseline: str) -> str:
    """Return the percent change from ``baseline`` to ``amount``; null for a zero or null baseline."""
    return f"(try_divide({amount} - {baseline}, {baseline}) * 100)"
