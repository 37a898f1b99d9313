"""Number formatting for the dashboard."""

NULL_PLACEHOLDER = "—"


def money(amount: str) -> str:
    """Format an amount truncated to whole dollars, such as ``NT$61,250``. Nulls are preserved."""
    return f"concat('NT$', format_number({amount} - {amount} % 1, 0))"


def percent(value: str) -> str:
    """Format a percentage as a whole number, rounding half to even."""
    return f"concat(format_number(rint({value}), '0'), '%')"


def signed_percent(value: str) -> str:
    """Format a whole percentage with its sign, even at zero, such as ``+22%`` or ``-0%``."""
    return f"concat(IF({value} < 0, '-', '+'), {percent(f'abs({value})')})"
