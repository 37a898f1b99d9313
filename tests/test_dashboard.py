"""Test dashboard headlines for every combination of salary availability, using synthetic marts."""

import pytest

from hirelake.analytics import dashboard, premium
from hirelake.functions.roles import ROLE_LABELS
from hirelake.schemas import MARTS
from tests.support import rows

MEDIANS = {
    "data_analyst": (63_000.9, 60_000.0),
    "data_scientist": (57_000.0, 60_000.0),
    "ml_engineer": (70_000.0, None),
    "algorithm_engineer": (None, 40_000.0),
    "ai_engineer": (None, None),
    "backend": (50_000.0, 0.0),
}


@pytest.fixture(scope="module")
def marts(spark):
    penetration_rows = [
        (role, 40, 10, 0.25, ROLE_LABELS[role]) for role in (*MEDIANS, "other")
    ]
    premium_rows = [
        (
            role,
            group,
            20,
            0 if median is None else salary_count,
            median,
            1.0,
            ROLE_LABELS[role],
        )
        for role, medians in MEDIANS.items()
        for group, salary_count, median in zip(
            ("ai_inflected", "non_ai"), (9, 10), medians
        )
    ]
    return (
        spark.createDataFrame(penetration_rows, MARTS["role_ai_penetration"]),
        spark.createDataFrame(premium_rows, MARTS["ai_premium"]),
    )


def test_trend_is_flat_at_five_percent_threshold(marts):
    comparison_df = premium.premium_comparison(marts[1])
    assert comparison_df.count() == 7
    assert rows(
        comparison_df.filter("availability = 'both'"), "role", "trend", "small_sample"
    ) == [
        ("backend", None, True),
        ("data_analyst", "premium", True),
        ("data_scientist", "flat", True),
    ]


def test_role_brief(marts):
    brief_df = dashboard.role_brief(*marts)
    assert rows(brief_df, "role_order", "is_default", "salary_text", "salary_note") == [
        (2, True, "NT$63,000 / NT$60,000", "+5%"),
        (3, False, "NT$57,000 / NT$60,000", "-5%"),
        (4, False, "NT$70,000", "no non-AI baseline"),
        (5, False, "NT$40,000", "no AI baseline"),
        (6, False, "—", "no salary data"),
        (7, False, "NT$50,000 / NT$0", ""),
    ]


def test_role_headlines(marts):
    headlines = {row.role: row for row in dashboard.role_headlines(*marts).collect()}
    assert headlines.keys() == MEDIANS.keys()
    assert headlines["data_analyst"].headline == (
        "Data Analyst: 25% of 40 postings ask for an AI-era skill; "
        "they pay a median of NT$63,000 a month against NT$60,000 (+5%, premium)."
    )
    assert headlines["data_analyst"].caution == "Only 9 stated on the smaller side."
    assert headlines["backend"].headline.endswith("against NT$0.")
    assert headlines["ml_engineer"].headline.endswith(
        "no other posting states its pay."
    )
    assert headlines["algorithm_engineer"].headline.endswith("NT$40,000 a month.")
    assert headlines["ai_engineer"].headline.endswith("no posting states its pay.")
    assert headlines["ai_engineer"].caution == ""
