"""Datasets for the dashboard panels, formatted for display."""

from pyspark.sql import DataFrame

from hirelake.analytics.premium import premium_comparison
from hirelake.functions.display import NULL_PLACEHOLDER, money, percent, signed_percent
from hirelake.functions.roles import FOCUS_ROLE, is_reported, report_order
from hirelake.functions.sqltext import literal, sql
from hirelake.operators.ranking import top_n_per_group

_MAX_DISPLAYED_SKILLS = 80


def role_brief(penetration: DataFrame, premium: DataFrame) -> DataFrame:
    """Build the role selector entries, each with its AI share and salary summary."""
    medians_expr = f"concat_ws(' / ', {money('ai_median')}, {money('non_ai_median')})"
    return sql(
        f"""
        WITH roles AS (SELECT *, {report_order("role")} AS role_order FROM $penetration)
        SELECT role, role_label, role_order,
               role_order = (SELECT min(role_order) FROM roles) AS is_default,
               n_postings, ai_inflected_share * 100 AS ai_share_pct,
               IF(availability = 'none', '{NULL_PLACEHOLDER}', {medians_expr}) AS salary_text,
               CASE availability WHEN 'both' THEN coalesce({signed_percent("premium_pct")}, '')
                                 WHEN 'ai_only' THEN 'no non-AI baseline'
                                 WHEN 'non_ai_only' THEN 'no AI baseline'
                                 ELSE 'no salary data' END AS salary_note
        FROM roles JOIN $comparison USING (role)
        """,
        penetration=penetration,
        comparison=premium_comparison(premium),
    )


def role_headlines(penetration: DataFrame, premium: DataFrame) -> DataFrame:
    """Build a one-sentence summary per reported role, with a warning for small salary samples."""
    ai_pay = money("ai_median")
    non_ai_pay = money("non_ai_median")
    premium_expr = (
        f"coalesce(concat(' (', {signed_percent('premium_pct')}, ', ', trend, ')'), '')"
    )
    salary_expr = f"""CASE availability
        WHEN 'both'
            THEN printf('they pay a median of %s a month against %s%s', {ai_pay}, {non_ai_pay}, {premium_expr})
        WHEN 'ai_only'
            THEN printf('they pay a median of %s a month and no other posting states its pay', {ai_pay})
        WHEN 'non_ai_only'
            THEN printf('only the others state their pay, a median of %s a month', {non_ai_pay})
        ELSE 'no posting states its pay' END"""
    return sql(
        f"""
        SELECT role,
               printf('%s: %s of %d postings ask for an AI-era skill; %s.', role_label,
                      {percent("ai_inflected_share * 100")}, n_postings, {salary_expr}) AS headline,
               IF(small_sample,
                  printf('Only %d stated on the smaller side.', least(ai_n, non_ai_n)),
                  '') AS caution
        FROM $penetration JOIN $comparison USING (role)
        """,
        penetration=penetration,
        comparison=premium_comparison(premium),
    )


def penetration_chart(
    penetration: DataFrame, selected_role: str = FOCUS_ROLE
) -> DataFrame:
    """Return one labelled bar chart row per reported role, flagging ``selected_role``."""
    return penetration.filter(is_reported("role")).selectExpr(
        "role",
        "role_label",
        f"{report_order('role')} AS role_order",
        "n_postings",
        "ai_inflected_share * 100 AS share_pct",
        f"concat({percent('share_pct')}, ' (n=', n_postings, ')') AS bar_label",
        f"role = {literal(selected_role)} AS selected",
    )


def showcase_postings(flat_postings: DataFrame, limit: int = 6) -> DataFrame:
    """Return example postings per reported role: AI postings first, then by descending salary."""
    order_by = "ai_inflected DESC, monthly_point DESC NULLS LAST, posting_id"
    top_postings = top_n_per_group(flat_postings, ["role"], order_by, limit)
    return top_postings.filter(is_reported("role")).selectExpr(
        "role",
        "place",
        "posting_id",
        "title",
        "company",
        "upper(source) AS source_text",
        "IF(ai_inflected, '✓', '') AS ai_mark",
        f"coalesce({money('monthly_point')}, '{NULL_PLACEHOLDER}') AS monthly_text",
        f"left(skill_names, {_MAX_DISPLAYED_SKILLS}) AS skills_text",
        "monthly_point",
    )
