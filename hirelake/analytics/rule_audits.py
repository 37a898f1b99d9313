"""Sensitivity analysis of the classification and salary parsing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirelake.functions.roles import OTHER_ROLE
from hirelake.functions.salary import (
    MIN_PLAUSIBLE_MONTHLY,
    MAX_PLAUSIBLE_MONTHLY,
    parse_salary,
    salary_pattern,
)
from hirelake.functions.sqltext import listed, sql
from hirelake.operators.classification import (
    scores,
    skill_points_expr,
    title_role,
    best_role_expr,
)
from hirelake.operators.matching import is_effective, with_mentions, with_skills
from hirelake.operators.taxonomy import Rules


def buzzword_filter_impact(
    postings: DataFrame, rules: Rules, context_windows: Sequence[int] = (40, 160, 320)
) -> DataFrame:
    """Compute role counts and AI shares for each context window and with the filter ``off``.

    Texts are scanned once; each setting only re-filters the extracted mentions.
    """
    mention_predicate = f"width IS NULL OR {is_effective('mention', 'width')}"
    return sql(
        f"""
        WITH settings AS (
            SELECT title, width, n_mentioned, mentions_ai,
                   filter(mentions, mention -> {mention_predicate}).skill AS skills
            FROM (SELECT *, size(array_distinct(mentions.skill.skill_id)) AS n_mentioned,
                         array_contains(mentions.skill.ai_era, true) AS mentions_ai
                  FROM $postings)
            LATERAL VIEW explode(array({listed(*map(str, context_windows), "NULL")})) AS width
        ), judged AS (
            SELECT coalesce(string(width), 'off') AS context_window, title, n_mentioned,
                   mentions_ai, array_contains(skills.ai_era, true) AS is_ai,
                   array_distinct(skills.skill_id) AS skill_ids
            FROM settings
        )
        SELECT context_window, role, count(*) AS n_postings, count_if(is_ai) AS ai_inflected,
               count_if(is_ai) / count(*) AS ai_inflected_share,
               sum(n_mentioned - size(skill_ids)) AS n_filtered,
               count_if(mentions_ai AND NOT is_ai) AS n_buzz_only
        FROM (SELECT *, {best_role_expr(rules, scores(rules, "skill_ids"))} AS role FROM judged)
        GROUP BY context_window, role
        """,
        postings=with_mentions(postings, rules),
    )


def title_role_mismatch(postings: DataFrame, rules: Rules) -> DataFrame:
    """Cross-tabulate the role inferred from the title against the classified role."""
    roles = with_skills(postings, rules).selectExpr(
        f"coalesce({title_role(rules)}, 'none') AS title_role",
        f"{best_role_expr(rules, scores(rules))} AS role",
        f"{best_role_expr(rules, skill_points_expr(rules))} AS role_by_skills",
    )
    return sql(
        """
        SELECT title_role, role, count(*) AS n_postings,
               count(*) / sum(count(*)) OVER (PARTITION BY title_role) AS share_of_title,
               count_if(role <> role_by_skills) AS n_title_decided
        FROM $roles GROUP BY title_role, role
        """,
        roles=roles,
    )


def role_floor_sweep(
    postings: DataFrame, rules: Rules, score_floors: Sequence[int] = (0, 1, 2, 3, 4, 6)
) -> DataFrame:
    """Compute each role's posting count, AI share and tie count for each score floor."""
    scored = with_skills(postings, rules).selectExpr(
        "ai_inflected", f"{scores(rules)} AS scores"
    )
    return sql(
        f"""
        WITH outcomes AS (
            SELECT ai_inflected, best_score, winner, tied, count(*) AS n
            FROM (SELECT ai_inflected, best_score,
                         {best_role_expr(rules, "scores", floor=0)} AS winner,
                         best_score > 0
                         AND size(scores) - size(array_remove(scores, best_score)) > 1 AS tied
                  FROM (SELECT *, array_max(scores) AS best_score FROM $scored))
            GROUP BY ALL
        )
        SELECT score_floor, IF(best_score >= score_floor, winner, '{OTHER_ROLE}') AS role,
               sum(n) AS n_postings, sum(IF(ai_inflected, n, 0)) / sum(n) AS ai_inflected_share,
               sum(IF(tied, n, 0)) AS n_tied
        FROM outcomes LATERAL VIEW explode(array({listed(*map(str, score_floors))})) AS score_floor
        GROUP BY ALL
        """,
        scored=scored,
    )


def ai_blind_penetration(postings: DataFrame, rules: Rules) -> DataFrame:
    """Compare each role's AI share when postings are classified with and without AI-era skills.

    A role whose prototype is made of AI-era skills has a high AI share by definition.
    """
    non_ai_skill_ids = "filter(skills, skill -> NOT skill.ai_era).skill_id"
    roles = with_skills(postings, rules).selectExpr(
        f"{best_role_expr(rules, scores(rules))} AS usual",
        f"{best_role_expr(rules, scores(rules, non_ai_skill_ids))} AS blind",
        "ai_inflected",
    )
    return sql(
        """
        SELECT role, sum(IF(role = usual, n, 0)) AS n_postings,
               try_divide(sum(IF(role = usual, n_ai, 0)), n_postings) AS ai_inflected_share,
               sum(IF(role = blind, n, 0)) AS n_blind,
               try_divide(sum(IF(role = blind, n_ai, 0)), n_blind) AS blind_ai_share,
               sum(IF(usual = blind, n, 0)) AS n_stable
        FROM (SELECT usual, blind, count(*) AS n, count_if(ai_inflected) AS n_ai
              FROM $roles GROUP BY ALL)
        LATERAL VIEW explode(array_distinct(array(usual, blind))) AS role
        GROUP BY role
        """,
        roles=roles,
    )


def salary_format_audit(postings: DataFrame) -> DataFrame:
    """Group salary strings by pattern to find formats that are unparsed or parsed incorrectly."""
    return sql(
        f"""
        WITH strings AS (
            SELECT source, salary_raw, count(*) AS n FROM $postings GROUP BY ALL
        ), parsed AS (
            SELECT *, {salary_pattern("salary_raw")} AS pattern,
                   {parse_salary("salary_raw")}.monthly_point AS monthly
            FROM strings
        )
        SELECT source, pattern, sum(n) AS n_postings, sum(IF(monthly IS NULL, 0, n)) AS n_known,
               sum(IF(monthly < {MIN_PLAUSIBLE_MONTHLY}, n, 0)) AS n_too_low,
               sum(IF(monthly > {MAX_PLAUSIBLE_MONTHLY}, n, 0)) AS n_too_high,
               min(monthly) AS min_monthly, max(monthly) AS max_monthly, min(salary_raw) AS example
        FROM parsed GROUP BY source, pattern
        """,
        postings=postings,
    )
