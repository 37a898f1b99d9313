"""Compare training syllabi with the skill taxonomy and the most in-demand skills."""

from pyspark.sql import DataFrame

from hirelake.functions.display import NULL_PLACEHOLDER, percent
from hirelake.functions.roles import FOCUS_ROLE
from hirelake.functions.sqltext import sql
from hirelake.functions.text import distinct_items, join_sorted
from hirelake.operators.matching import with_mentions
from hirelake.operators.taxonomy import Rules


def curriculum_gap(top_skills: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Join each syllabus to its role's ``top_skills_mixed``. Rows not ``taught`` are skill gaps."""
    return _join_syllabi(top_skills, syllabi).selectExpr(
        "syllabus_id",
        "skill_id",
        "coalesce(provider, 'Unknown provider') AS provider",
        "coalesce(program, 'Unknown program') AS program",
        "role AS target_role",
        "name",
        "ai_era",
        "count",
        "pct",
        "plot_order",
        "is_taught AS taught",
    )


def curriculum_gap_summary(top_skills: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Count the top skills each syllabus teaches and find its top-ranked missing AI-era skill."""
    return sql(
        f"""
        SELECT syllabus_id, coalesce(provider, '') AS provider, coalesce(program, '') AS program,
               role AS target_role, size(taught) AS n_taught_total,
               int(count_if(NOT ai_era AND is_taught)) AS foundational_taught,
               int(count_if(NOT ai_era)) AS foundational_total,
               int(count_if(ai_era AND is_taught)) AS ai_era_taught,
               int(count_if(ai_era)) AS ai_era_total,
               coalesce(min_by(concat(name, ' (', {percent("pct")}, ')'), side_rank)
                            FILTER (WHERE ai_era AND NOT is_taught),
                        '{NULL_PLACEHOLDER}') AS biggest_uncovered_ai
        FROM $overlay GROUP BY ALL
        """,
        overlay=_join_syllabi(top_skills, syllabi),
    )


def syllabus_topics(syllabi: DataFrame, taxonomy: DataFrame, rules: Rules) -> DataFrame:
    """Validate taught skill IDs against the taxonomy and match its aliases in free-text topics."""
    taught, untracked = (
        syllabi.selectExpr("syllabus_id", f"explode({distinct_items(column)}) AS topic")
        for column in ("taught", "untracked")
    )
    return sql(
        f"""
        SELECT syllabus_id, 'taught' AS list_name, topic,
               IF(skill_id IS NULL, 'unknown_id', 'tracked') AS status,
               coalesce(skill_id, '') AS skill_ids
        FROM $taught LEFT JOIN $taxonomy ON topic = skill_id
        UNION ALL
        SELECT syllabus_id, 'untracked', topic, IF(size(mentions) > 0, 'mappable', 'untracked'),
               {join_sorted("array_distinct(mentions.skill.skill_id)")}
        FROM $untracked
        """,
        taught=taught,
        taxonomy=taxonomy,
        untracked=with_mentions(untracked, rules, "topic"),
    )


def normalize_syllabi(syllabi: DataFrame) -> DataFrame:
    """Fill in the default target ``role`` where null and deduplicate the ``taught`` skill IDs."""
    return syllabi.selectExpr(
        "syllabus_id",
        "provider",
        "program",
        f"coalesce(target_role, '{FOCUS_ROLE}') AS role",
        f"{distinct_items('taught')} AS taught",
    )


def _join_syllabi(top_skills: DataFrame, syllabi: DataFrame) -> DataFrame:
    joined = normalize_syllabi(syllabi).join(top_skills, "role")
    return joined.selectExpr("*", "array_contains(taught, skill_id) AS is_taught")
