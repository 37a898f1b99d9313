"""Resolve employer-entered skill tags using the taxonomy and the alias cache."""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import sql
from hirelake.functions.text import fold
from hirelake.operators.ranking import first_per_group

UNRESOLVED = "resolution IN ('miss', 'stale')"


def get_latest_answers(alias_cache: DataFrame) -> DataFrame:
    """Return the latest answer per normalized spelling. A null ``skill_id`` means "not a skill"."""
    normalized = alias_cache.selectExpr(
        f"{fold('surface')} AS surface", "* EXCEPT (surface)"
    )
    latest = first_per_group(normalized, ["surface"], "resolved_at DESC, entry_id DESC")
    return latest.filter("surface <> ''").select("surface", "skill_id")


def canonicalize_tags(
    details: DataFrame, taxonomy: DataFrame, alias_cache: DataFrame
) -> DataFrame:
    """Return one row per distinct tag, with its usage counts, skill ID and resolution status.

    ``alias`` and ``cached`` tags have a skill ID. ``rejected`` tags are known not to be skills,
    ``stale`` tags resolved to a skill no longer in the taxonomy, and a ``miss`` has no cache entry.
    """
    return sql(
        f"""
        WITH tags AS (
            SELECT surface, count(*) AS n_uses, count(DISTINCT job_id) AS n_jobs
            FROM $details LATERAL VIEW explode(transform(tags, tag -> {fold("tag")})) AS surface
            WHERE surface <> '' GROUP BY surface
        ), aliases AS (
            SELECT {fold("alias")} AS surface, min(skill_id) AS by_alias
            FROM $taxonomy LATERAL VIEW explode(aliases) AS alias GROUP BY ALL
        ), answers AS (
            SELECT surface, known.skill_id AS by_cache,
                   CASE WHEN answer.skill_id IS NULL THEN 'rejected'
                        WHEN known.skill_id IS NULL THEN 'stale'
                        ELSE 'cached' END AS verdict
            FROM $answers answer LEFT JOIN $taxonomy known ON answer.skill_id = known.skill_id
        )
        SELECT surface, IF(by_alias IS NULL, coalesce(verdict, 'miss'), 'alias') AS resolution,
               coalesce(by_alias, by_cache) AS skill_id, n_uses, n_jobs
        FROM tags LEFT JOIN aliases USING (surface) LEFT JOIN answers USING (surface)
        """,
        details=details,
        taxonomy=taxonomy,
        answers=get_latest_answers(alias_cache),
    )


def with_cached_synonyms(taxonomy: DataFrame, alias_cache: DataFrame) -> DataFrame:
    """Return the resolved taxonomy with each skill's cached spellings merged into its aliases."""
    return sql(
        """
        SELECT * EXCEPT (aliases, synonyms),
               sort_array(array_union(aliases, coalesce(synonyms, array()))) AS aliases
        FROM $taxonomy
        LEFT JOIN (SELECT skill_id, collect_set(surface) AS synonyms
                   FROM $answers WHERE skill_id IS NOT NULL GROUP BY skill_id) USING (skill_id)
        """,
        taxonomy=taxonomy,
        answers=get_latest_answers(alias_cache),
    )
