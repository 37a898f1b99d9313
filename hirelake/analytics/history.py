"""Observation history and version history for postings."""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import sql
from hirelake.functions.text import join_sorted
from hirelake.functions.times import utc_date
from hirelake.operators.normalize import enrich_postings
from hirelake.operators.ranking import first_per_group
from hirelake.operators.skew import with_window_columns
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize

# Content hash for change detection. Length prefixes keep the field boundaries unambiguous.
_CONTENT_HASH = """unhex(sha2(
    concat_ws(' ', length(title), length(salary_raw), title, salary_raw, jd_text), 256))"""


def sighting_history(events: DataFrame) -> DataFrame:
    """Return each posting's first and last seen times, observation counts and longest gap.

    Events are aggregated by day before windowing, so even a hot key has at most one row per day.
    """
    return sql(
        f"""
        WITH sightings AS (
            SELECT posting_id, event_time, count(*) AS n_events FROM $events GROUP BY ALL
        ), days AS (
            SELECT posting_id, {utc_date("event_time")} AS day, min(event_time) AS first_seen,
                   max(event_time) AS last_seen, sum(n_events) AS n_events, count(*) AS n_sightings
            FROM sightings GROUP BY ALL
        ), gaps AS (
            SELECT *, datediff(day, lag(day) OVER (PARTITION BY posting_id ORDER BY day)) AS gap
            FROM days
        )
        SELECT posting_id, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
               sum(n_events) AS n_events, sum(n_sightings) AS n_sightings,
               int(count(*)) AS n_days_seen, datediff(max(day), min(day)) + 1 AS days_listed,
               max(gap) AS longest_gap_days
        FROM gaps GROUP BY posting_id
        """,
        events=events,
    )


def posting_versions(records: DataFrame, rules: Rules) -> DataFrame:
    """Build an SCD Type 2 history of title, text and salary edits, with skills added and removed.

    Reverting to earlier content also creates a version. Records without a fetch time are dropped.
    Text is hashed map-side, so it is never shuffled.
    """
    refined = enrich_postings(
        records.filter("fetched_at IS NOT NULL"), rules
    ).selectExpr(
        "record_id",
        "posting_id",
        "fetched_at",
        f"{_CONTENT_HASH} AS content",
        "role",
        "salary.monthly_point",
        "skills.skill_id AS skills",
        "1 AS fetch",
    )
    fetches = first_per_group(refined, ["posting_id", "fetched_at"], "record_id DESC")
    fetch_history = _scan_posting_history(
        fetches, summed=["fetch"], shifted=["content"]
    )
    edits = fetch_history.filter("NOT content <=> previous_content").selectExpr(
        "* EXCEPT (content, previous_content, fetch)", "1 AS edit"
    )
    versions = _scan_posting_history(
        edits, ["edit"], ["fetched_at", "running_fetch", "skills"]
    )
    previous_skills_expr = "coalesce(previous_skills, skills)"
    return versions.selectExpr(
        "posting_id",
        "int(running_edit) AS version",
        "fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
        "coalesce(next_running_fetch, total_fetch + 1) - running_fetch AS n_fetches",
        "role",
        "monthly_point",
        f"{join_sorted(f'array_except(skills, {previous_skills_expr})')} AS skills_added",
        f"{join_sorted(f'array_except({previous_skills_expr}, skills)')} AS skills_removed",
    )


def _scan_posting_history(
    df: DataFrame, summed: list[str], shifted: list[str]
) -> DataFrame:
    return with_window_columns(
        materialize(df), ["posting_id"], ["fetched_at"], summed, shifted
    )
