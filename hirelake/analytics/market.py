"""Market breakdowns by job board, segment and employer, and the impact of deduplication."""

from pyspark.sql import DataFrame

from hirelake.functions.roles import CONTROL_ROLE, in_cluster
from hirelake.functions.sqltext import sql
from hirelake.functions.text import fold
from hirelake.operators import reposts
from hirelake.operators.dedup import latest_postings
from hirelake.operators.quantiles import compute_medians
from hirelake.operators.ranking import first_per_group
from hirelake.session import materialize


def source_coverage(postings: DataFrame) -> DataFrame:
    """Return posting counts and the ``salary_known`` share per job board, plus an ``all`` total."""
    source_counts = sql(
        "SELECT source, count(*) AS n, count_if(salary_known) AS known FROM $postings GROUP BY 1",
        postings=postings,
    )
    return sql(
        """
        SELECT coalesce(source, 'all') AS source, n AS n_postings,
               n / (SELECT sum(n) FROM $boards) AS share_of_postings,
               known AS n_salary_known, known / n AS salary_coverage
        FROM (SELECT source, sum(n) AS n, sum(known) AS known FROM $boards GROUP BY ROLLUP (source))
        """,
        boards=materialize(source_counts),
    )


def cluster_penetration(penetration: DataFrame) -> DataFrame:
    """Roll up AI penetration by segment (cluster, control, other) and compare with the control."""
    return sql(
        f"""
        WITH roles AS (
            SELECT *, CASE WHEN {in_cluster("role")} THEN 'cluster'
                           WHEN role = '{CONTROL_ROLE}' THEN 'control'
                           ELSE 'other' END AS segment
            FROM $penetration
        ), pooled AS (
            SELECT segment, role, sum(n_postings) AS n_postings, sum(ai_inflected) AS ai_inflected
            FROM roles GROUP BY ROLLUP (segment, role)
        )
        SELECT coalesce(segment, 'all') AS segment, coalesce(role, 'all') AS role,
               n_postings, ai_inflected, ai_inflected / n_postings AS ai_inflected_share,
               ai_inflected / n_postings
               - (SELECT ai_inflected_share FROM roles WHERE segment = 'control') AS gap_to_control
        FROM pooled
        """,
        penetration=materialize(penetration),
    )


def employer_demand(refined: DataFrame) -> DataFrame:
    """Compute each employer's posting share, AI share, top role, skill count and median salary."""
    postings = materialize(
        refined.selectExpr(
            f"{fold('company')} AS employer",
            "role",
            "ai_inflected",
            "skills.skill_id AS skill_ids",
            "salary.monthly_point AS value",
        )
    )
    salary_counts = sql(
        "SELECT employer, value, count(*) AS n FROM $rows GROUP BY ALL", rows=postings
    )
    return sql(
        """
        WITH roles AS (
            SELECT employer, role, count(*) AS n, count_if(ai_inflected) AS n_ai
            FROM $postings GROUP BY ALL
        ), employers AS (
            SELECT employer, sum(n) AS n_postings, sum(n_ai) AS n_ai,
                   min_by(role, struct(-n, role)) AS top_role
            FROM roles GROUP BY employer
        ), skills AS (
            SELECT employer, count(DISTINCT skill_id) AS n_skills
            FROM $postings LATERAL VIEW OUTER explode(skill_ids) AS skill_id GROUP BY employer
        )
        SELECT employer, n_postings,
               n_postings / (SELECT count(*) FROM $postings) AS share_of_postings,
               n_ai / n_postings AS ai_inflected_share, top_role, n_skills,
               median AS median_monthly_ntd
        FROM employers JOIN skills USING (employer) JOIN $pay USING (employer)
        """,
        postings=postings,
        pay=compute_medians(salary_counts, ["employer"]),
    )


def dedup_impact(refined_records: DataFrame) -> DataFrame:
    """Compare role counts, AI share and median salary at the record, posting and vacancy grain."""
    records = materialize(
        refined_records.selectExpr(
            *reposts.LINK_COLUMNS,
            "record_id",
            "fetched_at",
            "role",
            "ai_inflected",
            "salary.monthly_point AS value",
        )
    )
    postings = reposts.with_vacancy(latest_postings(records))
    histogram = sql(
        """
        SELECT basis, role, value, count(*) AS n, count_if(ai_inflected) AS n_ai
        FROM (SELECT 'records' AS basis, role, ai_inflected, value FROM $records
              UNION ALL SELECT 'postings', role, ai_inflected, value FROM $postings
              UNION ALL SELECT 'vacancies', role, ai_inflected, value FROM $vacancies)
        GROUP BY ALL
        """,
        records=records,
        postings=postings,
        vacancies=first_per_group(postings, ["vacancy"], "posting_id"),
    )
    return compute_medians(
        histogram, ["basis", "role"], "sum(n_ai) AS n_ai"
    ).selectExpr(
        "basis",
        "role",
        "n",
        "n_ai AS ai_inflected",
        "n_ai / n AS ai_inflected_share",
        "n_known AS n_salary_known",
        "median AS median_monthly_ntd",
    )
