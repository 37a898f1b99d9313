"""Explicit schemas for the input tables and all published outputs."""

SOURCES = ("104", "cake", "other")

POSTING_FIELDS = (
    "source",
    "source_job_id",
    "url",
    "title",
    "company",
    "jd_text",
    "salary_raw",
    "location",
    "posted_date",
    "seniority_raw",
    "fetched_at",
)
# Posting fields that default to "" when missing.
TEXT_FIELDS = (
    "url",
    "title",
    "company",
    "jd_text",
    "salary_raw",
    "location",
    "seniority_raw",
)

INPUT_TABLES = {
    "raw_postings": """record_id bigint, source string, source_job_id string, url string,
        title string, company string, jd_text string, salary_raw string, location string,
        posted_date string, seniority_raw string, fetched_at timestamp""",
    "posting_log": "line_id bigint, appended_at timestamp, line string",
    "search_responses": """response_id bigint, run_id bigint, source string, keyword_ord int,
        keyword string, status int, fetched_at timestamp, body string""",
    "detail_responses": """response_id bigint, run_id bigint, job_id string, status int,
        fetched_at timestamp, body string""",
    "job_pages": """response_id bigint, run_id bigint, source string, url string, status int,
        fetched_at timestamp, body string""",
    "url_lists": "line_id bigint, run_id bigint, line string",
    "role_labels": "posting_id string, role string, labelled_at timestamp",
    "skill_facets": "facet bigint, facet_name string, ai_era boolean",
    "skill_defs": """entry_no bigint, skill_id string, name string, facet bigint, ai_era boolean,
        require_context boolean, aliases array<string>""",
    "role_prototypes": """role string, role_ord bigint, in_cluster boolean,
        title_keywords array<string>, core_skills array<string>, supporting_skills array<string>""",
    "syllabi": """syllabus_id bigint, provider string, program string, source_url string,
        source_accessed date, target_role string, taught array<string>, untracked array<string>""",
    "alias_cache": "entry_id bigint, surface string, skill_id string, resolved_at timestamp",
}

EVENT_SCHEMA = """line_id bigint, appended_at timestamp, event_time timestamp, posting_id string,
    source string, source_job_id string, url string, title string, company string, jd_text string,
    salary_raw string, location string, posted_date date, seniority_raw string,
    fetched_at timestamp"""

SKILL_STRUCT = "struct<skill_id: string, name: string, facet: bigint, ai_era: boolean>"
SALARY_STRUCT = """struct<raw: string, salary_known: boolean, salary_period: string, amount_min: double,
    amount_max: double, monthly_min: double, monthly_max: double, monthly_point: double>"""

LAKE_TABLES = {
    "postings": f"""posting_id string, source string, title string, company string,
        posted_date date, fetched_at timestamp, role string, in_cluster boolean,
        skills array<{SKILL_STRUCT}>, facets_present array<bigint>, ai_inflected boolean,
        salary {SALARY_STRUCT}, seniority_years int, text_hash bigint""",
    "normalized_postings": """posting_id string, source string, title string, company string,
        role string, ai_inflected boolean, seniority_years int, posted_date date, skill_ids string,
        skill_names string, facets_present string, salary_known boolean, salary_period string,
        monthly_min double, monthly_max double, monthly_point double""",
    "posting_skills": """posting_id string, skill_id string, role string, name string,
        facet bigint, ai_era boolean""",
}

MARTS = {
    "role_ai_penetration": """role string, n_postings bigint, ai_inflected bigint,
        ai_inflected_share double, role_label string""",
    "ai_premium": """role string, `group` string, n bigint, n_salary_known bigint,
        median_monthly_ntd double, mean_skill_count double, role_label string""",
    "role_skill_demand": """role string, skill_id string, name string, facet bigint,
        ai_era boolean, count bigint, pct_of_role double, role_label string""",
}
