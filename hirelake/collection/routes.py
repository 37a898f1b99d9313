"""The four collection routes that transform a run's listings into raw postings.

Each route returns the listing's position columns, the raw posting fields and ``found``, which is
false when an entry's required job page is missing.
"""

from pyspark.sql import DataFrame

from hirelake.collection import board104, cake, screening
from hirelake.collection.parsing import LIMIT_PER_KEYWORD
from hirelake.functions.sqltext import listed, literal
from hirelake.functions.text import first_non_empty, split_lines, strip
from hirelake.operators.skew import broadcast_or_salted_join, salted_join
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import materialize

SEARCH_POSITION = ("run_id", "keyword_ord", "list_pos")
LIST_POSITION = ("line_id", "run_id")


def find_challenged_runs(search_responses: DataFrame) -> DataFrame:
    """Return the runs in which a blocked board 104 search triggered the browser fallback."""
    classified = screening.with_verdict(
        search_responses.filter(f"source = '{board104.SOURCE}'")
    )
    blocked = classified.filter("verdict = 'blocked'").selectExpr(
        "run_id", "true AS challenged"
    )
    return materialize(blocked.distinct())


def build_search_listing(
    search_responses: DataFrame,
    challenged_runs: DataFrame,
    limit: int = LIMIT_PER_KEYWORD,
) -> DataFrame:
    """Union board 104's JSON and HTML search results and flag those from challenged runs."""
    json_results = board104.list_rows(search_responses, limit).selectExpr(
        "*", "true AS in_json"
    )
    html_results = board104.parse_search_links(search_responses, limit).selectExpr(
        "*", "false AS in_json"
    )
    listing = json_results.unionByName(html_results, allowMissingColumns=True)
    return materialize(
        broadcast_or_salted_join(
            listing, challenged_runs, ["run_id"], listed(*SEARCH_POSITION)
        )
    )


def pages_of(job_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse only the board 104 job pages that belong to the given materialized ``runs``."""
    board_pages = job_pages.filter(f"source = '{board104.SOURCE}'")
    return board104.parse_page_fields(
        broadcast_or_salted_join(board_pages, runs, ["run_id"], "response_id", "semi")
    )


def api_postings(listing: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Build board 104 postings for unblocked runs from list rows and each run's JSON details."""
    listing = listing.filter("in_json AND challenged IS NULL")
    details = board104.parse_details(detail_responses.filter("job_id <> ''"))
    return _postings(
        _join_responses(listing, SEARCH_POSITION, details, "job_id", "detail"),
        SEARCH_POSITION,
        source=literal(board104.SOURCE),
        title="title",
        company="company",
        jd_text=first_non_empty("detail.jd_text", "description"),
        salary_raw=first_non_empty("salary_raw", "detail.salary_raw"),
        location=first_non_empty("location", "detail.location"),
        seniority_raw=first_non_empty("seniority_raw", "detail.seniority_raw"),
        fetched_at="coalesce(detail.fetched_at, fetched_at)",
    )


def browser_postings(listing: DataFrame, pages: DataFrame) -> DataFrame:
    """Build board 104 postings for challenged runs from ``pages``, falling back to the listing.

    List entries without a job number were never opened, so they use only their listing fields.
    """
    listing = listing.filter("challenged").selectExpr(
        "*", "NOT in_json OR coalesce(entry.jobNo, '') <> '' AS opened"
    )
    page_text = "coalesce(page.text, '')"
    summary = "coalesce(description, '')"
    combined_text = strip(rf"concat({page_text}, '\n', {summary})")
    joined = _join_responses(listing, SEARCH_POSITION, pages, "url", "page").selectExpr(
        "*",
        f"IF(contains({page_text}, {summary}), {page_text}, {combined_text}) AS body",
    )
    lines = f"transform({split_lines('body')}, piece -> {strip('piece')})"
    salary_hint = board104.salary_hint(lines)
    location_hint = board104.location_hint(lines)
    salary = first_non_empty("page.salary_label", "entry.salaryDesc", salary_hint)
    location = first_non_empty(
        "page.location_label", "entry.jobAddrNoDesc", location_hint
    )
    return _postings(
        joined,
        SEARCH_POSITION,
        source=literal(board104.SOURCE),
        source_job_id=f"IF(opened, job_id, {first_non_empty('job_id', 'title')})",
        title=f"IF(opened, {first_non_empty('page.title', 'entry.jobName')}, title)",
        company=f"IF(opened, {first_non_empty('page.company', 'entry.custName')}, company)",
        jd_text=f"IF(opened, body, {first_non_empty('description', 'title')})",
        salary_raw=f"IF(opened, {salary}, salary_raw)",
        location=f"IF(opened, {location}, location)",
        seniority_raw=first_non_empty(
            "IF(opened, page.seniority_label, '')", "seniority_raw"
        ),
        fetched_at="coalesce(IF(opened, page.fetched_at, NULL), fetched_at)",
    )


def url_list_postings(url_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Build board 104 postings by joining manually maintained URL lists to parsed job pages."""
    return _postings(
        _join_responses(
            board104.parse_url_lists(url_lists), LIST_POSITION, pages, "url", "page"
        ),
        LIST_POSITION,
        found="page IS NOT NULL",
        source=literal(board104.SOURCE),
        title="page.title",
        company="page.company",
        jd_text="page.text",
        salary_raw=first_non_empty("page.salary_label", "page.salary_hint"),
        location=first_non_empty("page.location_label", "page.location_hint"),
        seniority_raw="page.seniority_label",
        fetched_at="page.fetched_at",
    )


def cake_postings(
    search_responses: DataFrame, job_pages: DataFrame, limit: int = LIMIT_PER_KEYWORD
) -> DataFrame:
    """Build Cake postings by deduplicating result URLs per run and joining their job pages."""
    links = cake.first_sightings(cake.search_links(search_responses, limit))
    pages = cake.page_fields(job_pages).selectExpr("run_id", "url", "struct(*) AS page")
    return _postings(
        links.join(pages, ["run_id", "url"], "left"),
        SEARCH_POSITION,
        found="page IS NOT NULL",
        source=literal(cake.SOURCE),
        title="page.title",
        company="page.company",
        jd_text="page.text",
        salary_raw="page.salary_raw",
        location="page.location",
        seniority_raw="''",
        fetched_at="page.fetched_at",
    )


def _join_responses(
    listing: DataFrame,
    position_columns: tuple[str, ...],
    responses: DataFrame,
    join_key: str,
    alias: str,
) -> DataFrame:
    """Left join ``responses`` on ``run_id`` and ``join_key`` as a struct named ``alias``."""
    response_structs = responses.selectExpr("run_id", join_key, f"struct(*) AS {alias}")
    return salted_join(
        listing, response_structs, ["run_id", join_key], listed(*position_columns)
    )


def _postings(
    df: DataFrame,
    position_columns: tuple[str, ...],
    found: str = "true",
    **field_exprs: str,
) -> DataFrame:
    field_exprs = {
        "source_job_id": "job_id",
        "url": "url",
        "posted_date": "string(NULL)",
    } | field_exprs
    select_exprs = (f"{field_exprs[name]} AS {name}" for name in POSTING_FIELDS)
    return df.selectExpr(*position_columns, *select_exprs, f"{found} AS found")
