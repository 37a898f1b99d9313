"""Queries that parse stored job board responses into raw postings."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hirelake.collection import (
    board104,
    cake,
    keywords,
    parsing,
    routes,
    runs,
    screening,
)
from hirelake.functions.sqltext import constant, sql
from hirelake.jobs import collect
from hirelake.operators.validation import POSTING_ID
from hirelake.plans.corpus import Corpus
from hirelake.schemas import MARTS
from hirelake.session import make_unique_path, run_concurrently
from hirelake.sources.tables import read_table

_SEARCH_RESULT_COLUMNS = ("run_id", "keyword_ord", "list_pos", "keyword")
_COLLECTED_COLUMNS = (
    f"{POSTING_ID} AS posting_id",
    "url",
    "title",
    "company",
    "salary_raw",
    "length(jd_text) AS jd_chars",
    "fetched_at",
)
# Default search keywords for ``collect_by_keyword``.
KEYWORDS = (
    "Warehouse Developer",
    "數據管道",
    "AI 產品",
    "Server-side",
    "Product Analyst",
)


def screen_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored response's screening result and quarantine blocked or failed ones."""
    responses = Corpus(spark, folder).responses().by_kind()
    _, *reports = run_concurrently(
        spark,
        partial(
            collect.set_aside_responses, responses, make_unique_path(spark, "screening")
        ),
        *(
            partial(screening.screening_report, df, kind)
            for kind, df in responses.items()
        ),
    )
    return reduce(DataFrame.union, reports)


def search_list_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse board 104's JSON search responses into one row per result."""
    fields = (
        "title",
        "company",
        "description",
        "salary_raw",
        "location",
        "seniority_raw",
    )
    results = board104.list_rows(read_table(spark, folder, "search_responses"))
    return results.selectExpr(*_SEARCH_RESULT_COLUMNS, "job_id", "url", *fields)


def detail_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten board 104's JSON detail responses and assemble each job description."""
    details = board104.parse_details(read_table(spark, folder, "detail_responses"))
    return details.drop("tags", "fetched_at")


def search_links_104(spark: SparkSession, folder: str) -> DataFrame:
    """Extract job URLs from board 104's HTML search pages."""
    links = board104.parse_search_links(read_table(spark, folder, "search_responses"))
    return links.selectExpr(*_SEARCH_RESULT_COLUMNS, "url", "job_id")


def search_links_cake(spark: SparkSession, folder: str) -> DataFrame:
    """Extract job links from Cake's search pages and flag each URL's first occurrence."""
    links = cake.search_links(read_table(spark, folder, "search_responses"))
    return cake.flag_first_occurrences(links)


def url_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse manually maintained URL lists into canonical board 104 URLs and job IDs."""
    return board104.parse_url_lists(read_table(spark, folder, "url_lists"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text and heading from each stored job page."""
    job_pages = Corpus(spark, folder).job_pages()
    pages = parsing.parse_pages(job_pages, "heading", "size(lines) AS n_lines")
    return pages.selectExpr(
        "response_id", "run_id", "source", "url", "heading", "text", "n_lines"
    )


def page_fields_104(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, company, labelled fields and hints from board 104's job pages."""
    pages = board104.parse_page_fields(Corpus(spark, folder).job_pages())
    return pages.drop("source", "fetched_at", "text")


def page_fields_cake(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title, company, salary text and location from Cake's job pages."""
    pages = cake.page_fields(Corpus(spark, folder).job_pages())
    return pages.drop("source", "fetched_at", "text")


def keyword_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return each keyword's search URL and the number of jobs found only by that keyword."""
    return keywords.keyword_yield(read_table(spark, folder, "search_responses"))


def collect_api_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write postings from board 104's search results and JSON detail responses."""
    searches = read_table(spark, folder, "search_responses")
    details = read_table(spark, folder, "detail_responses")
    listing = routes.build_search_listing(
        searches, routes.find_challenged_runs(searches)
    )
    route = partial(routes.api_postings, listing, details)
    return _run_route(spark, route, search=searches, detail=details)


def collect_browser_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write postings from board 104's job pages for runs whose search was blocked."""
    searches = read_table(spark, folder, "search_responses")
    job_pages = Corpus(spark, folder).job_pages()
    blocked_runs = routes.find_challenged_runs(searches)
    listing = routes.build_search_listing(searches, blocked_runs)
    route = partial(
        routes.browser_postings, listing, routes.pages_of(job_pages, blocked_runs)
    )
    return _run_route(spark, route, search=searches, page=job_pages)


def collect_url_list_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write postings from the manually maintained URL lists."""
    url_lists = read_table(spark, folder, "url_lists")
    job_pages = Corpus(spark, folder).job_pages()
    route = partial(
        routes.url_list_postings, url_lists, board104.parse_page_fields(job_pages)
    )
    return _run_route(spark, route, page=job_pages)


def collect_cake_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write Cake postings, deduplicated by URL within each run."""
    searches = read_table(spark, folder, "search_responses")
    job_pages = Corpus(spark, folder).job_pages()
    route = partial(routes.cake_postings, searches, job_pages)
    return _run_route(spark, route, search=searches, page=job_pages)


def collect_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Collect all sources into a new log and snapshot, and return each run's postings."""
    responses = Corpus(spark, folder).responses()
    output = make_unique_path(spark, "collect")
    collected = collect.collect(
        responses, output, f"{output}/log", f"{output}/snapshot"
    )
    return runs.assign_sequence_numbers(
        collected.postings, "route", *_COLLECTED_COLUMNS
    )


def collect_by_keyword(
    spark: SparkSession, folder: str, chosen: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Collect the ``chosen`` keywords per board into one log, and return each run's postings."""
    responses = Corpus(spark, folder).responses()
    output = make_unique_path(spark, "collect")
    run_job = partial(
        collect.collect, responses, output, f"{output}/log", f"{output}/snapshot"
    )
    board_dfs = [run_job([board], keywords=chosen).postings for board in runs.BOARDS]
    keyword_expr = (
        f"get({constant(list(chosen), 'array<string>')}, keyword_ord) AS keyword"
    )
    return runs.assign_sequence_numbers(
        reduce(DataFrame.unionByName, board_dfs),
        "route",
        keyword_expr,
        *_COLLECTED_COLUMNS,
    )


def collect_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three marts for each collection run and return their summary metrics."""
    corpus = Corpus(spark, folder)
    output = make_unique_path(spark, "runs")
    tables = collect.refresh_new_runs(corpus.responses(), corpus.rules(), output)
    return sql(
        """
        SELECT run_id, role, n_postings, ai_inflected, ai_inflected_share, ai_median, non_ai_median,
               coalesce(n_skills, 0) AS n_skills
        FROM $role_ai_penetration
        LEFT JOIN (SELECT run_id, role,
                          max(IF(`group` = 'non_ai', NULL, median_monthly_ntd)) AS ai_median,
                          max(IF(`group` = 'non_ai', median_monthly_ntd, NULL)) AS non_ai_median
                   FROM $ai_premium GROUP BY ALL) USING (run_id, role)
        LEFT JOIN (SELECT run_id, role, count(*) AS n_skills
                   FROM $role_skill_demand GROUP BY ALL) USING (run_id, role)
        """,
        **{name: tables.read(name) for name in MARTS},
    )


def _run_route(
    spark: SparkSession, route: Callable[[], DataFrame], **responses: DataFrame
) -> DataFrame:
    """Write a route's postings and concurrently quarantine unusable ``responses`` of each kind."""
    output = make_unique_path(spark, "collect")
    postings, _ = run_concurrently(
        spark,
        lambda: collect.write_route(route(), output),
        partial(collect.set_aside_responses, responses, output),
    )
    return postings.drop("posted_date")
