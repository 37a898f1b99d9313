"""Parse board 104's search lists, JSON details, job pages and curated URL lists."""

from pyspark.sql import DataFrame

from hirelake.collection import screening
from hirelake.collection.parsing import (
    CITIES,
    LIMIT_PER_KEYWORD,
    parse_pages,
    parse_searches,
)
from hirelake.functions import html
from hirelake.functions.sqltext import let, literal, literals
from hirelake.functions.strict_json import parse_json_object, typed
from hirelake.functions.text import contains_any, first_non_empty, first_where, strip
from hirelake.functions.urls import last_segment, query_value, strip_query

SOURCE = "104"
HOST = "https://board104.example"

# Header links that are never the employer, and keywords that identify a company name.
SITE_LINKS = ("104人力銀行", "翻譯", "請選取語言")
COMPANY_KEYWORDS = ("公司", "股份", "有限", "銀行", "科技", "集團", "Inc", "Ltd", "Co.")
# Labels that precede a page's salary, location and required experience.
FIELD_LABELS = {
    "salary_label": "工作待遇",
    "location_label": "上班地點",
    "seniority_label": "工作經歷",
}
# Keywords that identify a salary line.
SALARY_KEYWORDS = ("薪", "待遇", "NT$", "TWD")

_MAX_HEADER_LINKS = 10
_LIST_ENTRIES_SCHEMA = """array<struct<
    jobNo: string, link: struct<job: string>, job_id: string, jobName: string, title: string,
    custName: string, company: string, description: string, desc: string, salaryDesc: string,
    salary: string, jobAddrNoDesc: string, addressRegion: string, periodDesc: string>>"""
_DETAIL_SCHEMA = """struct<
    jobDetail: struct<jobDescription: string>, salary: string, address: string,
    condition: struct<other: string, specialty: array<string>, skill: array<string>,
                      workExp: string>>"""


def search_url(keyword: str) -> str:
    """Return a SQL expression for a keyword's search URL."""
    query = f"'keyword=', {query_value(keyword)}, '&jobsource=joblist_search'"
    return f"concat('{HOST}/jobs/search/?', {query})"


def list_rows(search_responses: DataFrame, limit: int = LIMIT_PER_KEYWORD) -> DataFrame:
    """Parse the first ``limit`` entries of each JSON search list, coalescing alternate field names.

    The original entry is kept in ``entry``.
    """
    entries = typed(parse_json_object("body"), _LIST_ENTRIES_SCHEMA, "$.data.list")
    search_results = parse_searches(search_responses, SOURCE, entries, "entry", limit)
    job_id = first_non_empty("entry.jobNo", "entry.link.job", "entry.job_id")
    return search_results.selectExpr(
        "*",
        f"regexp_replace({job_id}, '^job/', '') AS job_id",
        f"IF(job_id = '', '', concat('{HOST}/job/', job_id)) AS url",
        f"{first_non_empty('entry.jobName', 'entry.title')} AS title",
        f"{first_non_empty('entry.custName', 'entry.company')} AS company",
        f"{first_non_empty('entry.description', 'entry.desc')} AS description",
        f"{first_non_empty('entry.salaryDesc', 'entry.salary')} AS salary_raw",
        f"{first_non_empty('entry.jobAddrNoDesc', 'entry.addressRegion')} AS location",
        f"{first_non_empty('entry.periodDesc')} AS seniority_raw",
    )


def parse_search_links(
    search_responses: DataFrame, limit: int = LIMIT_PER_KEYWORD
) -> DataFrame:
    """Extract the first ``limit`` distinct job URLs from each HTML search response."""
    job_links = f"filter({html.links(html.strip_hidden_markup('body'))}, link -> contains(link, '/job/'))"
    url = strip_query(f"IF(startswith(link, 'http'), link, concat('{HOST}', link))")
    urls = f"array_distinct(transform({job_links}, link -> {url}))"
    urls_if_html = f"IF({parse_json_object('body')} IS NULL, {urls}, NULL)"
    links = parse_searches(search_responses, SOURCE, urls_if_html, "url", limit)
    return links.selectExpr("*", f"{last_segment('url')} AS job_id")


def parse_details(detail_responses: DataFrame) -> DataFrame:
    """Flatten the latest usable JSON details, assembling each description and skill ``tags``."""
    unwrapped = let(
        "sent",
        parse_json_object("body"),
        "coalesce(try_variant_get(sent, '$.data'), sent)",
    )
    payloads = screening.filter_usable(detail_responses).selectExpr(
        "*", f"{unwrapped} AS payload", f"{typed('payload', _DETAIL_SCHEMA)} AS detail"
    )
    paragraphs = """array(detail.jobDetail.jobDescription, detail.condition.other,
        array_join(detail.condition.specialty, ' '), array_join(detail.condition.skill, ' '))"""
    parsed = payloads.selectExpr(
        "response_id",
        "run_id",
        "job_id",
        "payload IS NOT NULL AS parsed",
        rf"array_join(array_remove({paragraphs}, ''), '\n') AS jd_text",
        "coalesce(detail.salary, '') AS salary_raw",
        "coalesce(detail.address, '') AS location",
        "coalesce(detail.condition.workExp, '') AS seniority_raw",
        "flatten(array_compact(array(detail.condition.specialty, detail.condition.skill))) AS tags",
        "fetched_at",
    )
    return screening.get_latest_responses(parsed, "detail").drop("response_id")


def parse_url_lists(url_lists: DataFrame) -> DataFrame:
    """Parse curated URL lists into canonical URLs, skipping blank lines and comments."""
    lines = url_lists.selectExpr("line_id", "run_id", f"{strip('line')} AS line")
    url = f"""concat(CASE WHEN startswith(line, '//') THEN 'https:'
                          WHEN startswith(line, '/') THEN '{HOST}'
                          ELSE '' END, line)"""
    return lines.filter("line <> '' AND NOT startswith(line, '#')").selectExpr(
        "line_id",
        "run_id",
        f"{strip_query(url)} AS url",
        f"{last_segment('url')} AS job_id",
    )


def parse_page_fields(job_pages: DataFrame) -> DataFrame:
    """Extract each selected page's title, company, labeled values, fallback hints and ``text``."""
    return parse_pages(
        job_pages.filter(f"source = '{SOURCE}'"),
        f"{first_non_empty('heading', 'get(lines, 0)')} AS title",
        f"{_extract_company('markup')} AS company",
        *(
            f"{_line_after('lines', label)} AS {name}"
            for name, label in FIELD_LABELS.items()
        ),
        f"{salary_hint('lines')} AS salary_hint",
        f"{location_hint('lines')} AS location_hint",
    )


def salary_hint(lines: str) -> str:
    """Return a SQL expression for the first line that contains a salary keyword."""
    return first_where(lines, "line", contains_any("line", SALARY_KEYWORDS))


def location_hint(lines: str) -> str:
    """Return a SQL expression for the first line that contains a city name."""
    return first_where(lines, "line", contains_any("line", CITIES))


def _extract_company(markup: str) -> str:
    """Return a SQL expression for the longest likely company name in the first header links."""
    anchors = html.elements("header", "a", nested=True)
    links = (
        f"flatten(transform({html.elements(markup, 'header')}, header -> {anchors}))"
    )
    names = f"transform(slice({links}, 1, {_MAX_HEADER_LINKS}), link -> {html.text('link')})"
    is_company = f"name NOT IN ({literals(SITE_LINKS)}) AND {contains_any('name', COMPANY_KEYWORDS)}"
    longest_match = f"IF({is_company} AND length(name) > length(best), name, best)"
    return f"aggregate({names}, '', (best, name) -> {longest_match})"


def _line_after(lines: str, label: str) -> str:
    next_line = (
        f"get({lines}, int(nullif(array_position({lines}, {literal(label)}), 0)))"
    )
    return let(
        "next",
        next_line,
        f"IF(next NOT IN ({literals(FIELD_LABELS.values())}), next, '')",
    )
