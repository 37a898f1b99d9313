"""Parse the search pages and job pages of the ``cake`` job board."""

from pyspark.sql import DataFrame

from hirelake.collection.parsing import (
    CITIES,
    LIMIT_PER_KEYWORD,
    parse_pages,
    parse_searches,
)
from hirelake.functions import html
from hirelake.functions.sqltext import let, literal, sql
from hirelake.functions.text import contains_any, first_non_empty, first_where, strip
from hirelake.functions.urls import query_value, strip_query
from hirelake.operators.ranking import first_per_group
from hirelake.session import materialize

SOURCE = "cake"
DOMAIN = "cake.example"
HOST = f"https://{DOMAIN}"

# Keywords that identify a short line as a job location.
LOCATION_KEYWORDS = (
    *CITIES,
    "Taipei",
    "Hsinchu",
    "Taichung",
    "Kaohsiung",
    "remote",
    "遠端",
)
# Matches a salary keyword, a monthly unit, or an amount with a currency.
SALARY_PATTERN = r"月薪|年薪|時薪|面議|negotiable|TWD\s*/\s*月|\d,*+\s*+\+?\s*+(?:TWD|NT\$|NTD|新台幣)"

_LONG_LINE_CHARS = 80
# A first-character lookahead is much faster than trying every alternative at every position.
_SALARY_REGEX_LITERAL = literal(rf"(?=[月年時面nNtT\p{{Nd}}])(?iU:{SALARY_PATTERN})")


def search_url(keyword: str) -> str:
    """Return a SQL expression for a keyword's search URL."""
    return f"concat('{HOST}/jobs?q=', {query_value(keyword)})"


def search_links(
    search_responses: DataFrame, limit: int = LIMIT_PER_KEYWORD
) -> DataFrame:
    """Extract canonical URLs and ids of the first ``limit`` jobs on each selected search page."""
    is_job = "contains(link, '/companies/') AND contains(link, '/jobs/')"
    job_links = f"array_distinct(filter({html.links(html.strip_hidden_markup('body'))}, link -> {is_job}))"
    cleaned_links = f"transform({job_links}, link -> {strip_query(strip('link'))})"
    links = parse_searches(search_responses, SOURCE, cleaned_links, "link", limit)
    url = f"""concat(CASE WHEN startswith(link, 'http') THEN ''
                          WHEN startswith(link, '//') THEN 'https:'
                          WHEN startswith(link, '/') THEN '{HOST}'
                          ELSE '{HOST}/' END, link)"""
    return links.selectExpr(
        "* EXCEPT (link, fetched_at)",
        f"{url} AS url",
        f"{_extract_job_id('url')} AS job_id",
    )


def first_sightings(links: DataFrame) -> DataFrame:
    """Deduplicate links by run and URL, keeping the first occurrence."""
    return first_per_group(links, ["run_id", "url"], "keyword_ord, list_pos")


def flag_first_occurrences(links: DataFrame) -> DataFrame:
    """Add a ``first_in_run`` flag that marks each URL's first occurrence in a run."""
    links = materialize(links)
    return sql(
        """
        SELECT links.*, firsts.url IS NOT NULL AS first_in_run
        FROM $links links LEFT JOIN $firsts firsts USING (run_id, keyword_ord, list_pos)
        """,
        links=links,
        firsts=first_sightings(links),
    )


def page_fields(job_pages: DataFrame) -> DataFrame:
    """Extract each selected page's title, company, salary line, location and ``text``."""
    subheading = html.first_element("markup", "h2")
    company_link = html.first_element(
        "markup", "a", html.attribute_matches("href", "/companies/")
    )
    is_location = f"length(line) < {_LONG_LINE_CHARS} AND {contains_any('line', LOCATION_KEYWORDS)}"
    return parse_pages(
        job_pages.filter(f"source = '{SOURCE}'"),
        "heading AS title",
        f"{first_non_empty(html.text(subheading), html.text(company_link))} AS company",
        f"{_extract_salary('markup', 'lines')} AS salary_raw",
        f"{first_where('lines', 'line', is_location)} AS location",
    )


def _extract_job_id(url: str) -> str:
    """Extract ``company/job`` from a URL, falling back to its last path segment, then the URL."""
    path = rf"regexp_extract({url}, '(?s)\\Q{DOMAIN}\\E(.*)')"
    job_id = f"""IF(size(steps) >= 4 AND get(steps, 0) = 'companies' AND get(steps, 2) = 'jobs',
                    concat(get(steps, 1), '/', get(steps, 3)),
                    coalesce(try_element_at(steps, -1), {url}))"""
    return let("steps", f"array_remove(split({path}, '/'), '')", job_id)


def _extract_salary(markup: str, lines: str) -> str:
    """Extract the first salary text, checking salary-specific elements before other lines."""
    spans = f"transform({html.elements(markup, 'span')}, span -> {html.text('span')})"
    first_currency_span = first_where(
        "spans", "span", "contains(lower(span), currency)"
    )
    currency_spans = let(
        "spans",
        spans,
        f"transform(array('twd', 'nt$'), currency -> {first_currency_span})",
    )
    salary_element = html.first_element(
        markup, having=html.attribute_matches("class", "salary", anywhere=True)
    )
    candidates = (
        f"concat({currency_spans}, array({html.text(salary_element)}), {lines})"
    )
    first_match = (
        f"IF(found = '' AND candidate RLIKE {_SALARY_REGEX_LITERAL}, candidate, found)"
    )
    return f"aggregate({candidates}, '', (found, candidate) -> {first_match})"
