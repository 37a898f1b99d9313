"""Search and job page parsing shared by all boards."""

from pyspark.sql import DataFrame

from hirelake.collection import screening
from hirelake.functions import html

# City names that identify a line as a job location.
CITIES = ("台北", "新北", "桃園", "新竹", "台中", "台南", "高雄")

# Default maximum number of results collected per search.
LIMIT_PER_KEYWORD = 20


def parse_searches(
    search_responses: DataFrame, source: str, results_expr: str, alias: str, limit: int
) -> DataFrame:
    """Explode the first ``limit`` results of a board's latest usable searches, with ``list_pos``.

    ``results_expr`` extracts the results array from ``body``; ``alias`` names the exploded column.
    """
    searches = screening.filter_usable(search_responses.filter(f"source = '{source}'"))
    parsed = searches.selectExpr(
        "* EXCEPT (body)", f"slice({results_expr}, 1, {limit:d}) AS results"
    )
    # With a plain explode, Catalyst would parse each body twice more to filter out empty arrays.
    exploded = screening.get_latest_responses(parsed, "search").selectExpr(
        "*", f"posexplode_outer(results) AS (place, {alias})"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        "run_id", "keyword_ord", "place + 1 AS list_pos", "keyword", "fetched_at", alias
    )


def parse_pages(job_pages: DataFrame, *field_exprs: str) -> DataFrame:
    """Extract visible ``text`` and ``field_exprs`` from each page's latest usable response.

    The expressions can reference the page's visible ``markup``, ``lines`` and ``heading``.
    """
    metadata_columns = ("response_id", "run_id", "source", "url", "fetched_at")
    pages = screening.filter_usable(job_pages).selectExpr(
        *metadata_columns, f"{html.strip_hidden_markup('body')} AS markup"
    )
    pages_with_text = pages.selectExpr(
        "*",
        f"{html.text(html.first_element('markup', 'h1'))} AS heading",
        f"{html.lines('markup')} AS lines",
    )
    parsed = pages_with_text.selectExpr(
        *metadata_columns, r"array_join(lines, '\n') AS text", *field_exprs
    )
    return screening.get_latest_responses(parsed, "page")
