"""Select the routes for each collection run and union the results across boards."""

from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from hirelake.collection import board104, cake, routes
from hirelake.collection.parsing import LIMIT_PER_KEYWORD
from hirelake.functions.sqltext import listed, literals
from hirelake.operators.skew import broadcast_or_salted_join, with_window_columns
from hirelake.session import materialize, run_concurrently

BOARDS = (board104.SOURCE, cake.SOURCE)
# An entry's listing position within its run and board. Each route populates only its own columns.
POSITION_COLUMNS = "line_id, keyword_ord, list_pos"
# Sort order of postings within a run: board 104 first, then by listing position.
SORT_KEY = f"struct(source <> '{board104.SOURCE}', {POSITION_COLUMNS})"


class StoredResponses(NamedTuple):
    """Raw crawler output, with fields named after the input tables."""

    search_responses: DataFrame
    detail_responses: DataFrame
    job_pages: DataFrame
    url_lists: DataFrame

    def by_kind(self) -> dict[str, DataFrame]:
        """Return the three response tables, keyed by the response kinds used in ``screening``."""
        return {
            "search": self.search_responses,
            "detail": self.detail_responses,
            "page": self.job_pages,
        }

    def with_keywords(self, keywords: Sequence[str]) -> "StoredResponses":
        """Filter searches to ``keywords`` and renumber ``keyword_ord`` to match their order."""
        keyword_position = f"array_position(cast(array({literals(keywords)}) AS array<string>), keyword)"
        searches = self.search_responses.filter(f"{keyword_position} > 0")
        searches = searches.withColumn(
            "keyword_ord", expr(f"int({keyword_position}) - 1")
        )
        return self._replace(search_responses=searches)

    def board_runs(self, sources: Collection[str]) -> DataFrame:
        """Return the distinct ``(run_id, source)`` pairs with a stored search or URL list."""
        search_runs = self.search_responses.select("run_id", "source")
        url_list_runs = self.url_lists.selectExpr("run_id", f"'{board104.SOURCE}'")
        return (
            search_runs.union(url_list_runs)
            .filter(col("source").isin(*sources))
            .distinct()
        )

    def of_runs(self, board_runs: DataFrame) -> "StoredResponses":
        """Filter every table to ``board_runs`` using a predicate pushed down to the scans."""
        run_ids = dict(
            board_runs.groupBy("source").agg(collect_set("run_id")).collect()
        )

        def filter_to_runs(table: DataFrame) -> DataFrame:
            source = (
                col("source") if "source" in table.columns else lit(board104.SOURCE)
            )
            predicates = (
                (source == board) & col("run_id").isin(run_ids[board])
                for board in run_ids
            )
            return table.filter(reduce(or_, predicates, lit(False)))

        return StoredResponses(*map(filter_to_runs, self))


def collect_entries(
    stored: StoredResponses,
    sources: Collection[str] = BOARDS,
    limit: int = LIMIT_PER_KEYWORD,
) -> DataFrame:
    """Return the materialized entries of all runs, tagged with the ``route`` that produced them.

    If a run has a URL list, its board 104 postings come only from that list.
    """
    if not sources or set(sources) - set(BOARDS):
        raise ValueError(f"sources must be some of {BOARDS}, not {sources!r}")
    collectors = {board104.SOURCE: _board104_entries, cake.SOURCE: _cake_entries}
    tasks = (
        partial(collectors[source], stored, limit) for source in sorted(set(sources))
    )
    return _union_by_name(run_concurrently(stored.url_lists.sparkSession, *tasks))


def assign_sequence_numbers(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``run_id``, ``seq`` (the 1-based row number within each run) and ``columns``."""
    payload = f"struct({listed(*columns)}) AS kept"
    with_sort_key = postings.selectExpr(
        "run_id", f"{SORT_KEY} AS place", "1 AS one", payload
    )
    numbered = with_window_columns(with_sort_key, ["run_id"], ["place"], summed=["one"])
    return numbered.selectExpr("run_id", "int(running_one) AS seq", "kept.*")


def _board104_entries(stored: StoredResponses, limit: int) -> DataFrame:
    url_list_runs = materialize(stored.url_lists.select("run_id").distinct())
    searches = broadcast_or_salted_join(
        stored.search_responses, url_list_runs, ["run_id"], "response_id", "anti"
    )
    challenged_runs = routes.find_challenged_runs(searches)
    listing = routes.build_search_listing(searches, challenged_runs, limit)
    parse_run_pages = partial(routes.pages_of, stored.job_pages)
    api, browser, url_list = run_concurrently(
        stored.url_lists.sparkSession,
        partial(routes.api_postings, listing, stored.detail_responses),
        lambda: routes.browser_postings(listing, parse_run_pages(challenged_runs)),
        lambda: routes.url_list_postings(
            stored.url_lists, parse_run_pages(url_list_runs)
        ),
    )
    return _union_routes(api=api, browser=browser, url_list=url_list)


def _cake_entries(stored: StoredResponses, limit: int) -> DataFrame:
    entries = routes.cake_postings(stored.search_responses, stored.job_pages, limit)
    return _union_routes(cake=entries.selectExpr("*", "bigint(NULL) AS line_id"))


def _union_routes(**entries_by_route: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.selectExpr(f"'{route}' AS route", "*")
        for route, df in entries_by_route.items()
    )
    return materialize(_union_by_name(tagged_dfs))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
