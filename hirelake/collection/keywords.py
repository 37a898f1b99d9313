"""Per-keyword search metrics for collection runs."""

from pyspark.sql import DataFrame

from hirelake.collection import board104, cake, screening
from hirelake.collection.runs import BOARDS
from hirelake.functions.sqltext import literals, sql


def keyword_yield(search_responses: DataFrame) -> DataFrame:
    """Count responses, jobs found and jobs exclusive to the keyword, per board and keyword."""
    searches = search_responses.filter(f"source IN ({literals(BOARDS)})")
    return sql(
        f"""
        WITH hits AS (
            SELECT '{board104.SOURCE}' AS source, keyword, job_id FROM $list_rows
            UNION ALL SELECT '{board104.SOURCE}', keyword, job_id FROM $links_104
            UNION ALL SELECT '{cake.SOURCE}', keyword, job_id FROM $links_cake
        ), finds AS (
            SELECT source, keyword, job_id, count(*) AS n FROM hits WHERE job_id <> '' GROUP BY ALL
        ), counted AS (
            SELECT source, keyword, verdict AS what, count(DISTINCT response_id) AS n
            FROM $judged GROUP BY ALL
            UNION ALL SELECT source, keyword, 'chosen', 1 FROM $chosen
            UNION ALL SELECT source, keyword, 'find', n FROM finds
            UNION ALL SELECT source, min(keyword), 'exclusive', sum(n)
                      FROM finds GROUP BY source, job_id HAVING count(*) = 1
        )
        SELECT source, keyword,
               IF(source = '{cake.SOURCE}', {cake.search_url("keyword")},
                  {board104.search_url("keyword")}) AS search_url,
               sum(IF(what IN ('usable', 'blocked', 'failed'), n, 0)) AS n_responses,
               sum(IF(what = 'blocked', n, 0)) AS n_blocked,
               count_if(what = 'chosen') AS n_chosen,
               sum(IF(what = 'find', n, 0)) AS n_hits,
               count_if(what = 'find') AS n_jobs,
               count_if(what = 'exclusive') AS n_exclusive
        FROM counted GROUP BY source, keyword
        """,
        list_rows=board104.list_rows(searches),
        links_104=board104.parse_search_links(searches),
        links_cake=cake.search_links(searches),
        judged=screening.with_verdict(searches),
        chosen=screening.get_latest_responses(
            screening.filter_usable(searches), "search"
        ),
    )
