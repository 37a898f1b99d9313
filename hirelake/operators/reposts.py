"""Group duplicate postings of the same vacancy, relisted or mirrored under different IDs.

Postings are linked by a shared URL or by the same company and text. To avoid pairwise comparison,
identical content maps to one node, and nodes that share a URL link only to its minimum node.
"""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import let, sql
from hirelake.functions.text import fold
from hirelake.functions.urls import strip_query
from hirelake.operators.components import connected_components
from hirelake.operators.skew import salted_join
from hirelake.session import materialize

_CONTENT_HASH = let(
    "parts",
    f"array({fold('company')}, {fold('jd_text')})",
    r"IF(array_contains(parts, ''), NULL, sha2(array_join(parts, '\n'), 256))",
)
# SQL expressions for the posting columns that repost grouping requires.
LINK_COLUMNS = (
    "posting_id",
    "source",
    f"nullif({strip_query('url')}, '') AS address",
    f"coalesce({_CONTENT_HASH}, posting_id) AS node",
)


def repost_groups(links: DataFrame) -> DataFrame:
    """Assign repost groups from ``LINK_COLUMNS``. Each group's ID is its minimum posting ID."""
    members = materialize(with_vacancy(links).select("posting_id", "source", "vacancy"))
    groups = sql(
        """
        SELECT vacancy, min(posting_id) AS group_id, count(*) AS group_size,
               size(collect_set(source)) AS n_sources
        FROM $members GROUP BY vacancy HAVING group_size > 1
        """,
        members=members,
    )
    return salted_join(members, groups, ["vacancy"], "posting_id").selectExpr(
        "posting_id",
        "coalesce(group_id, posting_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(n_sources, 1) AS n_sources",
    )


def with_vacancy(links: DataFrame) -> DataFrame:
    """Add ``vacancy``, the ID of the posting's connected component in the link graph."""
    links = materialize(links)
    url_links = links.filter("address IS NOT NULL")
    url_hubs = sql(
        "SELECT address, min(node) AS hub FROM $links GROUP BY address HAVING hub < max(node)",
        links=url_links,
    )
    edges = salted_join(url_links, url_hubs, ["address"], "posting_id", "inner").filter(
        "node <> hub"
    )
    components = connected_components(
        edges.selectExpr("hub AS a", "node AS b").distinct()
    )
    return salted_join(links, components, ["node"], "posting_id").selectExpr(
        "* EXCEPT (address, node, component)", "coalesce(component, node) AS vacancy"
    )
