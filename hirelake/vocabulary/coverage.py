"""Measure how well the taxonomy's aliases cover posting text."""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import let, literal, sql
from hirelake.functions.text import HAN
from hirelake.operators.matching import (
    POSTING_TEXT,
    in_context,
    is_effective,
    with_mentions,
)
from hirelake.operators.skew import with_window_columns
from hirelake.operators.taxonomy import Rules
from hirelake.session import materialize

# A term needs a boundary character on each side, which each gap's context characters provide.
_WORD_PATTERN = "(?=[0-9]*+[a-z])[a-z0-9]{2,}+(?=[^a-z0-9])"
_TERM_PATTERNS = {
    "word": f"[^a-z0-9]({_WORD_PATTERN})",
    "pair": f"[^a-z0-9](?=({_WORD_PATTERN} {_WORD_PATTERN}))",
    "cjk": f"[^{HAN}]([{HAN}]{{2,6}}+)(?=[^{HAN}])",
}


def skill_mentions(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per alias match, with its position and whether a context cue is nearby."""
    matched = with_mentions(postings, rules)
    return matched.selectExpr("posting_id", "explode(mentions) AS mention").selectExpr(
        "posting_id",
        "mention.skill.skill_id",
        "mention.alias",
        "mention.start_pos",
        "mention.end_pos",
        f"{in_context('mention', rules.context_window)} AS in_context",
    )


def alias_usage(postings: DataFrame, taxonomy: DataFrame, rules: Rules) -> DataFrame:
    """Count each alias's matches and the postings where it is its skill's only effective alias."""
    to_skill_alias = (
        "mention -> (mention.skill.skill_id AS skill_id, mention.alias AS alias)"
    )
    effective_expr = (
        f"filter(mentions, mention -> {is_effective('mention', rules.context_window)})"
    )
    return sql(
        f"""
        WITH postings AS (
            SELECT transform(mentions, {to_skill_alias}) AS seen,
                   array_distinct(transform({effective_expr}, {to_skill_alias})) AS effective
            FROM $postings
        ), uses AS (
            SELECT used.*, size(seen) - size(array_remove(seen, used)) AS n_mentions,
                   array_contains(effective, used) AS is_effective,
                   size(filter(effective, other -> other.skill_id = used.skill_id)) AS n_for_skill
            FROM postings LATERAL VIEW explode(array_distinct(seen)) AS used
        ), counts AS (
            SELECT skill_id, alias, sum(n_mentions) AS n_mentions, count(*) AS n_postings,
                   count_if(is_effective) AS n_effective,
                   count_if(is_effective AND n_for_skill = 1) AS n_sole
            FROM uses GROUP BY skill_id, alias
        )
        SELECT skill_id, alias, coalesce(n_mentions, 0) AS n_mentions,
               coalesce(n_postings, 0) AS n_postings, coalesce(n_effective, 0) AS n_effective,
               coalesce(n_sole, 0) AS n_sole, shared
        FROM (SELECT *, count(*) OVER (PARTITION BY alias) > 1 AS shared
              FROM (SELECT skill_id, explode(aliases) AS alias FROM $taxonomy))
        LEFT JOIN counts USING (skill_id, alias)
        """,
        postings=with_mentions(postings, rules),
        taxonomy=taxonomy,
    )


def with_gaps(postings: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``gaps`` column with the lowercased text spans between mentions, in order.

    Each span keeps one context character on both sides (a newline at either end of the text), so
    patterns can detect words that continue into a mention. Start and end positions are sorted
    independently so that they pair up correctly even when mentions overlap.
    """
    # UTF-32 is fixed-width, so indexing takes constant time regardless of text length.
    padded = rf"encode(concat('\n', lower({POSTING_TEXT}), '\n'), 'UTF-32')"
    ends = "array_prepend(sort_array(mentions.end_pos), 0)"
    starts = "array_append(sort_array(mentions.start_pos), int(length(padded) / 4) - 2)"
    gap = "decode(substr(padded, 4 * since + 1, 4 * (until - since + 2)), 'UTF-32')"
    gaps = (
        f"zip_with({ends}, {starts}, (since, until) -> IF(since < until, {gap}, NULL))"
    )
    matched = with_mentions(postings, rules)
    return matched.selectExpr(
        "*", f"array_compact({let('padded', padded, gaps)}) AS gaps"
    )


def uncovered_terms(
    postings: DataFrame, rules: Rules, min_postings: int = 5, max_percent: int = 20
) -> DataFrame:
    """Return frequent words, bigrams and short Chinese terms outside mentions, ranked per kind.

    Terms in more than ``max_percent`` percent of postings are excluded as boilerplate.
    """
    term_entries = ", ".join(
        f"'{kind}', array_distinct(flatten(transform(gaps, gap -> "
        f"regexp_extract_all(gap, {literal(pattern)}))))"
        for kind, pattern in _TERM_PATTERNS.items()
    )
    counts = sql(
        f"""
        SELECT kind, term, count(*) AS n_postings
        FROM $postings
        LATERAL VIEW explode(map('posting', array(''), {term_entries})) AS kind, terms
        LATERAL VIEW explode(terms) AS term
        GROUP BY kind, term HAVING n_postings >= {min_postings:d}
        """,
        postings=with_gaps(postings, rules),
    )
    filtered = sql(
        f"""
        SELECT *, 1 AS term_count FROM $counts
        WHERE kind <> 'posting' AND n_postings * 100
              <= {max_percent:d} * (SELECT n_postings FROM $counts WHERE kind = 'posting')
        """,
        counts=materialize(counts),
    )
    ranked = with_window_columns(
        filtered, ["kind"], ["-n_postings", "term"], summed=["term_count"]
    )
    return ranked.selectExpr(
        "kind", "term", "n_postings", "int(running_term_count) AS term_rank"
    )
