"""Classify postings into roles by their skills. Titles are inconsistent, so only a weak prior.

Prototypes are inlined as literals in the expressions, so scoring needs no join or shuffle.
Score and match arrays have one element per prototype, in declaration order.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hirelake.functions.roles import OTHER_ROLE, ROLES
from hirelake.functions.sqltext import constant, let
from hirelake.operators.taxonomy import CORE_WEIGHT, SUPPORT_WEIGHT, TITLE_BONUS, Rules

_SKILL_IDS = "skills.skill_id"


def skill_points_expr(
    rules: Rules,
    skill_ids: str = _SKILL_IDS,
    core: int = CORE_WEIGHT,
    support: int = SUPPORT_WEIGHT,
) -> str:
    """Build a SQL expression for a posting's weighted skill score per prototype."""
    prototypes = rules.prototypes
    scored_skills = sorted(
        {skill for p in prototypes for skill in p.core_skills + p.supporting_skills}
    )
    weights = {
        skill: [
            core * (skill in p.core_skills) + support * (skill in p.supporting_skills)
            for p in prototypes
        ]
        for skill in scored_skills
    }
    points = f"transform({skill_ids}, id -> {constant(weights, 'map<string, array<double>>')}[id])"
    zeros = f"array_repeat(0D, {len(prototypes)})"
    sum_arrays = "(total, more) -> zip_with(total, more, (a, b) -> a + b)"
    return f"aggregate(array_compact({points}), {zeros}, {sum_arrays})"


def title_matches_expr(rules: Rules) -> str:
    """Build a SQL expression for whether each prototype has a keyword in the posting's title."""
    keywords = constant(
        [p.title_keywords for p in rules.prototypes], "array<array<string>>"
    )
    matches = f"transform({keywords}, words -> exists(words, word -> contains(lowered, word)))"
    return let("lowered", "lower(title)", matches)


def scores(rules: Rules, skill_ids: str = _SKILL_IDS) -> str:
    """Build a SQL expression for the score per prototype: skill points plus title bonus."""
    add_bonus = f"(points, hit) -> points + IF(hit, {TITLE_BONUS}D, 0D)"
    return f"zip_with({skill_points_expr(rules, skill_ids)}, {title_matches_expr(rules)}, {add_bonus})"


def best_role_expr(rules: Rules, scores_expr: str, floor: float | None = None) -> str:
    """Build a SQL expression that selects the top-scoring role from an array of scores.

    If the best prototype scores below ``floor`` or is not a reported role, the result is
    ``other``. There is no fallback to the second-best prototype.
    """
    floor = rules.score_floor if floor is None else floor
    roles = (p.role if p.role in ROLES else OTHER_ROLE for p in rules.prototypes)
    best_role = (
        f"IF(array_max(scored) >= {floor}D, {_best_name_expr(roles, 'scored')}, NULL)"
    )
    return f"coalesce({let('scored', scores_expr, best_role)}, '{OTHER_ROLE}')"


def title_role(rules: Rules) -> str:
    """Build a SQL expression for the first role with a keyword in the title, or null."""
    return _name_for_value_expr(
        (p.role for p in rules.prototypes), title_matches_expr(rules), "true"
    )


def with_best_prototype(postings: DataFrame, rules: Rules) -> DataFrame:
    """Add ``scores``, ``best_score``, ``best_prototype`` and ``role`` to postings with skills."""
    roles = (prototype.role for prototype in rules.prototypes)
    return postings.selectExpr("*", f"{scores(rules)} AS scores").selectExpr(
        "*",
        "coalesce(array_max(scores), 0D) AS best_score",
        f"{_best_name_expr(roles, 'scores')} AS best_prototype",
        f"{best_role_expr(rules, 'scores')} AS role",
    )


def role_scores(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per posting and prototype, with the score and its components."""
    score_components = f"""arrays_zip(
        {constant([prototype.role for prototype in rules.prototypes], "array<string>")},
        cast({skill_points_expr(rules, core=1, support=0)} AS array<int>),
        cast({skill_points_expr(rules, core=0, support=1)} AS array<int>),
        {title_matches_expr(rules)})"""
    hits_df = postings.selectExpr(
        "posting_id",
        f"inline({score_components}) AS (role, core_hits, support_hits, title_hit)",
    )
    points = f"{CORE_WEIGHT} * core_hits + {SUPPORT_WEIGHT} * support_hits"
    return hits_df.selectExpr(
        "*", f"{points} + IF(title_hit, {TITLE_BONUS}D, 0D) AS score"
    )


def _best_name_expr(names: Iterable[str], scores_expr: str) -> str:
    return _name_for_value_expr(
        names, scores_expr, f"nullif(array_max({scores_expr}), 0D)"
    )


def _name_for_value_expr(names: Iterable[str], values: str, target: str) -> str:
    """Build a SQL expression for the name at ``target``'s first index in ``values``, or null."""
    index = f"int(array_position({values}, {target})) - 1"
    return f"get({constant(list(names), 'array<string>')}, {index})"
