"""Resolve the curated skill taxonomy and role prototypes into rules for enriching postings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from hirelake.functions.roles import OTHER_ROLE
from hirelake.functions.sqltext import sql
from hirelake.functions.text import distinct_items, strip

CORE_WEIGHT = 2
SUPPORT_WEIGHT = 1
TITLE_BONUS = 0.75

# The rules are broadcast, so their size is checked when they are loaded.
MAX_ALIASES = 2_000_000
MAX_PROTOTYPES = 1_000


class RulesTooLargeError(ValueError):
    """Raised when the rules exceed the broadcast size limit."""


class Skill(NamedTuple):
    skill_id: str
    name: str
    facet: int
    ai_era: bool
    require_context: bool
    aliases: tuple[str, ...]


class Prototype(NamedTuple):
    role: str
    title_keywords: tuple[str, ...]
    core_skills: tuple[str, ...]
    supporting_skills: tuple[str, ...]


@dataclass(frozen=True)
class Rules:
    """Rules for extracting a posting's skills and classifying its role.

    Attributes:
        skills: the resolved skill taxonomy.
        prototypes: candidate roles; ties are broken in favor of the earlier entry.
        context_window: maximum distance, in characters, from a mention to a requirement cue.
        score_floor: minimum score required to assign a role.
    """

    skills: tuple[Skill, ...]
    prototypes: tuple[Prototype, ...] = ()
    context_window: int = 160
    score_floor: float = 2.0


def resolve_skills(skill_defs: DataFrame, facets: DataFrame) -> DataFrame:
    """Return each skill's latest definition with facet defaults and normalized, sorted aliases."""
    normalized_aliases = distinct_items(
        f"transform(skill.aliases, alias -> lower({strip('alias')}))"
    )
    return sql(
        f"""
        SELECT skill_id, name, facet, facet_name,
               coalesce(skill.ai_era, facets.ai_era, false) AS ai_era,
               coalesce(require_context, false) AS require_context,
               sort_array(array_remove({normalized_aliases}, '')) AS aliases
        FROM (SELECT *, row_number() OVER (PARTITION BY skill_id ORDER BY entry_no DESC) AS age
              FROM $skill_defs) skill
        LEFT JOIN $facets facets USING (facet)
        WHERE age = 1
        """,
        skill_defs=skill_defs,
        facets=facets,
    )


def resolve_prototypes(role_prototypes: DataFrame) -> DataFrame:
    """Lowercase title keywords and remove nulls and duplicates from each prototype's arrays."""
    keywords = "transform(title_keywords, keyword -> lower(keyword))"
    return role_prototypes.selectExpr(
        "role",
        "role_ord",
        "coalesce(in_cluster, false) AS in_cluster",
        f"{distinct_items(keywords)} AS title_keywords",
        f"{distinct_items('core_skills')} AS core_skills",
        f"{distinct_items('supporting_skills')} AS supporting_skills",
    )


def prototype_terms(prototypes: DataFrame, skill_defs: DataFrame) -> DataFrame:
    """Return each role's weighted skills and title keywords, flagging undefined skills."""
    return sql(
        f"""
        SELECT role, 'skill' AS kind, term, role_ord, in_cluster,
               double({CORE_WEIGHT} * int(array_contains(core_skills, term))
                      + {SUPPORT_WEIGHT} * int(array_contains(supporting_skills, term))) AS weight,
               term IN (SELECT skill_id FROM $skill_defs) AS known
        FROM (SELECT *, explode(array_union(core_skills, supporting_skills)) AS term
              FROM $prototypes)
        UNION ALL
        SELECT role, 'title', explode(title_keywords), role_ord, in_cluster, {TITLE_BONUS}D, NULL
        FROM $prototypes
        """,
        prototypes=prototypes,
        skill_defs=skill_defs,
    )


def load_skills(taxonomy: DataFrame) -> tuple[Skill, ...]:
    """Collect the resolved taxonomy. Raises ``RulesTooLargeError`` above ``MAX_ALIASES``."""
    skill_aliases_df = taxonomy.selectExpr(
        "struct(skill_id, name, facet, ai_era, require_context)",
        "explode_outer(aliases)",
    )
    aliases_by_skill: dict[Row, list[str]] = {}
    for skill, alias in _collect_bounded(
        skill_aliases_df, MAX_ALIASES, "skill aliases"
    ):
        aliases_by_skill.setdefault(skill, []).extend([alias] if alias else [])
    return tuple(
        sorted(
            Skill(*skill, tuple(aliases)) for skill, aliases in aliases_by_skill.items()
        )
    )


def load_prototypes(prototypes: DataFrame) -> tuple[Prototype, ...]:
    """Collect the resolved prototypes for ``Rules`` in declaration order, excluding ``other``."""
    rows = _collect_bounded(prototypes, MAX_PROTOTYPES, "role prototypes")
    return tuple(
        Prototype(row.role, *(tuple(row[field]) for field in Prototype._fields[1:]))
        for row in sorted(rows, key=lambda row: row.role_ord)
        if row.role != OTHER_ROLE
    )


def _collect_bounded(rows: DataFrame, max_rows: int, label: str) -> list[Row]:
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise RulesTooLargeError(
            f"More than {max_rows:,} {label} are too many to send to every task."
        )
    return collected_rows
