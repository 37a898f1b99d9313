"""Match the skill dictionary against full texts, in Arrow batches and without a shuffle."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hirelake.operators import alias_scan
from hirelake.operators.alias_scan import AliasScanner, cue_distance
from hirelake.operators.taxonomy import Rules, Skill
from hirelake.schemas import SKILL_STRUCT

cloudpickle.register_pickle_by_value(alias_scan)

POSTING_TEXT = "concat_ws(' ', title, jd_text)"

_SKILL_TYPE = pa.struct(
    {
        "skill_id": pa.string(),
        "name": pa.string(),
        "facet": pa.int64(),
        "ai_era": pa.bool_(),
    }
)
_MATCH_TYPE = pa.struct(
    {
        "require_context": pa.bool_(),
        "alias": pa.string(),
        "start_pos": pa.int32(),
        "end_pos": pa.int32(),
        "cue_distance": pa.int32(),
    }
)
_MENTION_TYPE = f"""struct<skill: {SKILL_STRUCT}, require_context: boolean, alias: string, start_pos: int,
    end_pos: int, cue_distance: int>"""


def with_skills(postings: DataFrame, rules: Rules) -> DataFrame:
    """Add ``skills``, ``facets_present`` and ``ai_inflected``.

    Skills are deduplicated and sorted by facet and name. Skills that are common in
    boilerplate (``require_context``) match only near a requirement cue.
    """
    skills_col = _find_skills(
        _broadcast_dictionary(postings, rules.skills), rules.context_window
    )
    matched_df = postings.withColumn("skills", skills_col)
    return matched_df.selectExpr(
        "*",
        "array_distinct(skills.facet) AS facets_present",
        "coalesce(array_contains(skills.ai_era, true), false) AS ai_inflected",
    )


def with_mentions(
    df: DataFrame, rules: Rules, text_expr: str = POSTING_TEXT
) -> DataFrame:
    """Add ``mentions``: every occurrence of an alias, once for each skill that has the alias.

    Positions are zero-based, end-exclusive code point offsets into the lowercased text.
    """
    return df.withColumn(
        "mentions", _find_mentions(_broadcast_dictionary(df, rules.skills), text_expr)
    )


def in_context(mention: str, context_window: int | str) -> str:
    """Build a SQL predicate for a requirement cue within ``context_window`` of a mention."""
    return f"coalesce({mention}.cue_distance <= {context_window}, false)"


def is_effective(mention: str, context_window: int | str) -> str:
    """Build a SQL predicate for whether a mention counts as a skill match."""
    return f"(NOT {mention}.require_context OR {in_context(mention, context_window)})"


def _find_skills(dictionary: Broadcast, context_window: int) -> Column:
    def find_skills(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        catalog, skills_by_alias = dictionary.value
        scanner = AliasScanner(skills_by_alias)
        for batch in batches:
            indices, offsets = [], [0]
            for text in batch.to_pylist():
                mentions, cues = scanner.scan(text or "")
                matched_indices = {
                    index
                    for alias, start, end in mentions
                    for index, needs_cue in skills_by_alias[alias]
                    if not needs_cue
                    or (cues and cue_distance(cues, start, end) <= context_window)
                }
                indices += sorted(matched_indices)
                offsets.append(len(indices))
            yield pa.ListArray.from_arrays(
                offsets, catalog.take(pa.array(indices, pa.int32()))
            )

    return _apply_scan_udf(find_skills, SKILL_STRUCT, POSTING_TEXT)


def _find_mentions(dictionary: Broadcast, text_expr: str) -> Column:
    def find_mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        catalog, skills_by_alias = dictionary.value
        scanner = AliasScanner(skills_by_alias)
        for batch in batches:
            indices, matches, offsets = [], [], [0]
            for text in batch.to_pylist():
                mentions, cues = scanner.scan(text or "")
                for alias, start, end in mentions:
                    distance = cue_distance(cues, start, end)
                    for index, needs_cue in skills_by_alias[alias]:
                        indices.append(index)
                        matches.append((needs_cue, alias, start, end, distance))
                offsets.append(len(indices))
            skills = catalog.take(pa.array(indices, pa.int32()))
            mention_structs = pa.StructArray.from_arrays(
                [skills, *pa.array(matches, _MATCH_TYPE).flatten()],
                ["skill", *_MATCH_TYPE.names],
            )
            yield pa.ListArray.from_arrays(offsets, mention_structs)

    return _apply_scan_udf(find_mentions, _MENTION_TYPE, text_expr)


def _broadcast_dictionary(df: DataFrame, skills: Sequence[Skill]) -> Broadcast:
    """Broadcast the skills in output order, with each alias's skill indices and context flags."""
    skills = sorted(skills, key=lambda s: (s.facet, s.name.lower(), s.skill_id))
    skills_by_alias = defaultdict(list)
    for index, skill in enumerate(skills):
        for alias in skill.aliases:
            skills_by_alias[alias].append((index, skill.require_context))
    catalog = pa.array([skill._asdict() for skill in skills], _SKILL_TYPE)
    return df.sparkSession.sparkContext.broadcast((catalog, dict(skills_by_alias)))


def _apply_scan_udf(scan_fn: Callable, element_type: str, text_expr: str) -> Column:
    # The scan is deterministic, but marking it so would let Catalyst copy it into pushed-down filters.
    return arrow_udf(scan_fn, f"array<{element_type}>").asNondeterministic()(
        expr(text_expr)
    )
