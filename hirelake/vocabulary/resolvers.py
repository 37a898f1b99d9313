"""Resolvers that map unknown spellings to skill IDs."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from hirelake.functions.sqltext import literal, sql
from hirelake.operators.taxonomy import Skill
from hirelake.vocabulary.tags import get_latest_answers

logger = logging.getLogger(__name__)

# Shorter aliases are too likely to be within one edit of an unrelated word.
MIN_LENGTH_FOR_TYPO = 5

_SEPARATORS = literal(r"[\p{IsWhite_Space}._\-]")
_PROMPT_INSTRUCTION = (
    "Map each spelling from a job posting to the id of the skill that it means. Reply with one "
    "JSON object from spelling to id, using null where no listed skill fits."
)


@dataclass(frozen=True)
class Resolver:
    """A resolution function and the name under which its attempts are recorded.

    ``answer`` takes distinct normalized spellings (``surface``) and returns ``surface`` and
    ``skill_id`` for those it can resolve. A null ``skill_id`` means "not a skill".
    """

    name: str
    answer: Callable[[DataFrame], DataFrame]

    def __call__(self, spellings: DataFrame) -> DataFrame:
        return self.answer(spellings)


def replay_resolver(cached_answers: DataFrame) -> Resolver:
    """Build a resolver that replays the latest answers from an ``alias_cache``-style table."""
    answers = get_latest_answers(cached_answers)
    return Resolver("replay", lambda spellings: spellings.join(answers, "surface"))


def spelling_resolver(taxonomy: DataFrame) -> Resolver:
    """Build a resolver for spellings that fuzzy-match the aliases of exactly one skill.

    Matching ignores separators and allows one edit or adjacent transposition. Such words become
    equal after deleting at most one character from each, so candidates come from an equi-join on
    their deletion variants.
    """
    aliases = taxonomy.selectExpr("skill_id", "explode(aliases) AS alias").selectExpr(
        "skill_id", f"regexp_replace(alias, {_SEPARATORS}, '') AS known"
    )

    def build_deletion_variants(column: str) -> str:
        return f"""array_distinct(transform(sequence(1, length({column}) + 1),
                                            place -> overlay({column}, '', place, 1)))"""

    is_transposition = """exists(sequence(1, length(known)), place ->
        typed = overlay(known, reverse(substr(known, place, 2)), place))"""

    def resolve(spellings: DataFrame) -> DataFrame:
        return sql(
            f"""
            WITH typed AS (
                SELECT *, explode({build_deletion_variants("typed")}) AS form
                FROM (SELECT surface, regexp_replace(surface, {_SEPARATORS}, '') AS typed
                      FROM $spellings)
                WHERE typed <> '' AND length(typed) <= (SELECT max(length(known)) + 1 FROM $aliases)
            ), candidates AS (
                SELECT surface, skill_id, typed = known AS exact
                FROM typed JOIN (SELECT *, explode({build_deletion_variants("known")}) AS form FROM $aliases)
                USING (form)
                WHERE typed = known OR length(known) >= {MIN_LENGTH_FOR_TYPO}
                                       AND (levenshtein(typed, known) = 1 OR {is_transposition})
            )
            SELECT surface, min(struct(NOT exact, skill_id)).skill_id AS skill_id
            FROM candidates GROUP BY surface
            HAVING min(struct(NOT exact, candidates.skill_id)).skill_id
                   = max(struct(exact, candidates.skill_id)).skill_id
            """,
            spellings=spellings,
            aliases=aliases,
        )

    return Resolver("spelling", resolve)


def model_resolver(
    completion_fn: Callable[[str], str],
    skills: Sequence[Skill],
    batch_size: int = 50,
    name: str = "model",
) -> Resolver:
    """Build a resolver that calls an LLM from the executors, ``batch_size`` spellings at a time.

    ``completion_fn`` takes a prompt and returns the model's response. Responses are untrusted: an
    entry is accepted only if it maps a requested spelling to null or an ID in ``skills``. Other
    spellings stay unresolved, as do those in a failed call. A failure does not affect other calls.
    """
    skill_names = {skill.skill_id: skill.name for skill in skills}

    def query_model(spellings: list[str]) -> list[tuple[str, str | None]]:
        payload = json.dumps(
            {"skills": skill_names, "spellings": spellings}, ensure_ascii=False
        )
        try:
            response = completion_fn(f"{_PROMPT_INSTRUCTION}\n{payload}")
            answers = json.loads(response[response.find("{") : response.rfind("}") + 1])
        except Exception:
            logger.exception("No usable reply for %d spellings", len(spellings))
            return []
        return [
            (spelling, skill_id)
            for spelling, skill_id in answers.items()
            if spelling in spellings and skill_id in (None, *skill_names)
        ]

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spellings = batch["surface"].tolist()
            for start in range(0, len(spellings), batch_size):
                answers = query_model(spellings[start : start + batch_size])
                yield pd.DataFrame(answers, columns=["surface", "skill_id"])

    return Resolver(
        name, lambda df: df.mapInPandas(resolve, "surface string, skill_id string")
    )
