"""Tests for skill matching and role classification on synthetic text."""

import random
import string
from dataclasses import replace

import pytest

from hirelake.operators import taxonomy
from hirelake.operators.alias_scan import REQUIREMENT_CUES
from hirelake.operators.classification import with_best_prototype
from hirelake.operators.matching import with_skills
from hirelake.operators.taxonomy import Rules, Skill
from hirelake.vocabulary.coverage import skill_mentions, uncovered_terms
from tests.support import run_reference_query, rows

ALIASES = ("a", "a a", "a.", ".a", "a語", "語語", "求", "需求語", "skills", "i")
TEXT_FRAGMENTS = (
    "a",
    "A",
    " ",
    ".",
    "語",
    "需",
    "求",
    "İ",
    "🎉",
    "9",
    "Ａ",
    "skills",
    "killS",
    "\n",
)
WINDOW = 3


def postings(spark, texts):
    return spark.createDataFrame(
        [(f"{i:05}", *text) for i, text in enumerate(texts)],
        "posting_id string, title string, jd_text string",
    )


def brute_force_mentions(text, alias):
    word_chars = set(string.ascii_lowercase + string.digits)
    start = 0
    while start < len(text):
        end = start + len(alias)
        adjacent_alnum = word_chars.intersection(
            text[max(start - 1, 0) : start] + text[end : end + 1]
        )
        if text[start:end] == alias and not (adjacent_alnum and alias.isascii()):
            context = text[max(start - WINDOW, 0) : end + WINDOW]
            yield start, end, any(cue in context for cue in REQUIREMENT_CUES)
            start = end
        else:
            start += 1


def test_mentions_and_skills_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in (2, 25)]
        for _ in range(2000)
    ]
    skills = tuple(Skill(alias, alias, 1, False, True, (alias,)) for alias in ALIASES)
    rules = Rules(skills, context_window=WINDOW)
    expected = {
        (f"{i:05}", alias, alias, *mention)
        for i, text in enumerate(texts)
        for alias in ALIASES
        for mention in brute_force_mentions(" ".join(text).lower(), alias)
    }
    assert sorted(rows(skill_mentions(postings(spark, texts), rules))) == sorted(
        expected
    )

    matched = with_skills(postings(spark, texts), rules)
    exploded = matched.selectExpr("posting_id", "explode(skills.name)")
    assert sorted(rows(exploded)) == sorted(
        {mention[:2] for mention in expected if mention[-1]}
    )


def test_matches_skill_at_end_of_long_text(spark, rules):
    matched = with_skills(postings(spark, [("", "文 " * 500_000 + "loom")]), rules)
    assert [skill.skill_id for skill in matched.first().skills] == ["loom"]


def test_finds_uncovered_terms_in_text_with_many_mentions(spark, rules):
    text = "🎉織布 loom、" * 100_000 + "福利 night shift"
    terms = uncovered_terms(
        postings(spark, [("", text)]), rules, min_postings=1, max_percent=100
    )
    assert set(rows(terms, "term")) == {
        ("福利",),
        ("night",),
        ("shift",),
        ("night shift",),
    }


def test_cue_must_be_fully_within_context_window(spark, rules):
    texts = [("熟悉", "🎉" * gap + "muse") for gap in (157, 158)]
    matched = with_skills(postings(spark, texts), rules)
    assert rows(matched, "posting_id", "ai_inflected") == [
        ("00000", True),
        ("00001", False),
    ]


@pytest.mark.parametrize(
    ("title", "text", "floor", "outcome"),
    [
        ("", "loom porch", 2, ("data_engineer", "data_engineer", 2.0)),
        ("後端", "loom porch", 2, ("backend", "backend", 2.75)),
        ("", "sieve loom", 2, ("data_scientist", "data_scientist", 3.0)),
        ("HTML Developer", "", 2, ("other", "data_engineer", 0.75)),
        ("HTML Developer", "", 0, ("data_engineer", "data_engineer", 0.75)),
        ("", "crate", 0, ("other", "caretaker", 2.0)),
        ("clerk", "ledger", 0, ("other", None, 0.0)),
    ],
)
def test_role_tie_breaking_title_bonus_and_score_floor(
    spark, rules, title, text, floor, outcome
):
    rules = replace(rules, score_floor=floor)
    classified = with_best_prototype(
        with_skills(postings(spark, [(title, text)]), rules), rules
    )
    assert rows(classified, "role", "best_prototype", "best_score") == [outcome]


def test_skill_matching_scales_to_large_dictionary(odd, rules):
    unused_aliases = tuple(f"never used {i}" for i in range(200_000))
    large_rules = replace(
        rules,
        skills=(*rules.skills, Skill("rare", "Rare", 1, False, False, unused_aliases)),
    )
    matched = with_skills(odd.postings(), large_rules).selectExpr(
        "posting_id", "skills.skill_id"
    )
    expected = run_reference_query(
        odd.folder, "SELECT posting_id, skill_list FROM refined_postings"
    )
    assert rows(matched) == rows(expected)


def test_rejects_dictionary_exceeding_broadcast_limit(odd, monkeypatch):
    monkeypatch.setattr(taxonomy, "MAX_ALIASES", 5)
    with pytest.raises(ValueError, match="too many"):
        odd.rules()
