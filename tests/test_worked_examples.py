"""Query tests on small synthetic corpora with hand-computed expected results."""

from datetime import date

import pytest

from hirelake.plans.catalog import QUERIES
from tests import made_up
from tests.made_up import at, posting
from tests.support import rows


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, postings, **tables):
        records = [fields | {"record_id": i} for i, fields in enumerate(postings)]
        tables = made_up.DICTIONARY | tables | {"raw_postings": records}
        return QUERIES[query_name](spark, made_up.write_tables(tmp_path, tables))

    return run_query


def make_repeated_postings(**counts):
    """Build n postings for each text=n argument, replacing underscores in the text with spaces."""
    texts = [text.replace("_", " ") for text, n in counts.items() for _ in range(n)]
    return [posting(str(i), text) for i, text in enumerate(texts)]


def test_reverted_edit_produces_three_versions(ask):
    fetches = [(0, "loom"), (1, "loom"), (2, "echo"), (2, "porch crate"), (3, "loom")]
    history = [posting("1", text, fetched_at=at(day)) for day, text in fetches]
    versions_df = ask("posting_versions", [*history, posting("1", "kiln")])
    assert rows(versions_df.drop("posting_id", "monthly_point")) == [
        (1, at(0), at(2), 2, "data_engineer", "", ""),
        (2, at(2), at(3), 1, "backend", "crate,porch", "loom"),
        (3, at(3), None, 1, "data_engineer", "loom", "crate,porch"),
    ]


def test_monthly_premium_ignores_later_fetches(ask):
    fetches = [
        ("a", "loom kiln echo", 60_000, at(0)),
        ("b", "loom", 40_000, at(0)),
        ("b", "loom", 50_000, at(1)),
        ("c", "loom", 70_000, at(1)),
        ("d", "loom", 99_000, None),
    ]
    postings = [
        posting(key, text, salary_raw=str(salary), fetched_at=ts)
        for key, text, salary, ts in fetches
    ]
    premiums_df = ask("premium_maturity", postings)
    assert premiums_df.count() == 2 * 7
    assert rows(premiums_df.filter("role = 'data_engineer'").drop("role")) == [
        (date(2026, 1, 1), 1, 1, 60_000, 40_000, 50),
        (date(2026, 2, 1), 1, 2, 60_000, 60_000, 0),
    ]


def test_bundles_require_both_skill_types_and_at_least_five_postings(ask):
    postings = make_repeated_postings(
        loom_kiln_ledger=5, loom_ledger=1, loom_kiln_echo=4, loom_kiln=10
    )
    assert set(rows(ask("skill_bundles", postings).drop("role"))) == {
        ("kiln,ledger", 2, 5, 0.25),
        ("ledger,loom", 2, 6, 0.3),
        ("kiln,ledger,loom", 3, 5, 0.25),
    }


def test_next_skills_are_ranked_by_coverage_gain_then_demand(ask):
    postings = make_repeated_postings(
        loom=1, loom_kiln=2, loom_crate_ledger=3, loom_kiln_ledger_echo=1
    )
    syllabus = {"syllabus_id": 1, "target_role": "data_engineer", "taught": ["loom"]}
    assert rows(ask("curriculum_next_skills", postings, syllabi=[syllabus])) == [
        (1, 1, "kiln", 2, 3),
        (1, 2, "ledger", 0, 3),
        (1, 3, "crate", 3, 6),
        (1, 4, "echo", 1, 7),
    ]
