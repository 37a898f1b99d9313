"""Tests for physical plan properties that affect job scalability."""

import pytest

from hirelake.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, odd_folder, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(name):
        QUERIES[name](session, odd_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "top_skills",
        "showcase_postings",
        "adjusted_ai_premium",
        "buzzword_filter_impact",
    ],
)
def test_posting_text_is_scanned_and_matched_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["top_skills", "showcase_postings", "penetration_chart", "adjusted_ai_premium"],
)
def test_roles_are_scored_and_salaries_parsed_once(plan_of, name):
    plan = plan_of(name)
    title_keyword, salary_marker = "後端", "電議"
    assert plan.count(title_keyword) == 1
    assert plan.count(salary_marker) == (
        name in ("showcase_postings", "adjusted_ai_premium")
    )


def test_partial_deduplication_runs_before_shuffle(plan_of):
    post_shuffle, pre_shuffle = plan_of("extract_skills").split(
        "Exchange hashpartitioning"
    )
    assert "row_number(), 1, Partial" in pre_shuffle
    assert "ArrowEvalPython" in post_shuffle


def test_salary_audit_prunes_description_column(plan_of):
    assert "jd_text" not in plan_of("salary_format_audit")


def test_page_parsing_pushes_down_source_filter_and_avoids_python_udfs(plan_of):
    plan = plan_of("page_fields_104")
    assert "EqualTo(source,104)" in plan
    assert "Python" not in plan


def test_log_lines_are_parsed_once(plan_of):
    assert plan_of("sighting_history").count("$[1]") == 1
