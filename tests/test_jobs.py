"""End-to-end tests for the batch jobs, covering published outputs and idempotency."""

import json

import pytest

from hirelake.analytics.demand import skills_for_role
from hirelake.collection import board104
from hirelake.collection.runs import StoredResponses
from hirelake.jobs import collect, cycle, intake, merge, refresh, serve
from hirelake.operators import normalize
from hirelake.plans import boards, serving, skills
from hirelake.schemas import MARTS, POSTING_FIELDS
from hirelake.sources import event_log
from hirelake.sources.posting_files import read_postings
from hirelake.storage import files, partitioned
from hirelake.storage.lake import open_lake
from hirelake.storage.marts import MartStore
from hirelake.vocabulary.resolvers import replay_resolver
from tests import made_up
from tests.made_up import posting
from tests.support import assert_tables_equal, run_reference_query, rows


def stated(dataset, name):
    return run_reference_query(dataset.folder, f"SELECT * FROM {name}")


def read_logged_events(spark, log_dir):
    return event_log.select_valid_events(
        event_log.parse_lines(event_log.read_lines(spark, log_dir))
    )


def filter_stored_responses(responses, condition):
    return StoredResponses(*(table.filter(condition) for table in responses))


def list_lake_files(output):
    return set(output.glob("lake/*/bucket=*/*.parquet"))


def build_test_lake(dataset, rules, output):
    lake = open_lake(dataset.spark, output)
    refresh.build_lake(dataset.table("raw_postings"), rules, lake, output)
    return lake


def test_refresh_publishes_all_outputs_and_overwrites_previous_run(
    spark, odd, rules, tmp_path
):
    output = f"{tmp_path}/output"
    (tmp_path / "skill-less.json").write_text(json.dumps([posting("x")], indent=2))
    summary = refresh.refresh(spark, f"{tmp_path}/skill-less.json", output, rules)
    assert rows(summary) == [("other", 1, 0, 1, 0.0, None, 0, 0)]

    files.write_json(odd.table("raw_postings"), str(tmp_path), "input")
    summary = refresh.refresh(
        spark, f"{tmp_path}/input", output, rules, odd.table("syllabi")
    )
    lake_counts = rows(summary, "role", "n_lake_postings", "n_lake_skills")
    assert lake_counts == rows(summary, "role", "n_postings", "n_demands")
    lake = open_lake(spark, output)
    store = MartStore(spark, output)
    assert_tables_equal(lake.read("normalized_postings"), stated(odd, "lake_postings"))
    assert_tables_equal(lake.read("posting_skills"), stated(odd, "lake_posting_skills"))
    for name in MARTS:
        assert_tables_equal(store.read(name), stated(odd, name))
    for name in (
        "penetration_chart",
        "premium_comparison",
        "top_skills_mixed",
        "curriculum_gap",
    ):
        assert_tables_equal(
            spark.read.parquet(f"{output}/charts/{name}"), stated(odd, name)
        )
    quarantined = spark.read.parquet(f"{output}/{intake.RECORD_QUARANTINE}")
    invalid = stated(odd, "validate_postings WHERE status <> 'valid'")
    assert rows(quarantined, "record_id", "status") == rows(
        invalid, "record_id", "status"
    )
    for role in ("Backend", "x' OR '1'='1", "\\", "${x}"):
        assert skills_for_role(store.read("role_skill_demand"), role).isEmpty()


def test_reads_json_arrays_and_json_lines_from_same_directory(spark, tmp_path):
    input_dir = tmp_path / "in put+"
    input_dir.mkdir()
    (input_dir / "a 1.json").write_text(
        "\n" + json.dumps([posting("1"), posting("2")], indent=1)
    )
    # The second line is intentionally truncated.
    lines = [
        json.dumps(posting("3")),
        '{"source": "1',
        json.dumps(posting("4", fetched_at="soon")),
    ]
    (input_dir / "b.json").write_text("\n".join(lines))
    valid, invalid = intake.validate_records(
        read_postings(spark, str(input_dir)), str(tmp_path)
    )
    assert rows(valid, "posting_id") == [("104:1",), ("104:2",), ("104:3",)]
    assert rows(invalid, "status", "unparsed") == [
        ("bad_time", None),
        ("corrupt", lines[1]),
    ]


@pytest.mark.parametrize("layout", ["auto", "array"])
def test_corrupt_array_items_do_not_affect_valid_items(spark, tmp_path, layout):
    # These items and the second file are intentionally malformed.
    malformed = [None, 7, [posting("nested")], posting("mistyped", record_id="r-1")]
    items = [posting(str(i)) for i in range(200)] + malformed
    (tmp_path / "a.json").write_text(json.dumps(items, indent=1), encoding="utf-8-sig")
    (tmp_path / "b.json").write_text('[{"source": "1')
    records = intake.land_records(
        read_postings(spark, str(tmp_path), layout), f"{tmp_path}/_out"
    )
    assert records.filter("status = 'valid'").count() == 200
    corrupt = rows(records.filter("status = 'corrupt'"), "unparsed")
    texts = {"".join(text.split()) for (text,) in corrupt}
    assert texts == {
        *(json.dumps(item, separators=",:") for item in malformed),
        '[{"source":"1',
    }


def test_replayed_log_is_valid_refresh_input(spark, odd, tmp_path):
    events, _ = intake.replay_log(odd.log_lines(), str(tmp_path))
    records = read_postings(spark, f"{tmp_path}/postings.json")
    valid, invalid = intake.validate_records(records, str(tmp_path))
    fields = ("posting_id", "jd_text", "posted_date", "fetched_at")
    assert rows(valid, "record_id", *fields) == rows(events, "line_id", *fields)
    assert invalid.isEmpty()


def test_merge_is_idempotent_and_keeps_derived_tables_in_sync(odd, rules, tmp_path):
    with pytest.raises(files.NotPublishedError, match="no complete lake"):
        merge.merge_log(odd.log_lines(), rules, str(tmp_path))
    lake = build_test_lake(odd, rules, str(tmp_path))
    actions = merge.merge_log(odd.log_lines(), rules, str(tmp_path))
    assert set(rows(actions, "action")) == {("inserted",), ("updated",)}
    merged_files = list_lake_files(tmp_path)
    assert merge.merge_log(odd.log_lines(), rules, str(tmp_path)).isEmpty()
    assert list_lake_files(tmp_path) == merged_files
    assert_tables_equal(
        lake.read("normalized_postings"), normalize.flat(lake.read("postings"))
    )
    assert_tables_equal(
        lake.read("posting_skills"), normalize.skill_rows(lake.read("postings"))
    )


@pytest.fixture(scope="module")
def rebuilt_folder(odd, tmp_path_factory):
    """Write full-rebuild inputs with the latest merged postings and the cached aliases added."""
    fields = ", ".join(set(POSTING_FIELDS) - {"source_job_id", "posted_date"})
    latest = run_reference_query(
        odd.folder,
        f"""
        SELECT row_number() OVER () AS record_id, {fields}, posted_date::VARCHAR AS posted_date,
            posting_id[length(source) + 2:] AS source_job_id
        FROM (SELECT *, true AS stored FROM latest_postings
              UNION ALL BY NAME
              SELECT *, false AS stored FROM read_event_log WHERE status = 'valid')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY posting_id ORDER BY fetched_at DESC NULLS LAST, stored DESC, line_id DESC)
        """,
    )
    synonyms = {"loom": ["lo om"], "echo": ["ecko"]}
    skill_defs = [
        (*skill[:-1], (skill[-1] or []) + synonyms.get(skill[1], []))
        for skill in made_up.DICTIONARY["skill_defs"]
    ]
    tables = made_up.DICTIONARY | {
        "raw_postings": latest.to_pylist(),
        "skill_defs": skill_defs,
    }
    return made_up.write_tables(tmp_path_factory.mktemp("rebuilt"), tables)


def test_served_tables_match_full_rebuild_after_merge_and_backfill(
    spark, odd, rebuilt_folder, tmp_path
):
    output = str(tmp_path)
    with pytest.raises(files.NotPublishedError, match="postings is missing"):
        serve.union_panels(spark, output)
    panels = serving.serve_dashboard(spark, odd.folder, output)
    assert_tables_equal(
        panels, run_reference_query(rebuilt_folder, "SELECT * FROM dashboard_panels")
    )
    backend_panels = serve.union_panels(spark, output, "backend")
    assert_tables_equal(backend_panels, panels.filter("role IN ('backend', 'all')"))
    top_skills = skills.top_skills(spark, output)
    assert_tables_equal(
        top_skills, run_reference_query(rebuilt_folder, "SELECT * FROM top_skills")
    )

    published = {
        "lake/normalized_postings": "lake_postings",
        "lake/posting_skills": "lake_posting_skills",
        **{f"marts/{name}": name for name in MARTS},
    }
    for path, name in published.items():
        parquet_df = spark.read.parquet(f"{output}/{path}").drop("bucket")
        assert_tables_equal(
            parquet_df, run_reference_query(rebuilt_folder, f"SELECT * FROM {name}")
        )


def test_backfill_raises_when_posting_text_is_missing(odd, rules, tmp_path):
    build_test_lake(odd, rules, str(tmp_path))
    files_before = list_lake_files(tmp_path)
    subset = odd.records().filter("posting_id <> '104:hot'")
    with pytest.raises(
        merge.MissingTextError, match="1 stored postings, such as 104:hot"
    ):
        merge.backfill_synonyms([subset], odd, odd.table("alias_cache"), str(tmp_path))
    assert list_lake_files(tmp_path) == files_before


def test_dictionary_maintenance_is_idempotent(odd, rules, tmp_path):
    def run_maintenance():
        details = board104.parse_details(odd.table("detail_responses"))
        cache = f"{tmp_path}/cache"
        resolver = replay_resolver(odd.table("alias_cache"))
        return cycle.maintain_dictionary(
            details, [odd.records()], odd, cache, resolver, str(tmp_path)
        )

    def list_output_files():
        subdirs = ("cache", "dictionary", "tag_queue", "tag_attempts")
        return list_lake_files(tmp_path), [
            set((tmp_path / name).rglob("*")) for name in subdirs
        ]

    build_test_lake(odd, rules, str(tmp_path))
    assert not run_maintenance().changed.isEmpty()
    files_before = list_output_files()
    second_run = run_maintenance()
    assert second_run.asked.isEmpty() and second_run.changed.isEmpty()
    assert list_output_files() == files_before


def test_cycles_recover_from_failure_and_are_independent_of_run_batching(
    spark, odd, rules, tmp_path, monkeypatch
):
    def run_cycle(condition):
        responses = filter_stored_responses(odd.responses(), condition)
        return cycle.run_cycle(responses, rules, f"{tmp_path}/log", str(tmp_path))

    run_cycle("run_id = 1")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "publish", lambda *_: 1 / 0)
        run_cycle("true")
    assert run_cycle("true").n_appended == 0
    files_before = list_lake_files(tmp_path), set((tmp_path / "marts").rglob("*"))
    assert run_cycle("true") == (0, 0)
    assert files_before == (
        list_lake_files(tmp_path),
        set((tmp_path / "marts").rglob("*")),
    )

    expected = stated(odd, "scheduled_refresh")
    fields = ("posting_id", "fetched_at", "title", "role")
    assert rows(open_lake(spark, str(tmp_path)).read("postings"), *fields) == rows(
        expected, *fields
    )
    assert read_logged_events(spark, f"{tmp_path}/log").count() == sum(
        expected["n_events"].to_pylist()
    )
    mart = MartStore(spark, str(tmp_path)).read("role_ai_penetration")
    assert set(rows(mart, "role", "n_postings")) == set(
        rows(expected, "role", "role_postings")
    )


def test_collecting_sources_separately_logs_all_postings(spark, odd, tmp_path):
    log_dir = f"{tmp_path}/log"
    snapshot_dir = f"{tmp_path}/snapshot"
    appended_counts = [
        collect.collect(
            odd.responses(), str(tmp_path), log_dir, snapshot_dir, sources
        ).n_appended
        for sources in (["104"], ["cake"], ["104", "cake"])
    ]
    expected = stated(odd, "collected_postings")
    fields = ("source", "url", "jd_text", "fetched_at")
    assert appended_counts == [expected.num_rows - 2, 2, 0]
    assert rows(read_logged_events(spark, log_dir), *fields) == rows(expected, *fields)


def test_collect_skips_logged_runs_except_latest(odd, tmp_path):
    paths = str(tmp_path), f"{tmp_path}/log", f"{tmp_path}/snapshot"
    collect.collect(filter_stored_responses(odd.responses(), "run_id > 1"), *paths)
    guard_expr = "IF(run_id = 2, raise_error('A logged run was read.'), body) AS body"
    *responses, url_lists = odd.responses()
    responses = (table.selectExpr("* EXCEPT (body)", guard_expr) for table in responses)
    result = collect.collect(StoredResponses(*responses, url_lists), *paths)
    assert (
        result.n_appended == stated(odd, "collected_postings WHERE run_id = 1").num_rows
    )
    assert (
        result.n_snapshot == stated(odd, "collected_postings WHERE run_id = 3").num_rows
    )


def test_collect_by_keyword_ignores_other_searches(spark, odd, tmp_path):
    keywords = ["web", "k++ *~", "WEB"]
    tables = made_up.generate_skewed_tables()
    tables["search_responses"] = [
        (*search[:3], keywords.index(search[4]), *search[4:])
        for search in tables["search_responses"]
        if search[4] in keywords
    ]
    expected = run_reference_query(
        made_up.write_tables(tmp_path, tables), "SELECT * FROM collect_all_sources"
    )
    collected = boards.collect_by_keyword(spark, odd.folder, keywords)
    assert_tables_equal(collected.drop("keyword"), expected)
    expected_route_keywords = {
        ("api", "k++ *~"),
        ("cake", "k++ *~"),
        ("url_list", None),
    }
    assert set(rows(collected, "route", "keyword")) == expected_route_keywords


def test_collect_appends_each_run_once_after_restart(spark, odd, tmp_path, monkeypatch):
    responses = odd.responses()
    log_dir = f"{tmp_path}/log"
    snapshot_dir = f"{tmp_path}/snapshot"
    first_run = type(responses)(*(table.filter("run_id = 1") for table in responses))
    first = collect.collect(first_run, str(tmp_path), log_dir, snapshot_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        collect.collect(responses, str(tmp_path), log_dir, snapshot_dir)
    second = collect.collect(responses, str(tmp_path), log_dir, snapshot_dir)
    assert (
        collect.collect(responses, str(tmp_path), log_dir, snapshot_dir).n_appended == 0
    )

    fields = ("source", "source_job_id", "jd_text", "fetched_at")
    expected = stated(odd, "collected_postings")
    assert rows(read_logged_events(spark, log_dir), *fields) == rows(expected, *fields)
    assert first.n_appended + second.n_appended == expected.num_rows
    latest_run = stated(odd, "collected_postings WHERE run_id = 3")
    assert rows(read_postings(spark, snapshot_dir), "url") == rows(latest_run, "url")
    assert second.n_snapshot == latest_run.num_rows

    quarantine_dir = f"{tmp_path}/set_aside"
    unusable_pages = spark.read.parquet(f"{quarantine_dir}/page_responses")
    assert rows(unusable_pages, "status", "verdict") == [(503, "blocked")]
    assert ("stray",) in rows(
        spark.read.parquet(f"{quarantine_dir}/entries_without_page"), "url"
    )


def test_extract_run_postings_applies_source_filter_and_limit(odd, tmp_path):
    postings = collect.extract_run_postings(
        odd.responses(), str(tmp_path), ["104"], limit=1
    )
    assert rows(postings.filter("run_id = 1"), "route", "source_job_id") == [
        ("api", "11")
    ]
    postings = collect.extract_run_postings(odd.responses(), str(tmp_path), ["cake"])
    assert set(rows(postings, "route")) == {("cake",)}
    with pytest.raises(ValueError, match="sources"):
        collect.extract_run_postings(odd.responses(), str(tmp_path), ["Cake"])


def test_reprocessing_run_overwrites_only_its_mart_rows(odd, rules, tmp_path):
    postings = collect.extract_run_postings(odd.responses(), str(tmp_path))
    tables = collect.refresh_runs(postings, rules, str(tmp_path))
    other_runs = {name: rows(tables.read(name).filter("run_id <> 2")) for name in MARTS}
    empty_text_df = postings.filter("run_id = 2").selectExpr(
        "* EXCEPT (jd_text)", "'' AS jd_text"
    )
    collect.refresh_runs(empty_text_df, rules, str(tmp_path))

    assert other_runs == {
        name: rows(tables.read(name).filter("run_id <> 2")) for name in MARTS
    }
    actual = {
        name: rows(tables.read(name).filter("run_id = 2"), "role") for name in MARTS
    }
    assert actual == {
        "role_ai_penetration": [("other",)],
        "ai_premium": [],
        "role_skill_demand": [],
    }
    collect.refresh_new_runs(odd.responses(), rules, str(tmp_path))
    assert rows(tables.read("role_ai_penetration", [2]), "role") == [("other",)]


def make_raw_postings(spark, run_ids, rows_per_run=1, **overrides):
    """Create ``rows_per_run`` synthetic raw postings for each run."""
    fields = {
        "source": "104",
        "jd_text": "Loom, kiln",
        "salary_raw": "月薪 50,000",
    } | overrides
    values = tuple(
        ({"source_job_id": "1"} | fields).get(name) for name in POSTING_FIELDS
    )
    schema = ", ".join(
        ["run_id bigint", *(f"{name} string" for name in POSTING_FIELDS)]
    )
    return spark.createDataFrame(
        [(run_id, *values) for run_id in run_ids] * rows_per_run, schema
    )


def test_file_count_is_bounded_for_many_small_runs(spark, rules, tmp_path):
    run_ids = [i * 10**9 for i in range(-5, 115)]
    tables = collect.refresh_runs(
        make_raw_postings(spark, run_ids, 2), rules, str(tmp_path)
    )

    counts = rows(tables.read("role_ai_penetration"), "run_id", "n_postings")
    assert sorted(counts) == [(run_id, 2) for run_id in run_ids]
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        <= (1 + len(MARTS)) * partitioned.MIN_BUCKETS
    )


def test_reprocessing_preserves_other_runs_in_same_bucket(
    either_spark, rules, tmp_path
):
    def refresh_runs(run_ids, rows_per_run, **overrides):
        postings = make_raw_postings(either_spark, run_ids, rows_per_run, **overrides)
        return collect.refresh_runs(postings, rules, str(tmp_path))

    def read_other_runs():
        return [
            rows(tables.read(name).filter("run_id > 19"))
            for name in ("postings", *MARTS)
        ]

    tables = refresh_runs(range(60), 8)
    rows_before = read_other_runs()
    refresh_runs(range(20), 3)
    refresh_runs([7], 1, source="no such board")

    assert read_other_runs() == rows_before
    counts = rows(
        tables.read("role_ai_penetration", [6, 7, 20, 99]), "run_id", "n_postings"
    )
    assert sorted(counts) == [(6, 3), (20, 8)]
    assert (
        rows(tables.read("role_skill_demand", [7]))
        == rows(tables.read("postings", []))
        == []
    )
