"""End-to-end CLI tests following the README's quick start."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.cli import main
from hirelake.plans.boards import url_list_entries
from tests import made_up

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_end_to_end_pipeline_from_yaml_and_json(run, tmp_path):
    pytest.importorskip("yaml")
    dictionary_arg = f"--dictionary {tmp_path}/dictionary"
    output_arg = f"--output {tmp_path}/output"
    input_arg = f"--input {EXAMPLES}/postings.json"
    run(
        f"import-dictionary --skills {EXAMPLES}/skills.yaml --roles {EXAMPLES}/roles.yaml "
        f"--syllabus {EXAMPLES}/syllabus.yaml {dictionary_arg}"
    )
    summary = run(f"refresh {input_arg} {dictionary_arg} {output_arg}")
    shares = {row["role"]: row["ai_inflected_share"] for row in summary}
    assert shares == {"data_engineer": 0.5, "ai_engineer": 1.0, "backend": 0.0}
    assert run(f"skills --role data_engineer {output_arg}")[0]["skill_id"] == "flink"
    assert run(f"brief {output_arg}")[0]["salary_text"] == "NT$85,000 / NT$65,000"

    log_arg = f"--log {tmp_path}/log"
    assert run(f"log {input_arg} {log_arg} --snapshot {tmp_path}/snapshot") == {
        "appended": 4
    }
    (tmp_path / "log" / "more.jsonl").write_text(
        made_up.make_event_line(None, made_up.posting("new"))
    )
    assert run(f"replay {log_arg} --output {tmp_path}/replayed") == {
        "valid": 5,
        "quarantined": 0,
    }
    assert run(f"merge {log_arg} {dictionary_arg} {output_arg}") == {"inserted": 1}

    stream_output_arg = f"--output {tmp_path}/streamed"
    run(
        f"stream-marts {log_arg} {dictionary_arg} {stream_output_arg} --progress {tmp_path}/progress"
    )
    assert run(f"brief {stream_output_arg}") == run(f"brief {output_arg}")

    cache = made_up.table("alias_cache", [(1, "We sell", "trino", made_up.at(0))])
    pq.write_table(cache, tmp_path / "dictionary" / "alias_cache.parquet")
    source_args = f"--built-from {EXAMPLES}/postings.json"
    with pytest.raises(SystemExit, match="104:new"):
        run(f"backfill {source_args} {dictionary_arg} {output_arg}")
    source_args += f" --merged-log {tmp_path}/log"
    assert run(f"backfill {source_args} {dictionary_arg} {output_arg}") == {
        "changed": 1
    }
    revised_dictionary_arg = f"--dictionary {tmp_path}/output/dictionary/version-1"
    assert run(f"backfill {source_args} {revised_dictionary_arg} {output_arg}") == {
        "changed": 0
    }


def test_cycle_resolve_upkeep_and_dashboard_commands(run, odd_folder, tmp_path):
    path_args = f"--data {odd_folder} --dictionary {odd_folder} --output {tmp_path}"
    counts = run(f"cycle {path_args} --log {tmp_path}/log")
    assert run(f"resolve {path_args} --cache {tmp_path}/cache") == {
        "resolved": 2,
        "failed": 2,
    }
    upkeep_command = f"upkeep {path_args} --cache {tmp_path}/cache --merged-log {tmp_path}/log --retry"
    assert run(upkeep_command) == {"failed": 2, "changed": 0}
    dashboard_rows = run(f"dashboard --output {tmp_path} --only-role nobody")
    assert {row["item"]: row["n"] for row in dashboard_rows}["all"] == counts["changed"]


def test_collect_and_query(run, spark, odd_folder, tmp_path):
    path_args = (
        f"--output {tmp_path} --log {tmp_path}/log --snapshot {tmp_path}/snapshot"
    )
    counts = run(f"collect --data {odd_folder} --source cake {path_args}")
    assert counts == {"appended": 2, "snapshot": 2}
    run(f"query load_skill_taxonomy --data {odd_folder} --save {tmp_path}")
    assert spark.read.parquet(f"{tmp_path}/load_skill_taxonomy").count() == 9


def test_url_import_is_idempotent_per_run(run, spark, tmp_path):
    (tmp_path / "urls.txt").write_text("# made up\r\n/job/b?x\n\n //host/job/a/ \n")
    for run_id in (7, 8, 7):
        run(
            f"import-urls --urls {tmp_path}/urls.txt --run-id {run_id} --data {tmp_path}"
        )
    entries = url_list_entries(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(e.run_id, e.job_id) for e in entries] == [
        (7, "b"),
        (7, "a"),
        (8, "b"),
        (8, "a"),
    ]


def test_missing_mart_exits_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="role_skill_demand is missing"):
        run(f"skills --output {tmp_path}")
