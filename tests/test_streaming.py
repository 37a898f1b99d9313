"""Check that streaming matches batch output across batching, arrival order, restarts and replays."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hirelake.analytics.marts import POSTING_MART_BUILDERS
from hirelake.jobs import intake
from hirelake.operators import normalize
from hirelake.storage.marts import MartStore
from hirelake.streaming import landing, marts, sightings
from hirelake.streaming.runner import LogStream
from hirelake.streaming.tables import Ledger
from tests import made_up
from tests.support import assert_tables_equal, run_reference_query, rows, shuffled_rows


@pytest.fixture
def stream(spark, tmp_path):
    log_dir, output, checkpoint_dir = (
        f"{tmp_path}/{name}" for name in ("log.parquet", "output", "progress")
    )
    return LogStream(spark, log_dir, output, checkpoint_dir, batch_bytes=1)


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Run a streaming job over the edge-case log, randomly split into three micro-batches.

    The job restarts after the first batch. The second batch fails after writing its output but
    before committing to the checkpoint, so it is replayed.
    """
    lines = made_up.generate_skewed_tables()["posting_log"]
    random.Random(8).shuffle(lines)
    (tmp_path / "log.parquet").mkdir()
    original_start = LogStream.start

    def write_batch(batch_id):
        path = tmp_path / "log.parquet" / f"{batch_id}.parquet"
        pq.write_table(made_up.table("posting_log", lines[batch_id::3]), path)

    def start_with_failure(self, handler):
        return original_start(self, lambda *args: (handler(*args), 1 / 0))

    def run_job(job):
        write_batch(0)
        job().awaitTermination()
        write_batch(1)
        write_batch(2)
        with monkeypatch.context() as patch:
            patch.setattr(LogStream, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                job().awaitTermination()
        resumed_query = job()
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run_job


def test_each_line_is_ingested_exactly_once(spark, stream, feed, odd_folder):
    feed(lambda: landing.land_events(stream))
    landed = landing.raw_events(stream.output).read(spark)
    landed = landed.selectExpr("line_id", "'valid' AS status")
    actual = landed.union(stream.quarantine.read(spark).select("line_id", "status"))
    assert_tables_equal(
        actual,
        run_reference_query(odd_folder, "SELECT line_id, status FROM read_event_log"),
    )


def test_normalized_events_match_reference(spark, stream, feed, rules, odd_folder):
    feed(lambda: landing.normalize_events(stream, rules))
    actual = landing.normalized_events(stream.output).read(spark)
    expected = run_reference_query(
        odd_folder, "SELECT line_id, role, monthly_point FROM stream_normalize"
    )
    assert_tables_equal(
        actual.select("line_id", "role", "salary.monthly_point"), expected
    )


def test_sightings_are_deduplicated_per_posting_and_day(
    spark, stream, feed, odd_folder
):
    feed(lambda: sightings.dedup_sightings(stream))
    actual = sightings.first_sightings(stream.output).read(spark)
    expected = run_reference_query(
        odd_folder, "SELECT * EXCLUDE (line_id) FROM stream_dedup_sightings"
    )
    assert_tables_equal(actual.select(expected.column_names), expected)


def test_ledger_reads_only_affected_month_partitions(spark, tmp_path):
    ledger = Ledger(str(tmp_path), "id bigint", ("id",))

    def append(batch_id, month, count):
        ids = spark.range(count).selectExpr("id", f"date '{month}' AS month")
        return ledger.append_unseen(ids, batch_id).count()

    assert [append(0, "2026-01-01", 2), append(1, "2026-02-01", 2)] == [2, 2]
    # Corrupt the January partition so that any attempt to read it fails.
    (tmp_path / "month=2026-01-01" / "batch=0" / "broken.parquet").write_text(
        "not Parquet"
    )
    assert [append(2, "2026-02-01", 5), append(2, "2026-02-01", 5)] == [3, 3]
    assert append(3, "2026-02-01", 5) == 0
    assert ledger.read(spark).filter("month = '2026-02-01'").count() == 5


def test_daily_sightings_match_reference(spark, stream, feed, rules, odd_folder):
    feed(lambda: sightings.count_daily_sightings(stream, rules))
    expected = run_reference_query(
        odd_folder, "SELECT * FROM stream_daily_role_sightings"
    )
    assert_tables_equal(sightings.daily_role_sightings(spark, stream.output), expected)


def test_marts_retract_superseded_versions(spark, stream, feed, rules, odd_folder):
    feed(lambda: marts.maintain_marts(stream, rules))
    current = marts.current_postings(spark, stream.output).read("current_postings")
    expected = run_reference_query(
        odd_folder, "SELECT line_id, role FROM current_events"
    )
    assert_tables_equal(current.select("line_id", "role"), expected)
    for name, build_mart in POSTING_MART_BUILDERS.items():
        assert_tables_equal(
            MartStore(spark, stream.output).read(name), build_mart(current)
        )


def test_small_batch_does_not_shuffle_large_state(spark, odd, stream, rules, tmp_path):
    template = normalize.nested(
        odd.refined(), "0L AS line_id", "timestamp '2020' AS event_time"
    )
    numbered = template.limit(1).selectExpr(
        "*", "explode(sequence(1, 50000)) AS number"
    )
    state = numbered.selectExpr(
        "* EXCEPT (posting_id, number)", "'104:' || number AS posting_id"
    )
    state_tables = marts.current_postings(spark, stream.output)
    state_tables.replace(state)

    updates = (made_up.posting(str(i), title="new") for i in range(10))
    lines = [made_up.make_event_line(made_up.at(0), update) for update in updates]
    log_table = made_up.table(
        "posting_log", [(n, made_up.at(0), line) for n, line in enumerate(lines)]
    )
    pq.write_table(log_table, tmp_path / "log.parquet")
    with shuffled_rows(spark) as rows_per_stage:
        marts.maintain_marts(stream, rules).awaitTermination()
    assert 0 < max(rows_per_stage) < 500
    current = state_tables.read("current_postings")
    assert (current.count(), current.filter("title = 'new'").count()) == (50_001, 10)


def test_timestamp_ties_resolve_to_last_ingested_line(spark, rules, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    stream = LogStream(
        spark, str(log_dir), f"{tmp_path}/output", f"{tmp_path}/progress"
    )
    for filename, titles in (("b", "01"), ("a", "23")):
        updates = (
            made_up.posting(str(n), title=title) for title in titles for n in range(30)
        )
        lines = (made_up.make_event_line(made_up.at(0), update) for update in updates)
        (log_dir / filename).write_text("\n".join(lines))
        marts.maintain_marts(stream, rules, tallies=()).awaitTermination()
        current = marts.current_postings(spark, stream.output).read("current_postings")
        assert rows(current, "title") == [(titles[-1],)] * 30


def test_stream_tails_jsonl_log_and_rejects_checkpoint_output_mismatch(
    spark, odd, tmp_path
):
    log_dir = f"{tmp_path}/log"
    output = f"{tmp_path}/output"
    stream = LogStream(spark, log_dir, output, f"{tmp_path}/progress")
    n_appended = 0
    for source in ("104", "cake"):
        records = odd.table("raw_postings").filter(f"source = '{source}'")
        n_appended += intake.log_postings(records, log_dir, f"{tmp_path}/snapshot")
        landing.land_events(stream).awaitTermination()
        assert landing.raw_events(output).read(spark).count() == n_appended
    for path_field in ("progress", "output"):
        intake.log_postings(records, log_dir, f"{tmp_path}/snapshot")
        mismatched_stream = replace(
            stream, **{path_field: f"{tmp_path}/new-{path_field}"}
        )
        with pytest.raises(StreamingQueryException, match="other progress"):
            landing.land_events(mismatched_stream).awaitTermination()


def test_running_stream_waits_for_log_to_be_created(spark, odd, tmp_path):
    log_dir = f"{tmp_path}/log"
    output = f"{tmp_path}/output"
    stream = LogStream(
        spark, log_dir, output, f"{tmp_path}/progress", interval="100 milliseconds"
    )
    query = landing.land_events(stream)
    try:
        query.processAllAvailable()
        n_appended = intake.log_postings(
            odd.table("raw_postings"), log_dir, f"{tmp_path}/snapshot"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert landing.raw_events(output).read(spark).count() == n_appended
