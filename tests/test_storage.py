import csv
import json
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException

from hirelake.analytics import marts
from hirelake.functions.roles import ROLE_LABELS
from hirelake.jobs import intake
from hirelake.schemas import POSTING_FIELDS
from hirelake.sources import event_log
from hirelake.sources.posting_files import read_postings
from hirelake.storage import files, partitioned
from hirelake.storage.marts import MartStore
from tests.support import assert_tables_equal, rows


def read_csv(folder):
    records = []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as f:
            records += csv.DictReader(f)
    return records


def counters(spark, folder):
    """Create keyed tables where a key with size n has n rows in the derived table."""
    explode_expr = "explode(array_repeat(size, size)) AS unit"
    tables = partitioned.PartitionedTables(
        spark,
        str(folder),
        column="bucket",
        main="sizes",
        schemas={"sizes": "key int, size int", "units": "key int, unit int"},
        derived={"units": lambda df: df.selectExpr("key", explode_expr, "bucket")},
    )
    return partitioned.KeyedTables("key", tables)


def sizes(spark, values):
    return spark.createDataFrame(list(values.items()), "key int, size int")


def assert_stored_values(store, values):
    """Assert that both the table API and a direct Parquet read return exactly these values."""
    units = [(key, size) for key, size in sorted(values.items()) for _ in range(size)]
    for name, expected in (("sizes", sorted(values.items())), ("units", units)):
        parquet_df = store.tables.spark.read.parquet(
            f"{store.tables.folder}/{name}"
        ).drop("bucket")
        assert sorted(rows(store.read(name))) == sorted(rows(parquet_df)) == expected


def test_upserts_match_dict_updates_as_bucket_count_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(partitioned.BUCKET_ROWS_SETTING, "2")
    tables = counters(session, tmp_path)
    values = {}
    rng = random.Random(6)
    assert rows(tables.read("sizes")) == []
    for size in (0, 4, 3, 0, 50, 3):
        updates = {key: rng.randrange(3) for key in rng.sample(range(size + 2), size)}
        tables.upsert(sizes(session, updates))
        values |= updates
        assert_stored_values(tables, values)
    assert len(tables.tables.partitions("sizes")) > partitioned.MIN_BUCKETS
    tables.replace(sizes(session, {9: 0}))
    assert_stored_values(tables, {9: 0})


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    def list_data_files():
        return set(tmp_path.glob("*/bucket=*/*.parquet"))

    tables = counters(spark, tmp_path)
    values = dict.fromkeys(range(99), 1)
    tables.replace(sizes(spark, values))
    files_before = list_data_files()
    tables.upsert(sizes(spark, {5: 0}))
    assert_stored_values(tables, values | {5: 0})
    assert len({path.parent.name for path in files_before ^ list_data_files()}) == 1


def test_failed_write_preserves_data_and_interrupted_write_recovers(
    spark, tmp_path, monkeypatch
):
    tables = counters(spark, tmp_path)
    tables.replace(sizes(spark, {1: 1, 2: 2}))
    with pytest.raises(PySparkException, match="on purpose"):
        tables.replace(
            spark.range(1).selectExpr("1 AS key", "int(raise_error('on purpose')) size")
        )
    assert_stored_values(tables, {1: 1, 2: 2})

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(tables.tables.derived, "units", lambda _: 1 / 0)
        tables.upsert(sizes(spark, {1: 2, 5: 1}))
    tables.upsert(sizes(spark, {}))
    assert_stored_values(tables, {1: 2, 2: 2, 5: 1})


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " padded ",
        'a "b", c',
        "x\r\ny",
        "x\ry",
        "x\ny",
        "\\",
        '\\"',
        "#1",
        "資料 🎉",
        "",
    ]
    df = spark.createDataFrame(zip(texts, texts), "a string, b string")
    files.write_csv(df, str(tmp_path), "t")
    assert sorted((r["a"], r["b"]) for r in read_csv(tmp_path / "t")) == sorted(
        zip(texts, texts)
    )


def test_publish_overwrites_mart_parquet_catalog_table_and_csv(spark, odd, tmp_path):
    store = MartStore(spark, str(tmp_path))
    name = "role_skill_demand"
    with pytest.raises(files.NotPublishedError, match=name):
        store.read(name)
    mart = marts.role_skill_demand(odd.refined())
    store.publish(name, mart.limit(2))
    assert spark.table(f"{store.database}.{name}").count() == 2

    assert_tables_equal(store.publish(name, mart), mart)
    assert_tables_equal(spark.table(f"{store.database}.{name}"), mart)
    csv_rows = read_csv(tmp_path / "marts" / f"{name}.csv")
    sort_keys = [
        (list(ROLE_LABELS).index(row["role"]), -int(row["count"]), row["name"])
        for row in csv_rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == mart.count()


def test_mart_stays_readable_during_republish(spark, odd, tmp_path):
    store = MartStore(spark, str(tmp_path), "republished")
    name = "role_ai_penetration"
    mart = store.publish(name, marts.role_ai_penetration(odd.refined()))
    expected, n_reads = rows(mart), 0
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(
            lambda: [store.publish(name, mart) for _ in range(5)]
        )
        while not publish_future.done():
            assert (
                rows(store.read(name))
                == rows(spark.table(f"republished.{name}"))
                == expected
            )
            n_reads += 1
        publish_future.result()
    assert n_reads > 1
    assert rows(spark.read.parquet(f"{tmp_path}/marts/{name}")) == expected


def test_line_ids_are_sequential_across_files_and_splits(either_spark, tmp_path):
    lines = [f"line {i % 7}" * (i % 3) for i in range(600)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:500]) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(lines[500:]) + "\n")
    either_spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        actual = rows(
            event_log.read_lines(either_spark, str(tmp_path)), "line_id", "line"
        )
    finally:
        either_spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(actual) == list(enumerate(lines, 1))


def test_line_ids_are_stable_and_increasing_across_appends(spark, odd, tmp_path):
    log_dir = f"{tmp_path}/log"
    records = odd.table("raw_postings").repartition(3)
    intake.log_postings(records, log_dir, f"{tmp_path}/snapshot")
    first = sorted(rows(event_log.read_lines(spark, log_dir), "line_id", "line"))
    intake.log_postings(records, log_dir, f"{tmp_path}/snapshot")
    second = sorted(
        rows(event_log.read_segments(spark, log_dir, [2]), "line_id", "line")
    )
    assert (
        sorted(rows(event_log.read_lines(spark, log_dir), "line_id", "line"))
        == first + second
    )
    assert len(dict(first + second)) == 2 * odd.records().count()


def test_event_log_round_trips_postings_and_is_append_only(
    strained_spark, odd, tmp_path
):
    log_dir = tmp_path / "log"
    snapshot_dir = str(tmp_path / "snapshot")
    records = strained_spark.read.parquet(f"{odd.folder}/raw_postings.parquet")
    n_first = intake.log_postings(
        records.filter("record_id < 500"), str(log_dir), snapshot_dir
    )
    contents_before = {path: path.read_bytes() for path in log_dir.rglob("*.json")}
    n_second = intake.log_postings(
        records.filter("record_id >= 500"), str(log_dir), snapshot_dir
    )

    events = event_log.select_valid_events(
        event_log.parse_lines(event_log.read_lines(strained_spark, str(log_dir)))
    )
    assert rows(events, *POSTING_FIELDS) == rows(odd.records(), *POSTING_FIELDS)
    assert n_first + n_second == odd.records().count()
    assert read_postings(strained_spark, snapshot_dir).count() == n_second
    assert contents_before == {path: path.read_bytes() for path in contents_before}
    event = json.loads(next(iter(contents_before.values())).split(b"\n")[0])
    assert list(event) == ["event_type", "event_time", "posting"]
    assert (event["event_type"], event["event_time"][-6:]) == ("posting_seen", "+00:00")
    assert tuple(event["posting"]) == POSTING_FIELDS


def test_missing_log_reads_as_empty(spark, tmp_path):
    assert (
        event_log.parse_lines(event_log.read_lines(spark, f"{tmp_path}/none")).count()
        == 0
    )
