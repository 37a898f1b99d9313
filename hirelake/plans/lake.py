"""Queries that write and incrementally update the lake and the event log."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.collection import board104
from hirelake.collection.runs import BOARDS, StoredResponses
from hirelake.functions.sqltext import sql
from hirelake.jobs import cycle, intake, merge, refresh, tags
from hirelake.operators.normalize import FACETS_PRESENT, SKILL_IDS
from hirelake.operators.validation import POSTING_ID
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path, materialize
from hirelake.sources import event_log
from hirelake.sources.posting_files import read_postings
from hirelake.sources.tables import read_table
from hirelake.storage.lake import export_csv, open_lake
from hirelake.storage.marts import MartStore
from hirelake.storage.partitioned import KeyedTables
from hirelake.vocabulary.resolvers import replay_resolver
from hirelake.vocabulary.tags import get_latest_answers


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the canonical nested table and return its main fields."""
    postings = _create_lake(Corpus(spark, folder)).read("postings")
    return postings.selectExpr(
        "posting_id",
        "source",
        "title",
        "company",
        "posted_date",
        "role",
        "in_cluster",
        SKILL_IDS,
        "size(skills) AS skill_count",
        FACETS_PRESENT,
        "ai_inflected",
        "salary.salary_known",
        "salary.salary_period",
        "salary.monthly_point",
        "seniority_years",
    )


def lake_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the flattened postings table as Parquet and CSV."""
    return _publish_layout(Corpus(spark, folder), "normalized_postings")


def lake_posting_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bridge table (one row per posting and skill) as Parquet and CSV."""
    return _publish_layout(Corpus(spark, folder), "posting_skills")


def lake_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lake, upsert the event log into it, and return each posting's merge action."""
    corpus = Corpus(spark, folder)
    output = make_unique_path(spark, "upsert")
    lake = open_lake(spark, output)
    rules = corpus.rules()
    refresh.build_lake(corpus.table("raw_postings"), rules, lake, output)
    actions = merge.merge_log(corpus.log_lines(), rules, output)
    merged = lake.read("postings").join(actions, "posting_id", "left")
    return merged.selectExpr(
        "posting_id",
        "coalesce(action, 'kept') AS action",
        "fetched_at",
        "title",
        "role",
        SKILL_IDS,
        "ai_inflected",
        "salary.monthly_point",
    )


def taxonomy_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lake, backfill cached aliases as synonyms, and return the changed postings."""
    corpus = Corpus(spark, folder)
    output = make_unique_path(spark, "backfill")
    lake = open_lake(spark, output)
    refresh.build_lake(corpus.table("raw_postings"), corpus.rules(), lake, output)
    return merge.backfill_synonyms(
        [corpus.records()], corpus, corpus.table("alias_cache"), output
    )


def resolve_and_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run dictionary maintenance on a new lake and an empty cache.

    Resolver responses are replayed from ``alias_cache``. Returns each surface form sent to the
    resolver, with the number of postings that have its skill before and after the backfill.
    """
    corpus = Corpus(spark, folder)
    output = make_unique_path(spark, "upkeep")
    lake = open_lake(spark, output)
    cache_path = f"{output}/alias_cache.parquet"
    refresh.build_lake(corpus.table("raw_postings"), corpus.rules(), lake, output)
    counts_before = materialize(lake.read("posting_skills").groupBy("skill_id").count())

    details = board104.parse_details(corpus.table("detail_responses"))
    text_dfs = [corpus.records()]
    resolver = replay_resolver(corpus.table("alias_cache"))
    result = cycle.maintain_dictionary(
        details, text_dfs, corpus, cache_path, resolver, output
    )
    return sql(
        """
        SELECT surface, n_uses, outcome, coalesce(in_cache, false) AS in_cache, skill_id,
               IF(skill_id IS NULL, NULL, coalesce(earlier.count, 0)) AS n_before,
               IF(skill_id IS NULL, NULL, coalesce(later.count, 0)) AS n_after
        FROM $asked
        LEFT JOIN (SELECT *, true AS in_cache FROM $cached) USING (surface)
        LEFT JOIN $before earlier USING (skill_id)
        LEFT JOIN $after later USING (skill_id)
        """,
        asked=result.asked.drop("skill_id"),
        cached=get_latest_answers(tags.read_cache(spark, cache_path)),
        before=counts_before,
        after=lake.read("posting_skills").groupBy("skill_id").count(),
    )


def scheduled_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh before and after adding the latest collection run, and return the lake's postings."""
    corpus = Corpus(spark, folder)
    output = make_unique_path(spark, "cycles")
    responses = corpus.responses()
    rules = corpus.rules()
    log = f"{output}/log"
    latest_run_id = (
        responses.board_runs(BOARDS).selectExpr("coalesce(max(run_id), 0)").first()[0]
    )
    prior_responses = StoredResponses(
        *(df.filter(f"run_id < {latest_run_id}") for df in responses)
    )
    for available_responses in (prior_responses, responses):
        cycle.run_cycle(available_responses, rules, log, output)
    return sql(
        f"""
        SELECT posting_id, n_events, fetched_at, title, role, {SKILL_IDS}, ai_inflected,
               salary.monthly_point, role_postings
        FROM $postings
        JOIN (SELECT posting_id, count(*) AS n_events FROM $events GROUP BY 1) USING (posting_id)
        JOIN $roles USING (role)
        """,
        postings=open_lake(spark, output).read("postings"),
        events=event_log.select_valid_events(
            event_log.parse_lines(event_log.read_lines(spark, log))
        ),
        roles=MartStore(spark, output)
        .read("role_ai_penetration")
        .selectExpr("role", "n_postings AS role_postings")
        .hint("broadcast"),
    )


def append_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append board 104's records, then the rest, and reconcile the log and snapshot per posting."""
    output = make_unique_path(spark, "event-log")
    log = f"{output}/log"
    snapshot = f"{output}/snapshot"
    records = read_table(spark, folder, "raw_postings")
    for source_filter in ("source = '104'", "source <> '104'"):
        intake.log_postings(records.filter(source_filter), log, snapshot)
    return sql(
        f"""
        SELECT posting_id, count_if(logged) AS n_events, count_if(NOT logged) AS n_snapshot,
               max(fetched_at) AS last_fetched_at, sum(length(jd_text)) AS jd_chars
        FROM (SELECT posting_id, true AS logged, fetched_at, jd_text FROM $events
              UNION ALL SELECT {POSTING_ID}, false, NULL, NULL FROM $snapshot)
        GROUP BY posting_id
        """,
        events=event_log.select_valid_events(
            event_log.parse_lines(event_log.read_lines(spark, log))
        ),
        snapshot=read_postings(spark, snapshot, "lines"),
    )


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the event log and return each non-blank line's status and, if valid, its posting."""
    lines = Corpus(spark, folder).log_lines()
    events, invalid = intake.replay_log(lines, make_unique_path(spark, "replay"))
    valid = events.selectExpr(
        "line_id", "'valid' AS status", "* EXCEPT (line_id, appended_at, source_job_id)"
    )
    return valid.unionByName(
        invalid.select("line_id", "status"), allowMissingColumns=True
    )


def _create_lake(corpus: Corpus, *layouts: str) -> KeyedTables:
    output = make_unique_path(corpus.spark, "lake")
    lake = open_lake(corpus.spark, output, layouts)
    refresh.build_lake(corpus.table("raw_postings"), corpus.rules(), lake, output)
    return lake


def _publish_layout(corpus: Corpus, layout: str) -> DataFrame:
    lake = _create_lake(corpus, layout)
    export_csv(lake, layout)
    return lake.read(layout)
