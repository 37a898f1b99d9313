"""Queries that run each streaming job over all available log events and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics.premium import premium_comparison
from hirelake.functions.sqltext import sql
from hirelake.functions.times import utc_date
from hirelake.operators.normalize import SKILL_IDS
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path
from hirelake.storage.marts import MartStore
from hirelake.streaming import landing, marts, sightings
from hirelake.streaming.runner import LogStream

_DAY_MICROS = 86_400 * 10**6


def stream_land_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid events, quarantine invalid lines, and count both by day and status.

    Also counts events that arrived more than one day late.
    """
    stream = _create_stream(Corpus(spark, folder))
    landing.land_events(stream).awaitTermination()
    return sql(
        f"""
        SELECT {utc_date("appended_at")} AS log_date, status, count(*) AS n_lines,
               count_if(unix_micros(appended_at) - unix_micros(event_time) > {_DAY_MICROS})
                   AS n_late
        FROM (SELECT appended_at, 'valid' AS status, event_time FROM $landed
              UNION ALL SELECT appended_at, status, NULL FROM $quarantined)
        GROUP BY ALL
        """,
        landed=landing.raw_events(stream.output).read(spark),
        quarantined=stream.quarantine.read(spark),
    )


def stream_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the posting in each incoming event."""
    corpus = Corpus(spark, folder)
    stream = _create_stream(corpus)
    landing.normalize_events(stream, corpus.rules()).awaitTermination()
    normalized = landing.normalized_events(stream.output).read(spark)
    return normalized.selectExpr(
        "line_id",
        "posting_id",
        "event_time",
        "role",
        SKILL_IDS,
        "ai_inflected",
        "salary.salary_known",
        "salary.monthly_point",
        "seniority_years",
    )


def stream_dedup_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream to one sighting per posting per day."""
    stream = _create_stream(Corpus(spark, folder))
    sightings.dedup_sightings(stream).awaitTermination()
    return sightings.first_sightings(stream.output).read(spark).drop("month", "batch")


def stream_daily_role_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily sighting counts and AI share per role."""
    corpus = Corpus(spark, folder)
    stream = _create_stream(corpus)
    sightings.count_daily_sightings(stream, corpus.rules()).awaitTermination()
    return sightings.daily_role_sightings(spark, stream.output)


def stream_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the penetration and premium marts, and return them joined on role."""
    store = _run_mart_stream(Corpus(spark, folder), marts.SALARY_AGGREGATE)
    premiums = premium_comparison(store.read("ai_premium"))
    role_metrics = store.read("role_ai_penetration").join(premiums, "role", "left")
    return role_metrics.selectExpr(
        "role",
        "n_postings",
        "ai_inflected",
        "ai_inflected_share",
        "coalesce(ai_n, 0) AS ai_n",
        "coalesce(non_ai_n, 0) AS non_ai_n",
        "ai_median",
        "non_ai_median",
    )


def stream_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the skill demand mart, retracting skills removed from postings."""
    store = _run_mart_stream(Corpus(spark, folder), marts.SKILL_AGGREGATE)
    return store.read("role_skill_demand").drop("role_label")


def _create_stream(corpus: Corpus) -> LogStream:
    output = make_unique_path(corpus.spark, "stream")
    return LogStream(corpus.spark, corpus.log, output, f"{output}/progress")


def _run_mart_stream(corpus: Corpus, tally: marts.IncrementalAggregate) -> MartStore:
    stream = _create_stream(corpus)
    marts.maintain_marts(stream, corpus.rules(), [tally]).awaitTermination()
    return MartStore(corpus.spark, stream.output)
