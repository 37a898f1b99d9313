"""Queries on job market size, composition and trends."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import history, market, marts, trends
from hirelake.operators import normalize, reposts
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path, spread
from hirelake.sources import event_log
from hirelake.storage import files


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings per board and overall, with the share that has a usable salary."""
    postings = Corpus(spark, folder).with_salaries()
    return market.source_coverage(postings.select("source", "salary.salary_known"))


def cluster_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare AI penetration in the pooled data and AI roles with the backend control group."""
    return market.cluster_penetration(
        marts.role_ai_penetration(Corpus(spark, folder).refined())
    )


def employer_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize demand by employer: share of postings, AI share and salary."""
    return market.employer_demand(Corpus(spark, folder).refined())


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each posting with its reposts and cross-board duplicates."""
    return reposts.repost_groups(
        Corpus(spark, folder).postings().selectExpr(*reposts.LINK_COLUMNS)
    )


def dedup_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how duplicate fetches and reposts bias role counts, AI share and median salary."""
    corpus = Corpus(spark, folder)
    return market.dedup_impact(
        normalize.enrich_postings(corpus.spread_records(), corpus.rules())
    )


def sighting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each posting was first and last seen in the event log, with counts and gaps."""
    lines = spread(Corpus(spark, folder).log_lines())
    return history.sighting_history(
        event_log.select_valid_events(event_log.parse_lines(lines))
    )


def posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write each posting's version history, including skills added and removed."""
    corpus = Corpus(spark, folder)
    versions = history.posting_versions(corpus.spread_records(), corpus.rules())
    return files.write_parquet(
        versions, make_unique_path(spark, "history"), "posting_versions"
    )


def penetration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly AI share for each role."""
    return trends.penetration_trend(Corpus(spark, folder).refined_snapshots())
