"""Audit the rules and find coverage gaps in the skill dictionary."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import rule_audits
from hirelake.collection import board104
from hirelake.jobs import tags as tag_jobs
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path, materialize
from hirelake.storage import files
from hirelake.vocabulary import coverage, phrases, tags
from hirelake.vocabulary.resolvers import Resolver, spelling_resolver


def buzzword_filter_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the context window affects role assignment and AI penetration."""
    return rule_audits.buzzword_filter_impact(
        *Corpus(spark, folder).postings_and_rules()
    )


def title_role_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate title-based roles against skill-based roles."""
    return rule_audits.title_role_mismatch(*Corpus(spark, folder).postings_and_rules())


def role_floor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the classifier's score threshold affects role sizes and AI shares."""
    return rule_audits.role_floor_sweep(*Corpus(spark, folder).postings_and_rules())


def ai_blind_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each role's AI share is an artifact of the role definitions."""
    return rule_audits.ai_blind_penetration(*Corpus(spark, folder).postings_and_rules())


def salary_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Group salary strings by pattern and report how often each is unparsed or misparsed."""
    return rule_audits.salary_format_audit(Corpus(spark, folder).postings())


def alias_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which aliases never match and which are a posting's only match for a skill."""
    corpus = Corpus(spark, folder)
    return coverage.alias_usage(
        corpus.postings(), corpus.taxonomy(), corpus.skill_rules()
    )


def uncovered_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring words and phrases in postings that no alias covers."""
    corpus = Corpus(spark, folder)
    return coverage.uncovered_terms(corpus.postings(), corpus.skill_rules())


def discover_skill_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Discover new skills and synonyms from the contexts in which known skills appear."""
    corpus = Corpus(spark, folder)
    resolver = spelling_resolver(corpus.taxonomy())
    return phrases.discover_skill_phrases(
        corpus.postings(), corpus.skill_rules(), resolver
    )


def canonicalize_skill_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve distinct skill tags against the dictionary and cache, and queue unresolved tags."""
    corpus = Corpus(spark, folder)
    details = board104.parse_details(corpus.table("detail_responses"))
    resolved_df = tags.canonicalize_tags(
        details, corpus.taxonomy(), corpus.table("alias_cache")
    )
    resolved_df = materialize(resolved_df)
    tag_jobs.queue_unresolved(resolved_df, make_unique_path(spark, "tags"))
    return resolved_df


def resolve_unknown_tags(
    spark: SparkSession, folder: str, resolver: Resolver | None = None
) -> DataFrame:
    """Run the resolver on unresolved tags and merge the results into a copy of the cache.

    Pass a ``model_resolver`` to use a language model. The default needs no external service: it
    fuzzy-matches tags to known aliases and fails on any other spelling.
    """
    corpus = Corpus(spark, folder)
    output_dir = make_unique_path(spark, "tags")
    files.write_parquet(corpus.table("alias_cache"), output_dir, "alias_cache.parquet")
    details = board104.parse_details(corpus.table("detail_responses"))
    taxonomy = corpus.taxonomy()
    resolver = resolver or spelling_resolver(taxonomy)
    cache_path = f"{output_dir}/alias_cache.parquet"
    return tag_jobs.resolve_unknown(details, taxonomy, cache_path, resolver, output_dir)
