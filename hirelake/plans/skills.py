"""Queries on skill demand and how well training programs cover it."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import (
    bundles,
    course_fit,
    curriculum,
    demand,
    marts,
    sketches,
    trends,
)
from hirelake.operators.matching import with_skills
from hirelake.plans.corpus import Corpus


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 skills by demand for each role."""
    return demand.top_skills(_compute_skill_demand(spark, folder))


def top_skills_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each role's top ten foundational and top five AI-era skills."""
    return demand.top_skills_mixed(_compute_skill_demand(spark, folder))


def facet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand by role and skill facet."""
    corpus = Corpus(spark, folder)
    return demand.facet_demand(corpus.refined(), corpus.table("skill_facets"))


def role_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skill overlap between each pair of roles."""
    return demand.role_vocabulary_overlap(_compute_skill_demand(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the co-occurrence of AI-era and foundational skills per role."""
    return bundles.skill_cooccurrence(Corpus(spark, folder).refined())


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of AI-era and foundational skills in each role."""
    return bundles.skill_bundles(Corpus(spark, folder).refined())


def skill_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly demand by role and skill."""
    return trends.skill_trend(Corpus(spark, folder).refined_snapshots())


def emerging_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five skills per role by demand growth over the last three months."""
    return trends.emerging_skills(Corpus(spark, folder).refined_snapshots())


def approx_skill_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct posting and employer counts per skill, by month and overall."""
    corpus = Corpus(spark, folder)
    return sketches.approx_skill_reach(
        with_skills(corpus.spread_records(), corpus.skill_rules())
    )


def curriculum_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each syllabus with its target role's top skills."""
    syllabi = Corpus(spark, folder).table("syllabi")
    return curriculum.curriculum_gap(top_skills_mixed(spark, folder), syllabi)


def curriculum_gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each syllabus's coverage of the top skills and its top missing AI-era skill."""
    syllabi = Corpus(spark, folder).table("syllabi")
    return curriculum.curriculum_gap_summary(top_skills_mixed(spark, folder), syllabi)


def syllabus_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Map syllabus entries to the skill dictionary, retaining unmatched IDs and topics."""
    corpus = Corpus(spark, folder)
    syllabi = corpus.table("syllabi")
    return curriculum.syllabus_topics(syllabi, corpus.taxonomy(), corpus.skill_rules())


def syllabus_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the postings in each syllabus's target role that the syllabus fully covers."""
    corpus = Corpus(spark, folder)
    return course_fit.syllabus_coverage(corpus.refined(), corpus.table("syllabi"))


def curriculum_next_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the five skills that would most increase each syllabus's posting coverage."""
    corpus = Corpus(spark, folder)
    return course_fit.curriculum_next_skills(corpus.refined(), corpus.table("syllabi"))


def _compute_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    return marts.role_skill_demand(Corpus(spark, folder).refined())
