"""Queries on salaries and the premium associated with AI-era skills."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import inference, marts, premium, sketches, trends
from hirelake.plans.corpus import Corpus


def premium_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare AI and non-AI median salaries per role, with the premium and its direction."""
    return premium.premium_comparison(marts.ai_premium(Corpus(spark, folder).refined()))


def premium_vs_control(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cluster role's AI premium with that of the backend control group."""
    return premium.premium_vs_control(Corpus(spark, folder).refined())


def premium_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AI premium by role and seniority band."""
    return premium.premium_by_seniority(Corpus(spark, folder).refined())


def premium_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Track how each role's AI premium converges as monthly data accumulates."""
    return trends.premium_maturity(Corpus(spark, folder).refined_snapshots())


def trimmed_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each role's AI premium is robust to trimming either salary tail."""
    return premium.trimmed_premium(Corpus(spark, folder).refined())


def premium_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each role's AI premium with a bootstrap confidence interval."""
    return inference.premium_confidence(Corpus(spark, folder).refined())


def adjusted_ai_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each role's AI premium, controlling for seniority."""
    return inference.adjusted_ai_premium(Corpus(spark, folder).refined())


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the salary premium associated with individual skills within each role."""
    return premium.skill_salary_premium(Corpus(spark, folder).refined())


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate salary percentiles by role and AI group."""
    return sketches.approx_salary_quantiles(Corpus(spark, folder).refined())
