"""Queries for each stage of transforming raw records into enriched postings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions import roles, salary, seniority
from hirelake.jobs import intake
from hirelake.operators import classification, dedup, taxonomy
from hirelake.operators.matching import with_skills
from hirelake.operators.normalize import FACETS_PRESENT, SKILL_IDS
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path
from hirelake.sources.tables import read_table
from hirelake.vocabulary import coverage


def validate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw records, quarantine invalid ones, and return each record's status."""
    records = read_table(spark, folder, "raw_postings")
    valid, invalid = intake.validate_records(
        records, make_unique_path(spark, "validate")
    )
    valid_status = valid.selectExpr(
        "record_id", "'valid' AS status", "posting_id", "posted_date", "n_defaulted"
    )
    return valid_status.unionByName(
        invalid.select("record_id", "status"), allowMissingColumns=True
    )


def latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid record and the record count for each posting."""
    return dedup.latest_with_counts(
        Corpus(spark, folder).records().drop("source_job_id")
    )


def load_skill_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Load the skill dictionary with facet defaults applied and aliases cleaned."""
    skills = Corpus(spark, folder).taxonomy()
    return skills.selectExpr(
        "* EXCEPT (aliases)",
        "array_join(aliases, '|') AS aliases",
        "size(aliases) AS n_aliases",
    )


def load_role_prototypes(spark: SparkSession, folder: str) -> DataFrame:
    """Load each role's weighted skills and title keywords."""
    corpus = Corpus(spark, folder)
    return taxonomy.prototype_terms(corpus.prototypes(), corpus.table("skill_defs"))


def skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each alias match in a posting, its position and whether a requirement cue is near."""
    corpus = Corpus(spark, folder)
    return coverage.skill_mentions(corpus.postings(), corpus.skill_rules())


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each posting's canonical skills, facets and AI flag."""
    corpus = Corpus(spark, folder)
    return with_skills(corpus.postings(), corpus.skill_rules()).selectExpr(
        "posting_id",
        SKILL_IDS,
        "size(skills) AS skill_count",
        FACETS_PRESENT,
        "ai_inflected",
    )


def role_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each posting against every role prototype and include the supporting evidence."""
    postings, rules = Corpus(spark, folder).postings_and_rules()
    return classification.role_scores(with_skills(postings, rules), rules)


def classify_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's role and highest-scoring prototype."""
    postings, rules = Corpus(spark, folder).postings_and_rules()
    return classification.with_best_prototype(
        with_skills(postings, rules), rules
    ).selectExpr(
        "posting_id",
        "role",
        f"{roles.in_cluster('role')} AS in_cluster",
        "best_prototype",
        "best_score",
    )


def parse_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the salary of every raw record, valid or not, into monthly amounts."""
    records = read_table(spark, folder, "raw_postings")
    parsed = records.selectExpr(
        "record_id", f"{salary.parse_salary('salary_raw')} AS salary"
    )
    return parsed.selectExpr("record_id", "salary.* EXCEPT (raw)")


def parse_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the required experience of every raw record, valid or not, into years and a band."""
    return read_table(spark, folder, "raw_postings").selectExpr(
        "record_id",
        f"{seniority.seniority_years('seniority_raw')} AS seniority_years",
        f"{seniority.seniority_band('seniority_years')} AS seniority_band",
    )
