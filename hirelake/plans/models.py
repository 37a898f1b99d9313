"""Queries that train models on postings and evaluate the rules against manual labels."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.learning import clusters, labels, prototypes, role_model, salary_model
from hirelake.operators.normalize import enrich_postings
from hirelake.plans.corpus import Corpus
from hirelake.session import make_unique_path, materialize
from hirelake.storage import files


def impute_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every posting's monthly salary with a model trained on disclosed salaries."""
    return salary_model.impute_salaries(Corpus(spark, folder).refined())


def role_rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall of the rule-based classifier on the labelled postings."""
    corpus = Corpus(spark, folder)
    postings, rules = corpus.postings_and_rules()
    labelled = labels.with_label(postings, corpus.table("role_labels"))
    return labels.role_rule_accuracy(
        enrich_postings(labelled.filter("label_role IS NOT NULL"), rules)
    )


def learn_role_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a role classifier on labelled postings, save it, and predict every posting's role."""
    corpus = Corpus(spark, folder)
    labelled = labels.with_label(corpus.refined(), corpus.table("role_labels"))
    examples = role_model.with_features(labelled).selectExpr(
        "posting_id", "role AS rule_role", "label_role", "features"
    )
    examples = materialize(examples)
    output = make_unique_path(spark, "role-model")
    model = files.write_parquet(role_model.train(examples), output, "role_model")
    return role_model.predict(model, examples)


def refine_role_prototypes(spark: SparkSession, folder: str) -> DataFrame:
    """Write data-driven role prototypes and return each posting's final role assignment."""
    postings, rules = Corpus(spark, folder).postings_and_rules()
    assignments, weights = prototypes.refine_prototypes(
        enrich_postings(postings, rules), rules
    )
    files.write_parquet(
        weights, make_unique_path(spark, "prototypes"), "refined_prototypes"
    )
    return assignments


def discover_skill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profiles of twelve skill clusters and return each posting's cluster assignment."""
    postings, rules = Corpus(spark, folder).postings_and_rules()
    assignments, profiles = clusters.discover_clusters(
        enrich_postings(postings, rules), rules
    )
    files.write_parquet(
        profiles, make_unique_path(spark, "clusters"), "cluster_profiles"
    )
    return assignments
