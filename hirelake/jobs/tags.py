"""Queue unresolved skill tags and merge resolver results into the alias cache."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.sqltext import literal, sql
from hirelake.operators.ranking import first_per_group
from hirelake.schemas import INPUT_TABLES
from hirelake.session import materialize
from hirelake.storage import files
from hirelake.vocabulary.resolvers import Resolver
from hirelake.vocabulary.tags import UNRESOLVED, canonicalize_tags

QUEUE_SCHEMA = "surface string, resolution string, queued_at timestamp"
ATTEMPTS_SCHEMA = """surface string, resolver string, outcome string, skill_id string,
    attempted_at timestamp"""


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read the alias cache, or return an empty DataFrame if it does not exist."""
    return files.read_if_present(spark, cache_path, INPUT_TABLES["alias_cache"])


def read_attempts(spark: SparkSession, output: str) -> DataFrame:
    """Read the history of resolution attempts and their outcomes."""
    return files.read_if_present(spark, f"{output}/tag_attempts", ATTEMPTS_SCHEMA)


def queue_unresolved(tags: DataFrame, output: str) -> None:
    """Append unmatched and stale surface forms to ``tag_queue``, skipping those already queued."""
    path = f"{output}/tag_queue"
    queued = files.read_if_present(tags.sparkSession, path, QUEUE_SCHEMA)
    new_tags = tags.filter(UNRESOLVED).join(queued, "surface", "anti")
    _append(
        new_tags.selectExpr(
            "surface", "resolution", "current_timestamp() AS queued_at"
        ),
        path,
    )


def resolve_unknown(
    details: DataFrame,
    taxonomy: DataFrame,
    cache_path: str,
    resolver: Resolver,
    output: str,
    retry: bool = False,
) -> DataFrame:
    """Queue unresolved surface forms, send them to ``resolver``, and cache the results.

    Each attempt is recorded under ``output``, and a surface form is not resent to the same resolver
    unless ``retry`` is set. Returns the surface forms attempted in this run with their ``outcome``:
    ``resolved`` or ``rejected`` (not a skill), which are cached, or ``invalid`` (unknown skill id)
    or ``failed`` (no response), which are not.
    """
    spark = details.sparkSession
    cache = read_cache(spark, cache_path)
    unresolved = materialize(
        canonicalize_tags(details, taxonomy, cache).filter(UNRESOLVED)
    )
    queue_unresolved(unresolved, output)

    attempted = read_attempts(spark, output).filter(
        f"resolver = {literal(resolver.name)}"
    )
    pending = (
        unresolved
        if retry
        else materialize(unresolved.join(attempted, "surface", "anti"))
    )
    attempts = sql(
        f"""
        SELECT surface, {literal(resolver.name)} AS resolver,
               CASE WHEN answered IS NULL THEN 'failed'
                    WHEN skill_id IS NULL THEN 'rejected'
                    WHEN known THEN 'resolved'
                    ELSE 'invalid' END AS outcome,
               skill_id, current_timestamp() AS attempted_at, n_uses, n_jobs
        FROM (SELECT surface, n_uses, n_jobs FROM $asked)
        LEFT JOIN (SELECT surface, min(skill_id) AS skill_id, true AS answered
                   FROM $answers GROUP BY surface) USING (surface)
        LEFT JOIN (SELECT skill_id, true AS known FROM $taxonomy) USING (skill_id)
        """,
        asked=pending,
        answers=materialize(resolver(pending.select("surface"))),
        taxonomy=taxonomy,
    )
    attempts = materialize(attempts)
    _append(attempts.drop("n_uses", "n_jobs"), f"{output}/tag_attempts")

    # Read from the attempt history to also recover results from runs interrupted before this step.
    recorded_attempts = read_attempts(spark, output).join(unresolved, "surface", "semi")
    _append(_cache_entries(recorded_attempts, taxonomy, cache), cache_path)
    return attempts.drop("resolver", "attempted_at")


def _cache_entries(
    attempts: DataFrame, taxonomy: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return each surface form's latest valid result as an entry newer than any in ``cache``."""
    accepted = sql(
        """
        SELECT * FROM $attempts WHERE outcome = 'rejected'
            OR outcome = 'resolved' AND skill_id IN (SELECT skill_id FROM $taxonomy)
        """,
        attempts=attempts,
        taxonomy=taxonomy,
    )
    return sql(
        """
        SELECT (SELECT coalesce(max(entry_id), 0) + 1 FROM $cache) + monotonically_increasing_id()
                   AS entry_id,
               surface, skill_id,
               greatest(attempted_at, (SELECT max(resolved_at) FROM $cache)) AS resolved_at
        FROM $answers
        """,
        cache=cache,
        answers=first_per_group(accepted, ["surface"], "attempted_at DESC, resolver"),
    )


def _append(df: DataFrame, path: str) -> None:
    """Append to a Parquet table, skipping the write if ``df`` is empty and the table exists."""
    df = materialize(df)
    if not df.isEmpty() or not files.exists(df.sparkSession, path):
        df.write.parquet(path, mode="append")
