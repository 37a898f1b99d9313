"""Validate raw postings. Invalid records are quarantined and never fail a job."""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import literals
from hirelake.functions.times import iso_date, iso_timestamp
from hirelake.schemas import POSTING_FIELDS, SOURCES, TEXT_FIELDS

POSTING_ID = "concat(source, ':', source_job_id)"


def with_status(records: DataFrame) -> DataFrame:
    """Add ``status``: ``valid``, or the first validation rule that the record fails.

    Records parsed from JSON have a string ``fetched_at``, which must also be parseable, and a
    ``corrupt`` flag set by the reader.
    """
    dtypes = dict(records.dtypes)
    checks = {
        "bad_source": f"source IS NULL OR source NOT IN ({literals(SOURCES)})",
        "missing_id": "source_job_id IS NULL",
        "bad_date": f"posted_date IS NOT NULL AND {iso_date('posted_date')} IS NULL",
    }
    if "corrupt" in dtypes:
        checks = {"corrupt": "corrupt"} | checks
    if dtypes["fetched_at"] == "string":
        checks["bad_time"] = (
            f"fetched_at IS NOT NULL AND {iso_timestamp('fetched_at')} IS NULL"
        )
    cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for status, condition in checks.items()
    )
    return records.selectExpr("*", f"CASE {cases} ELSE 'valid' END AS status")


def select_valid_records(checked_df: DataFrame, *extras: str) -> DataFrame:
    """Return valid records with ``extras``, ``posting_id`` and typed fields; null text becomes ""."""
    fields = {name: name for name in POSTING_FIELDS}
    fields |= {name: f"coalesce({name}, '')" for name in TEXT_FIELDS}
    fields["posted_date"] = "try_cast(posted_date AS date)"
    if dict(checked_df.dtypes)["fetched_at"] == "string":
        fields["fetched_at"] = iso_timestamp("fetched_at")
    select_exprs = (f"{expr} AS {name}" for name, expr in fields.items())
    valid_df = checked_df.filter("status = 'valid'")
    return valid_df.selectExpr(*extras, f"{POSTING_ID} AS posting_id", *select_exprs)


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with ``status`` as the rejection reason."""
    return checked_df.filter("status <> 'valid'").drop("corrupt")


def missing_text_count_expr() -> str:
    """Build a SQL expression that counts a record's null text fields."""
    return " + ".join(f"int({name} IS NULL)" for name in TEXT_FIELDS)
