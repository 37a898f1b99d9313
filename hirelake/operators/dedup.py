"""Deduplicate repeated fetches of a posting, keeping the latest record."""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import listed, sql
from hirelake.functions.times import utc_month
from hirelake.operators.ranking import first_per_group


def latest_postings(records: DataFrame, tiebreaker: str = "record_id") -> DataFrame:
    """Return the latest record for each posting. A null ``fetched_at`` sorts as oldest."""
    return first_per_group(
        records, ["posting_id"], f"fetched_at DESC, {tiebreaker} DESC"
    )


def latest_with_counts(records: DataFrame) -> DataFrame:
    """Return the latest record for each posting, with its record count as ``n_records``."""
    fields = listed(*(name for name in records.columns if name != "posting_id"))
    return sql(
        f"""
        SELECT posting_id, latest.*, n_records
        FROM (SELECT posting_id, count(*) AS n_records,
                     max_by(struct({fields}), struct(fetched_at, record_id)) AS latest
              FROM $records GROUP BY posting_id)
        """,
        records=records,
    )


def monthly_snapshots(records: DataFrame) -> DataFrame:
    """Return each posting's latest record for every UTC ``month`` in which it was fetched."""
    timestamped_df = records.filter("fetched_at IS NOT NULL")
    with_month_df = timestamped_df.selectExpr(
        "*", f"{utc_month('fetched_at')} AS month"
    )
    return first_per_group(
        with_month_df, ["posting_id", "month"], "fetched_at DESC, record_id DESC"
    )
