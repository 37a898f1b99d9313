"""Classify responses as usable, blocked or failed, and deduplicate them by request.

Parsers run on the output of ``filter_usable`` and call ``get_latest_responses`` afterwards, so that
the extracted fields are shuffled instead of the much larger response bodies.
"""

from pyspark.sql import DataFrame

from hirelake.functions.sqltext import literal, sql
from hirelake.functions.strict_json import parse_json_object
from hirelake.operators.ranking import first_per_group
from hirelake.session import materialize

# Key columns that identify a request, by response kind.
REQUEST_KEYS = {
    "search": ("run_id", "source", "keyword_ord"),
    "detail": ("run_id", "job_id"),
    "page": ("run_id", "source", "url"),
}

# Bot challenge markers. Only the start of the body is scanned, as job text may also contain them.
CHALLENGE_MARKERS = ("just a moment", "cloudflare", "cf-mitigated", "cf-chl")
CHALLENGE_SCAN_CHARS = 2000

_MARKER_INITIALS = "".join(marker[0] for marker in CHALLENGE_MARKERS)
_CHALLENGE_PATTERN = literal(
    f"(?i)(?=[{_MARKER_INITIALS}])(?:{'|'.join(CHALLENGE_MARKERS)})"
)


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``blocked``, ``failed`` or ``usable``."""
    verdict = f"""CASE
        WHEN status IN (403, 503) THEN 'blocked'
        WHEN left(body, {CHALLENGE_SCAN_CHARS}) RLIKE {_CHALLENGE_PATTERN}
            THEN IF(status < 400 AND {parse_json_object("body")} IS NOT NULL, 'usable', 'blocked')
        WHEN status < 400 AND body <> '' THEN 'usable'
        ELSE 'failed' END"""
    return responses.selectExpr("*", f"{verdict} AS verdict")


def filter_usable(responses: DataFrame) -> DataFrame:
    """Return the parseable responses, including retries and duplicate rows."""
    return with_verdict(responses).filter("verdict = 'usable'").drop("verdict")


def filter_unusable(responses: DataFrame) -> DataFrame:
    """Return the distinct blocked and failed responses with their verdict."""
    return with_verdict(responses).filter("verdict <> 'usable'").distinct()


def get_latest_responses(usable_responses: DataFrame, kind: str) -> DataFrame:
    """Return the latest of ``usable_responses`` per request, so failed retries never replace it."""
    return first_per_group(
        usable_responses, REQUEST_KEYS[kind], "fetched_at DESC, response_id DESC"
    )


def screening_report(responses: DataFrame, kind: str) -> DataFrame:
    """Return one row per response with its verdict and whether it was selected for its request."""
    classified = materialize(with_verdict(responses).drop("body").distinct())
    return sql(
        f"""
        SELECT '{kind}' AS kind, response_id, judged.run_id, judged.verdict,
               winners.run_id IS NOT NULL AS chosen
        FROM $judged judged LEFT JOIN $winners winners USING (response_id)
        """,
        judged=classified,
        winners=get_latest_responses(classified.filter("verdict = 'usable'"), kind),
    )
