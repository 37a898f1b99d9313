"""Common input datasets for queries."""

from pyspark.sql import DataFrame

from hirelake.collection.runs import StoredResponses
from hirelake.functions.salary import parse_salary
from hirelake.operators import dedup, normalize, validation
from hirelake.operators.taxonomy import Rules
from hirelake.session import spread, run_concurrently
from hirelake.sources import event_log
from hirelake.sources.dictionary import Dictionary
from hirelake.storage.lake import open_lake


class Corpus(Dictionary):
    """Reader for a folder of input tables: postings, stored responses and the skill dictionary.

    If the folder contains a published lake, enriched postings are read from it, not recomputed.
    """

    @property
    def log(self) -> str:
        """The path of the event log."""
        return f"{self.folder}/posting_log.parquet"

    def log_lines(self) -> DataFrame:
        """Read the raw lines of the event log."""
        return event_log.read_lines(self.spark, self.log)

    def log_events(self) -> DataFrame:
        """Parse the event log and return its valid events."""
        return event_log.select_valid_events(
            event_log.parse_lines(spread(self.log_lines()))
        )

    def job_pages(self) -> DataFrame:
        """Return the stored job pages, partitioned for parallel parsing."""
        return spread(self.table("job_pages"))

    def responses(self) -> StoredResponses:
        """Return the responses stored by the crawler."""
        searches = self.table("search_responses")
        details = self.table("detail_responses")
        return StoredResponses(
            searches, details, self.job_pages(), self.table("url_lists")
        )

    def records(self) -> DataFrame:
        """Return all valid records without repartitioning, for callers that shuffle first."""
        return _get_valid_records(self.table("raw_postings"))

    def spread_records(self) -> DataFrame:
        """Return all valid records, partitioned for parallel enrichment."""
        return _get_valid_records(spread(self.table("raw_postings")))

    def postings(self) -> DataFrame:
        """Return the latest valid record for each posting."""
        return dedup.latest_postings(self.records())

    def postings_and_rules(self) -> tuple[DataFrame, Rules]:
        """Build the ``postings`` plan and load ``rules`` concurrently."""
        postings, rules = run_concurrently(self.spark, self.postings, self.rules)
        return postings, rules

    def refined(self) -> DataFrame:
        """Return postings enriched with skills, role, salary and seniority."""
        published = self._published()
        return (
            normalize.enrich_postings(*self.postings_and_rules())
            if published is None
            else published
        )

    def with_salaries(self) -> DataFrame:
        """Return postings with parsed salaries, for reports that do not need the dictionary."""
        if (published := self._published()) is not None:
            return published
        return self.postings().selectExpr(
            "*", f"{parse_salary('salary_raw')} AS salary"
        )

    def refined_snapshots(self) -> DataFrame:
        """Return an enriched snapshot of each posting for every month in which it was fetched."""
        records, rules = run_concurrently(self.spark, self.records, self.rules)
        return normalize.enrich_postings(dedup.monthly_snapshots(records), rules)

    def _published(self) -> DataFrame | None:
        lake = open_lake(self.spark, self.folder)
        return lake.read("postings") if lake.tables.exist() else None


def _get_valid_records(records: DataFrame) -> DataFrame:
    return validation.select_valid_records(validation.with_status(records), "record_id")
