"""Process the event log in micro-batches with exactly-once semantics.

Events can arrive months late and must still be counted, so a watermark could never evict state.
Jobs therefore keep state in Parquet tables instead of Spark's state store. Batch N writes under its
own batch ID and depends only on state from earlier batches, which makes replays idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.session import spread, run_concurrently
from hirelake.sources import event_log
from hirelake.streaming.tables import BatchTable

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LogStream:
    """Source, output and checkpoint settings for a stream. Each job needs its own directories.

    Attributes:
        log: path to the event log.
        output: directory for the job's tables.
        progress: checkpoint directory. Must be kept in sync with ``output``.
        interval: trigger interval, such as "1 minute". If unset, the job stops after processing
            all available data.
        batch_bytes: approximate number of log bytes to read per micro-batch.
    """

    spark: SparkSession
    log: str
    output: str
    progress: str
    interval: str | None = None
    batch_bytes: int = 64 * 2**30

    @property
    def quarantine(self) -> BatchTable:
        """The table of invalid lines, with their raw text and rejection reason."""
        schema = "line_id bigint, appended_at timestamp, line string, status string"
        return BatchTable(f"{self.output}/quarantine/lines", schema)

    def start(self, handler: BatchHandler) -> StreamingQuery:
        """Quarantine each batch's invalid lines and pass its valid events and ID to ``handler``."""

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            self.quarantine.expect_next(lines.sparkSession, batch_id)
            parsed = event_log.parse_lines(
                spread(event_log.assign_line_ids(lines, batch_id))
            ).persist()
            try:
                run_concurrently(
                    lines.sparkSession,
                    lambda: handler(event_log.select_valid_events(parsed), batch_id),
                    lambda: self.quarantine.write(
                        event_log.select_invalid_lines(parsed), batch_id
                    ),
                )
            finally:
                parsed.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        lines = event_log.stream_lines(self.spark, self.log, self.batch_bytes)
        writer = lines.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.progress).start()
