-- When the log arrives in one batch, the event that is passed on is the one with the least line_id.
SELECT posting_id, make_timestamp(epoch_us(event_time))::DATE AS seen_date, source,
    min(line_id) AS line_id
FROM read_event_log WHERE status = 'valid' GROUP BY ALL
