SELECT make_timestamp(epoch_us(appended_at))::DATE AS log_date, status, count(*) AS n_lines,
    count(*) FILTER (appended_at > event_time + INTERVAL 24 HOUR) AS n_late
FROM read_event_log JOIN posting_log USING (line_id)
GROUP BY ALL
