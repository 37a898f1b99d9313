WITH events AS (
    SELECT posting_id, event_time, make_timestamp(epoch_us(event_time))::DATE AS day,
        nullif(day - lag(day) OVER (PARTITION BY posting_id ORDER BY event_time), 0) AS gap
    FROM read_event_log WHERE status = 'valid'
)
SELECT posting_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) AS n_events,
    count(DISTINCT event_time) AS n_sightings, count(DISTINCT day)::INT AS n_days_seen,
    (max(day) - min(day) + 1)::INT AS days_listed, max(gap)::INT AS longest_gap_days
FROM events GROUP BY posting_id
