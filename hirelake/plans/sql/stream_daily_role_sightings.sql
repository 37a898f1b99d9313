WITH sightings AS (
    SELECT DISTINCT posting_id, event_time, role, ai_inflected,
        epoch(make_timestamp(epoch_us(event_time))::DATE) AS midnight
    FROM refined_events
)
SELECT to_timestamp(midnight) AS window_start, role, to_timestamp(midnight + 86400) AS window_end,
    count(*) AS n_sightings, count(*) FILTER (ai_inflected) AS n_ai_inflected,
    avg(ai_inflected::INT) AS ai_inflected_share
FROM sightings GROUP BY ALL
