SELECT posting_id, count(*) AS n_events, count(*) FILTER (source <> '104') AS n_snapshot,
    max(fetched_at) AS last_fetched_at, sum(length(jd_text))::BIGINT AS jd_chars
FROM valid_records GROUP BY posting_id
