SELECT * FROM refined_events
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY event_time DESC, line_id DESC) = 1
