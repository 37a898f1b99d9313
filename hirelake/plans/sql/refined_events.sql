WITH subjects AS (SELECT line_id AS id, * FROM read_event_log WHERE status = 'valid'),
    spellings AS (SELECT * FROM skill_aliases)
SELECT * FROM (
    -- include refined_subjects
)
