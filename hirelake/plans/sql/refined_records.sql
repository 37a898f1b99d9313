WITH subjects AS (SELECT record_id AS id, * FROM valid_records),
    spellings AS (SELECT * FROM skill_aliases)
SELECT *, date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month FROM (
    -- include refined_subjects
)
