-- Every occurrence of spellings (skill_id, alias) in subjects (id, title, jd_text).
WITH texts AS (
    SELECT id, lower(replace(title || ' ' || jd_text, 'İ', 'i' || chr(775))) AS text FROM subjects
), pieces AS (
    SELECT id, text, skill_id, alias, [length(p) FOR p IN string_split(text, alias)] AS sizes
    FROM texts JOIN spellings ON contains(text, alias)
), found AS (
    SELECT id, text, skill_id, alias,
        (list_sum(sizes[1:n]) + (n - 1) * length(alias))::INT AS start_pos,
        (start_pos + length(alias))::INT AS end_pos
    FROM (SELECT *, unnest(range(1, len(sizes))) AS n FROM pieces)
)
SELECT id, skill_id, alias, start_pos, end_pos,
    [width FOR width IN [40, 160, 320] IF regexp_matches(
        text[greatest(start_pos - width, 0) + 1:end_pos + width],
        '需求|條件|技能|熟悉|精通|經驗|requirements|skills|required|experience|familiar'
    )] AS cued_within
FROM found
WHERE regexp_matches(alias, '[\x{4e00}-\x{9fff}]')
    OR NOT regexp_matches(text[start_pos] || text[end_pos + 1], '[a-z0-9]')
