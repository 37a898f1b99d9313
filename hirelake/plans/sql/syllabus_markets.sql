-- Each syllabus with every posting of its market, or one row of nulls if that is empty.
SELECT syllabus_id, coalesce(syllabi.target_role, 'data_engineer') AS target_role, posting_id,
    skills,
    [s FOR s IN skills IF NOT coalesce(list_contains(taught, s.skill_id), false)] AS untaught
FROM syllabi
LEFT JOIN (SELECT * FROM refined_postings WHERE len(skills) > 0)
    ON role = coalesce(syllabi.target_role, 'data_engineer')
