WITH subjects AS (SELECT record_id AS id, * FROM latest_postings),
spellings AS (
    SELECT skill_id, alias FROM skill_aliases
    UNION
    SELECT skill_id, folded FROM cached_answers SEMI JOIN resolved_skills USING (skill_id)
    WHERE folded <> ''
), compared AS (
    SELECT posting_id, list_sort([s FOR s IN new.skill_list IF s NOT IN old.skill_list]) AS added,
        old.role AS old_role, new.role AS new_role,
        old.ai_inflected AS old_ai_inflected, new.ai_inflected AS new_ai_inflected
    FROM refined_postings old JOIN (
        -- include refined_subjects
    ) new USING (posting_id)
)
SELECT posting_id, array_to_string(added, ',') AS added_skill_ids, len(added)::INT AS n_added,
    * EXCLUDE (posting_id, added)
FROM compared WHERE len(added) > 0
