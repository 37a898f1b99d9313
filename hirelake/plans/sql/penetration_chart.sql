SELECT role, role_label, role_order, n_postings, ai_inflected_share * 100 AS share_pct,
    format('{}% (n={})', round_even(share_pct, 0)::INT, n_postings) AS bar_label,
    role = 'data_engineer' AS selected
FROM role_ai_penetration JOIN reported_roles USING (role, role_label)
