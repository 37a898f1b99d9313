SELECT * FROM (VALUES
    (1, 'data_engineer', 'Data Engineer'), (2, 'data_analyst', 'Data Analyst'),
    (3, 'data_scientist', 'Data Scientist'), (4, 'ml_engineer', 'ML Engineer'),
    (5, 'algorithm_engineer', 'Algorithm Engineer'), (6, 'ai_engineer', 'AI Engineer'),
    (7, 'backend', 'Backend Control')
) roles(role_order, role, role_label)
