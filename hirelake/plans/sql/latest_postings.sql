SELECT *, count(*) OVER (PARTITION BY posting_id) AS n_records
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY posting_id
                           ORDER BY fetched_at DESC NULLS LAST, record_id DESC) = 1
