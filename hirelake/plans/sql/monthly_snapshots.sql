SELECT * FROM refined_records
WHERE fetched_at IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY posting_id, month ORDER BY fetched_at DESC, record_id DESC) = 1
