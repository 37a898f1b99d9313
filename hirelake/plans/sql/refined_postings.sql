SELECT * FROM refined_records SEMI JOIN latest_postings USING (record_id)
