SELECT * EXCLUDE (cued_within), list_contains(cued_within, 160) AS in_context FROM posting_mentions
