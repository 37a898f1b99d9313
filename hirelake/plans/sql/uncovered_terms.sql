WITH cut AS (
    SELECT posting_id, regexp_extract_all(
        lower(replace(title || ' ' || jd_text, 'İ', 'i' || chr(775))),
        '[a-z0-9]+|[\x{4e00}-\x{9fff}]+|[^a-z0-9\x{4e00}-\x{9fff}]+') AS runs
    FROM latest_postings
), tokens AS (
    SELECT posting_id, n, run, sum(length(run)) OVER (PARTITION BY posting_id ORDER BY n) AS last,
        regexp_full_match(run, '[a-z0-9]{2,}') AND regexp_matches(run, '[a-z]') AS is_word
    FROM (SELECT posting_id, unnest(runs) AS run, unnest(range(len(runs))) AS n FROM cut)
), terms AS (
    SELECT posting_id, 'word' AS kind, run AS term, last FROM tokens WHERE is_word
    UNION ALL
    SELECT posting_id, 'cjk', run, last FROM tokens
    WHERE regexp_full_match(run, '[\x{4e00}-\x{9fff}]{2,6}')
    UNION ALL
    SELECT posting_id, 'pair', lag(run, 2) OVER text || ' ' || run, last FROM tokens
    WINDOW text AS (PARTITION BY posting_id ORDER BY n)
    QUALIFY is_word AND lag(run) OVER text = ' ' AND lag(is_word, 2) OVER text
)
SELECT kind, term, count(DISTINCT posting_id) AS n_postings,
    row_number() OVER (PARTITION BY kind ORDER BY n_postings DESC, term)::INT AS term_rank
FROM terms ANTI JOIN skill_mentions mention
    ON mention.posting_id = terms.posting_id AND start_pos < last AND end_pos > last - length(term)
GROUP BY kind, term
HAVING n_postings >= 5 AND n_postings * 5 <= (SELECT count(*) FROM latest_postings)
