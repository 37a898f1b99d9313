SELECT response_id, run_id, source, url, coalesce(headings[1], '') AS heading, text,
    len(lines)::INT AS n_lines
FROM page_parts
