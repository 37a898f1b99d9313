-- An expression: encoded with its entities decoded once.
array_to_string([
    CASE
        WHEN regexp_full_match(part, '&#\d+;') THEN chr(part[3:-2]::INT)
        WHEN regexp_full_match(part, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || part[4:-2])::INT)
        ELSE coalesce(
            MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[part],
            part)
    END
    FOR part IN regexp_extract_all(encoded, '&#?\w+;|&|[^&]+')
], '')
