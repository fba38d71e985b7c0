-- Every distinct well-formed document, one row per tag or text, with the elements open after it.
-- Covers the XML that the collectors send: no DTDs and no namespaces.
WITH pieces AS (
    SELECT log, regexp_extract_all(
        regexp_replace(log, '(?s)^<\?xml.*?\?>|<!--.*?-->', '', 'g'),
        '(?s)<!\[CDATA\[.*?\]\]>|<[^<>]*>|[^<]+|<'
    ) AS pieces
    FROM (SELECT DISTINCT log FROM log_reviews)
),
classified AS (
    SELECT document, place, piece, regexp_extract(piece, '^</?([\w.-]+)', 1) AS tag,
           CASE WHEN piece LIKE '<![CDATA[%]]>' THEN 'cdata'
                WHEN regexp_full_match(piece, '</[\w.-]+\s*>') THEN 'close'
                WHEN regexp_full_match(piece, '<[A-Za-z_][\w.-]*(\s+[\w.-]+="[^"]*")*\s*/?>')
                    THEN if(piece LIKE '%/>', 'empty', 'open')
                WHEN regexp_full_match(piece,
                    '([^<&]|&(amp|lt|gt|quot|apos|#\d+|#x[[:xdigit:]]+);)+')
                    THEN 'text'
                ELSE 'broken' END AS kind
    FROM (
        SELECT md5(log) AS document, unnest(pieces) AS piece, generate_subscripts(pieces, 1)
            AS place
        FROM pieces
    )
),
nested AS (
    SELECT *, sum((kind = 'open')::INTEGER - (kind = 'close')::INTEGER)
                  OVER (PARTITION BY document ORDER BY place)
              + (kind IN ('close', 'empty'))::INTEGER AS depth
    FROM classified
),
owned AS (
    SELECT *,
           max(if(kind IN ('open', 'empty'), place, NULL)) OVER same_depth AS element,
           arg_max(tag, if(kind IN ('open', 'empty'), place, NULL)) OVER same_depth AS element_tag
    FROM nested
    WINDOW same_depth AS (PARTITION BY document, depth ORDER BY place)
)
SELECT * FROM owned
WINDOW whole AS (PARTITION BY document)
QUALIFY count_if(kind = 'open') OVER whole = count_if(kind = 'close') OVER whole
    AND count_if(kind IN ('open', 'empty') AND depth = 1) OVER whole = 1
    AND NOT bool_or(
        kind = 'broken'
        OR (kind = 'close' AND tag IS DISTINCT FROM element_tag)
        OR (depth < 1 AND NOT regexp_full_match(piece, '\s+'))
    ) OVER whole
