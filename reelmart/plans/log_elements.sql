-- Every element below the root of a well-formed document, with its path and leading text.
-- uses: log_documents
WITH RECURSIVE starts AS (SELECT * FROM log_documents WHERE kind IN ('open', 'empty')),
children AS (
    SELECT child.document, child.place, child.tag, parent.place AS parent
    FROM starts AS child
    ASOF JOIN starts AS parent
        ON child.document = parent.document AND child.depth = parent.depth + 1
        AND child.place > parent.place
),
paths AS (
    SELECT document, place, NULL::VARCHAR AS path FROM starts WHERE depth = 1
    UNION ALL
    SELECT children.document, children.place, concat_ws('/', path, tag)
    FROM children JOIN paths ON children.document = paths.document AND parent = paths.place
),
first_children AS (SELECT document, parent AS place, min(place) AS first_child
    FROM children GROUP BY 1, 2),
texts AS (
    SELECT pieces.document, element AS place, string_agg(
        CASE WHEN kind = 'cdata' THEN piece[10:-4]
             ELSE array_to_string(list_transform(
                 regexp_extract_all(piece, '&[^;]+;|[^&]+'),
                 lambda part: CASE
                     WHEN part LIKE '&#x%' THEN chr(('0' || part[3:-2])::INTEGER)
                     WHEN part LIKE '&#%' THEN chr(part[3:-2]::INTEGER)
                     WHEN part = '&amp;' THEN '&' WHEN part = '&lt;' THEN '<'
                     WHEN part = '&gt;' THEN '>' WHEN part = '&quot;' THEN '"'
                     WHEN part = '&apos;' THEN '''' ELSE part END
             ), '') END,
        '' ORDER BY pieces.place
    ) AS text
    FROM log_documents AS pieces
    LEFT JOIN first_children
        ON pieces.document = first_children.document AND element = first_children.place
    WHERE kind IN ('text', 'cdata') AND (first_child IS NULL OR pieces.place < first_child)
    GROUP BY 1, 2
)
SELECT document, place, path, nullif(text, '') AS text, first_child IS NOT NULL AS has_children
FROM paths LEFT JOIN texts USING (document, place) LEFT JOIN first_children USING (document, place)
WHERE path IS NOT NULL
