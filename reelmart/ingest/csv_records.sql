-- Every record of every file with its fields.
-- A separator counts where the quotes before it are even.
WITH pieces AS (
    SELECT file_id, feed, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(ltrim(csv_text, chr(65279)), '\r?\n|[",\r]|[^",\r\n]+')
            AS pieces
        FROM raw_files
    )
),
quoted AS (
    SELECT *, count_if(piece = '"') OVER (PARTITION BY file_id ORDER BY place) % 2 = 0 AS outside,
           outside AND piece LIKE '%' || chr(10) AS ends_line,
           outside AND piece = ',' AS ends_field
    FROM pieces
),
numbered AS (
    SELECT *, count_if(ends_line) OVER so_far AS line, count_if(ends_field) OVER so_far AS field
    FROM quoted
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
),
fields AS (
    SELECT file_id, feed, line, field,
           string_agg(piece, '' ORDER BY place) FILTER (NOT ends_field AND NOT ends_line) AS raw
    FROM numbered
    GROUP BY ALL
)
SELECT file_id, feed,
       list(nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') ORDER BY field)
           AS fields
FROM fields
GROUP BY file_id, feed, line
HAVING count(*) > 1 OR count(raw) > 0
QUALIFY line > min(line) OVER (PARTITION BY file_id)
