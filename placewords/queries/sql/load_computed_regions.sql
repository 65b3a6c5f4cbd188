WITH lines AS (
    SELECT line_id, string_split(line, ',') AS fields,
        [try_cast(regexp_extract(f, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS double)
            FOR f IN fields[:4]] AS n,
        CASE
            WHEN len(fields) = 1 AND isfinite(n[1]) THEN 'elapsed'
            WHEN len(fields) >= 5 AND isfinite(n[1] + n[2] + n[3] + n[4])
                AND n[1] < n[3] AND n[4] < n[2] THEN 'region'
            ELSE 'bad'
        END AS kind,
        if(kind = 'region', n, NULL) AS corners,
        [trim(piece, ' ') FOR piece IN string_split(array_to_string(fields[5:], ','), ';')
            IF trim(piece, ' ') <> ''] AS pieces
    FROM store_lines
)
SELECT line_id, kind, corners[1] AS tlx, corners[2] AS tly, corners[3] AS brx, corners[4] AS bry,
    if(kind = 'region', len(pieces), NULL) AS n_labels,
    if(kind = 'region', coalesce(array_to_string(pieces, '; '), ''), NULL) AS labels,
    if(kind = 'elapsed', n[1], NULL) AS elapsed_s
FROM lines
