WITH rectangles AS (
    SELECT request_id, tlx, tly, brx, bry FROM common_areas
    UNION ALL SELECT request_id, unnest([tlx, brx]), tly, unnest([tlx, brx]), bry FROM requests
),
bands AS (
    SELECT request_id, y AS top, lead(y) OVER (PARTITION BY request_id ORDER BY y DESC) AS bottom
    FROM (SELECT DISTINCT request_id, unnest([tly, bry]) AS y FROM rectangles)
),
covers AS (
    SELECT DISTINCT request_id, top, bottom, tlx, brx
    FROM bands JOIN rectangles USING (request_id) WHERE tly >= top AND bry <= bottom
),
-- A piece starts where a cover ends, unless a cover that ends later has already begun.
pieces AS (
    SELECT request_id, ended.brx AS start, top, min(later.tlx) AS stop, bottom
    FROM covers AS ended JOIN covers AS later USING (request_id, top, bottom)
    WHERE later.brx > ended.brx
    GROUP BY ALL HAVING min(later.tlx) > start
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY top DESC, start) - 1 AS piece_no,
    start AS tlx, top AS tly, stop AS brx, bottom AS bry
FROM pieces
