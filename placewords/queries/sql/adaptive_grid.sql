WITH RECURSIVE points AS (
    SELECT x, y FROM geo_documents WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
),
cells AS (
    SELECT 0 AS depth, 0 AS cell_row, 0 AS cell_col, 100::double AS side, count(*) AS n_docs
    FROM points
    UNION ALL
    SELECT depth + 1,
        2 * cell_row + (y < 100 - (cell_row + 0.5) * side)::int,
        2 * cell_col + (x > (cell_col + 0.5) * side)::int,
        side / 2, count(*)
    FROM cells JOIN points
        ON (cell_col = 0 OR x > cell_col * side) AND x <= (cell_col + 1) * side
        AND (cell_row = 0 OR y < 100 - cell_row * side) AND y >= 100 - (cell_row + 1) * side
    WHERE depth < 10 AND n_docs * 100 > (SELECT count(*) FROM points)
    GROUP BY ALL
)
SELECT depth, (cell_row << depth) + cell_col AS cell_id,
    cell_col * side AS tlx, 100 - cell_row * side AS tly, tlx + side AS brx, tly - side AS bry,
    n_docs
FROM cells
WHERE n_docs > 0 AND (depth = 10 OR n_docs * 100 <= (SELECT count(*) FROM points))
