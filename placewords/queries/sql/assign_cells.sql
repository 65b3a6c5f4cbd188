WITH lanes AS (
    SELECT *, (x > 30)::int + (x > 60)::int + (x > 90)::int AS cell_col,
        (y < 70)::int + (y < 40)::int + (y < 10)::int AS cell_row
    FROM geo_documents WHERE x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
)
SELECT doc_id, x, y, if(cell_row < 3 AND cell_col < 3, cell_row * 3 + cell_col, NULL) AS cell_id,
    cell_row * 4 + cell_col AS clipped_cell_id
FROM lanes
