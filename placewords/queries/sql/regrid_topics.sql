WITH grids AS (
    SELECT run_id, k, step_percent, (tlx * 1e6)::bigint AS x0, (tly * 1e6)::bigint AS y0,
        ((brx - tlx) * 1e6)::bigint AS width, ((tly - bry) * 1e6)::bigint AS height,
        least(side * step_percent // 100, width, height) AS s
    FROM (SELECT *, unnest([50, 150]) AS step_percent FROM runs)
),
new_cells AS (
    SELECT *, x0 + cell_id % (width // s) * s AS x, y0 - cell_id // (width // s) * s AS y
    FROM (SELECT *, unnest(range((width // s) * (height // s))) AS cell_id FROM grids)
),
gathered AS (
    SELECT run_id, new_cells.k, step_percent, new_cells.cell_id, unnest(topics, max_depth := 2),
        (least((x + s) / 1e6, brx) - greatest(x / 1e6, tlx)) / (brx - tlx) AS across,
        (least(y / 1e6, tly) - greatest((y - s) / 1e6, bry)) / (tly - bry) AS down
    FROM new_cells JOIN saved_cells USING (run_id) WHERE tlx < brx AND bry < tly
),
best AS (
    SELECT run_id, k, step_percent, cell_id, label, max(weight * across * down) AS weight
    FROM gathered WHERE across > 0 AND down > 0 AND label IS NOT NULL AND weight IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, step_percent, cell_id,
    row_number() OVER (
        PARTITION BY run_id, step_percent, cell_id ORDER BY weight::decimal(18, 12) DESC, label
    ) AS topic_rank,
    label, weight
FROM best QUALIFY topic_rank <= k
