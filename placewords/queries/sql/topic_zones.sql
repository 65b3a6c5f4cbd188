WITH RECURSIVE leaders AS (
    SELECT cell_id, term AS label FROM cell_counts WHERE side = 2.5 AND term_rank = 1
),
reachable AS (
    SELECT cell_id, label, cell_id AS reached FROM leaders
    UNION
    SELECT reachable.cell_id, label, next.cell_id
    FROM reachable JOIN leaders AS next USING (label)
    WHERE abs(reached // 40 - next.cell_id // 40) + abs(reached % 40 - next.cell_id % 40) = 1
)
SELECT cell_id, label, min(reached) AS zone_id, count(*) AS zone_cells FROM reachable GROUP BY ALL
