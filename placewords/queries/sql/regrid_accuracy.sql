WITH lists AS (
    SELECT *, cell_id % (100 / side)::int * side AS x, cell_id // (100 / side)::int * side AS depth
    FROM cell_counts WHERE side IN (10, 25) AND term_rank <= 5
),
fresh AS (
    SELECT cell_id, x, depth, list(term ORDER BY term_rank) AS labels
    FROM lists WHERE side = 25 GROUP BY ALL
),
gathered AS (
    SELECT fresh.cell_id, term, max(
        term_count / cell_terms / 100
        * (least(fresh.x + 25, old.x + 10) - greatest(fresh.x, old.x))
        * (least(fresh.depth + 25, old.depth + 10) - greatest(fresh.depth, old.depth))) AS weight
    FROM fresh JOIN lists AS old
        ON old.x < fresh.x + 25 AND fresh.x < old.x + 10
        AND old.depth < fresh.depth + 25 AND fresh.depth < old.depth + 10
    WHERE side = 10 GROUP BY ALL
),
merged AS (
    SELECT cell_id, list(term ORDER BY weight::decimal(18, 12) DESC, term)[:5] AS labels
    FROM gathered GROUP BY cell_id
)
SELECT cell_id, array_to_string(fresh.labels, ' ') AS fresh_labels,
    array_to_string(merged.labels, ' ') AS merged_labels,
    len(list_intersect(fresh.labels, merged.labels)) AS n_shared
FROM fresh JOIN merged USING (cell_id)
