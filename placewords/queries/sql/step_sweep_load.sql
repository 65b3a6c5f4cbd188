WITH steps AS (
    SELECT step, least(step, 100) AS side, 100 // side AS lanes
    FROM unnest([1, 3, 7, 12, 25, 30, 40, 60, 150]) AS candidates(step)
),
loads AS (
    SELECT step, lanes, count(doc_id) AS n,
        greatest(((x * 1e6)::bigint - 1) // side, 0) AS cell_col,
        greatest(((1e8 - y * 1e6)::bigint - 1) // side, 0) AS cell_row
    FROM (SELECT * REPLACE (side * 1000000 AS side) FROM steps)
    LEFT JOIN geo_documents ON x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT step, lanes * lanes AS n_cells, count(*) FILTER (kept > 0) AS n_filled,
    sum(kept)::bigint AS n_kept, sum(n - kept)::bigint AS n_dropped, max(kept) AS max_docs
FROM (SELECT *, if(cell_col < lanes AND cell_row < lanes, n, 0) AS kept FROM loads)
GROUP BY step, lanes
