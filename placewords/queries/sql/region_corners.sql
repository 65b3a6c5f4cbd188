WITH corners AS (
    SELECT request_id, dataset_id, k, unnest([0, 1, 2, 3]) AS corner_no,
        unnest(['TL', 'TR', 'BL', 'BR']) AS corner,
        unnest([tlx, brx, tlx, brx]) AS x, unnest([tly, tly, bry, bry]) AS y
    FROM requests
)
SELECT request_id, corner_no, corner, x, y, count(run_id) AS n_runs
FROM corners LEFT JOIN runs
    ON corners.dataset_id = runs.dataset_id AND corners.k = runs.k
    AND x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
GROUP BY ALL
