WITH chosen AS (
    SELECT * FROM requests
    JOIN (
        SELECT request_id, arg_max(run_id, (started_at, run_id)) AS run_id
        FROM common_areas GROUP BY request_id
    ) USING (request_id)
),
old AS (
    SELECT request_id, unnest(topics, max_depth := 2),
        (least(ask.brx, cell.brx) - greatest(ask.tlx, cell.tlx)) / (cell.brx - cell.tlx) AS across,
        (least(ask.tly, cell.tly) - greatest(ask.bry, cell.bry)) / (cell.tly - cell.bry) AS down
    FROM chosen AS ask JOIN saved_cells AS cell USING (run_id)
    WHERE cell.tlx < cell.brx AND cell.bry < cell.tly
),
new AS (
    SELECT request_id, unnest(terms) AS term
    FROM chosen AS ask JOIN documents_with_terms USING (dataset_id) JOIN runs AS run USING (run_id)
    WHERE x BETWEEN ask.tlx AND ask.brx AND y BETWEEN ask.bry AND ask.tly
        AND NOT (x BETWEEN run.tlx AND run.brx AND y BETWEEN run.bry AND run.tly)
),
candidates AS (
    SELECT request_id, label, weight * across * down AS weight FROM old
    WHERE across > 0 AND down > 0 AND label IS NOT NULL AND weight IS NOT NULL
    UNION ALL
    SELECT request_id, term, count(*) / sum(count(*)) OVER (PARTITION BY request_id)
    FROM new GROUP BY request_id, term
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY max(weight)::decimal(18, 12) DESC, label) AS topic_rank,
    run_id, label, max(weight) AS weight
FROM candidates JOIN chosen USING (request_id)
GROUP BY request_id, run_id, k, label
QUALIFY topic_rank <= k
