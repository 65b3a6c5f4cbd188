WITH history AS (
    SELECT *, coalesce(recomputation, 0) = 0 AS is_fresh,
        last_value(if(coalesce(recomputation, 0) = 0, request_id, NULL) IGNORE NULLS) OVER (
            PARTITION BY dataset_id, k ORDER BY requested_at, request_id) AS remembered
    FROM requests
),
compared AS (
    SELECT ask.request_id, is_fresh, old.request_id AS stored_request_id,
        [ask.tlx, ask.tly, ask.brx, ask.bry] = [old.tlx, old.tly, old.brx, old.bry] AS is_equal,
        greatest(least(ask.brx, old.brx) - greatest(ask.tlx, old.tlx), 0)
            * greatest(least(ask.tly, old.tly) - greatest(ask.bry, old.bry), 0)
            / ((ask.brx - ask.tlx) * (ask.tly - ask.bry)) AS share
    FROM history AS ask LEFT JOIN requests AS old ON old.request_id = remembered AND NOT is_fresh
)
SELECT request_id,
    CASE
        WHEN is_fresh THEN 'fresh'
        WHEN stored_request_id IS NULL THEN 'cold'
        WHEN is_equal THEN 'hit'
        WHEN share > 0 THEN 'partial'
        ELSE 'miss'
    END AS action,
    stored_request_id, if(stored_request_id IS NULL, NULL, share) AS common_share
FROM compared
