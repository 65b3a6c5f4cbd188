WITH windowed AS (
    SELECT make_timestamp(epoch_us(seen_at))::date - unnest([0, 1, 2]) AS window_start,
        cell_id, term
    FROM occurrences WHERE side = 25 AND seen_at IS NOT NULL
)
SELECT window_start, cell_id,
    row_number() OVER (PARTITION BY window_start, cell_id ORDER BY count(*) DESC, term) term_rank,
    term, count(*) AS term_count
FROM windowed GROUP BY window_start, cell_id, term
QUALIFY term_rank <= 5
