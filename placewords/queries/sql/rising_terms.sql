WITH weekly AS (
    SELECT cell_id, date_trunc('week', make_timestamp(epoch_us(seen_at)))::date AS week_start,
        term, count(DISTINCT doc_id) AS n_docs
    FROM occurrences WHERE side = 25 AND seen_at IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT this.*, coalesce(earlier.n_docs, 0) AS previous_docs, this.n_docs - previous_docs AS gain
    FROM weekly AS this LEFT JOIN weekly AS earlier
        ON (this.cell_id, this.term) = (earlier.cell_id, earlier.term)
        AND earlier.week_start = this.week_start - 7
)
SELECT cell_id, week_start,
    row_number() OVER (PARTITION BY cell_id, week_start ORDER BY gain DESC, term) AS term_rank,
    term, n_docs, previous_docs, gain
FROM gains
WHERE gain > 0 AND week_start > (SELECT make_timestamp(epoch_us(min(seen_at))) FROM geo_documents)
QUALIFY term_rank <= 5
