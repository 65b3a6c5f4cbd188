SELECT term, (sum(term_count) OVER same_term)::bigint AS total_count,
    count(*) OVER same_term AS n_cells,
    cell_id, term_count AS peak_count,
    term_count / cell_terms / (total_count / sum(term_count) OVER ()) AS lift
FROM cell_counts WHERE side = 6.25
WINDOW same_term AS (PARTITION BY term)
QUALIFY total_count >= 20 AND row_number() OVER (same_term ORDER BY term_count DESC, cell_id) = 1
