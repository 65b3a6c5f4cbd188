SELECT cell_id, term_rank, term, term_count, term_count / cell_terms AS weight
FROM cell_counts WHERE side = 25 AND term_rank <= 5
