SELECT cell_id, term_rank, term, term_count FROM cell_counts WHERE side = 12.5 AND term_rank <= 5
