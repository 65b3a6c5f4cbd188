SELECT cell_id, term_rank - 1 AS term_id, term, term_count, doc_count
FROM cell_counts WHERE side = 25 AND term_rank <= 262144
