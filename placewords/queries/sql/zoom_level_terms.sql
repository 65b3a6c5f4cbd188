SELECT log2(100 / side)::int AS zoom, cell_id, term_rank, term, term_count, cell_terms
FROM cell_counts WHERE side IN (3.125, 6.25, 12.5, 25, 50, 100) AND term_rank <= 5
