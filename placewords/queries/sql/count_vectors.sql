SELECT doc_id, term_rank - 1 AS term_id, cell_id, count(*) AS n
FROM occurrences JOIN cell_counts USING (side, cell_id, term)
WHERE side = 25 AND term_rank <= 262144
GROUP BY ALL
