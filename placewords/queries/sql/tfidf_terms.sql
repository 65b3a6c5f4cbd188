WITH scored AS (
    SELECT cell_id, term, term_count, count(*) OVER (PARTITION BY term) AS n_cells,
        term_count * ln((count(DISTINCT cell_id) OVER () + 1) / (n_cells + 1)) AS score
    FROM cell_counts WHERE side = 12.5
)
SELECT cell_id,
    row_number() OVER (PARTITION BY cell_id ORDER BY score::decimal(28, 9) DESC, term) AS term_rank,
    term, term_count, n_cells, score
FROM scored QUALIFY term_rank <= 5
