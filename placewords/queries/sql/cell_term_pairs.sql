WITH sizes AS (
    SELECT cell_id, count(*) AS cell_docs
    FROM placed WHERE side = 12.5 AND len(terms) > 0 GROUP BY cell_id
),
holdings AS (
    SELECT DISTINCT cell_id, cell_docs, doc_id, term
    FROM occurrences JOIN cell_counts USING (side, cell_id, term) JOIN sizes USING (cell_id)
    WHERE side = 12.5 AND doc_count >= 5 AND doc_count * 20 >= cell_docs
)
SELECT cell_id, a.term AS term_a, b.term AS term_b, count(*) AS n_docs,
    count(*) / cell_docs AS support
FROM holdings AS a JOIN holdings AS b USING (cell_id, cell_docs, doc_id)
WHERE a.term < b.term
GROUP BY cell_id, cell_docs, term_a, term_b
HAVING n_docs >= 5 AND n_docs * 20 >= cell_docs
