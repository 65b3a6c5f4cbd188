WITH profiles AS (
    SELECT cell_id, term,
        term_count / sqrt(sum(term_count * term_count) OVER (PARTITION BY cell_id)) AS component
    FROM cell_counts WHERE side = 6.25
),
pairs AS (
    SELECT one.cell_id, other.cell_id AS other_cell_id,
        sum(one.component * other.component) AS similarity
    FROM profiles AS one JOIN profiles AS other USING (term)
    WHERE one.cell_id <> other.cell_id GROUP BY ALL
)
SELECT cell_id,
    row_number() OVER (
        PARTITION BY cell_id ORDER BY similarity::decimal(18, 12) DESC, other_cell_id
    ) AS similar_rank,
    other_cell_id, similarity
FROM pairs QUALIFY similar_rank <= 3
