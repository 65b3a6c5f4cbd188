WITH RECURSIVE evidence AS (
    SELECT model_id, doc_id, term, topic_id, weight, count(*) AS n
    FROM (SELECT model_id, doc_id, unnest(terms) AS term FROM model_documents)
    JOIN topic_weights USING (model_id, term)
    WHERE weight > 0 GROUP BY ALL
),
starts AS (
    SELECT model_id, doc_id, topic_id, sum(n)::bigint AS n_terms
    FROM (SELECT DISTINCT model_id, doc_id, term, n FROM evidence)
    JOIN saved_topics USING (model_id)
    GROUP BY ALL
),
mixes AS (
    SELECT *, 0 AS iteration, 1::double AS share FROM starts
    UNION ALL
    SELECT model_id, doc_id, topic_id, n_terms, iteration + 1, sum(part / n_terms)
    FROM (
        SELECT *, n * share * weight
            / sum(share * weight) OVER (PARTITION BY model_id, doc_id, term) AS part
        FROM mixes JOIN evidence USING (model_id, doc_id, topic_id)
        WHERE iteration < 20
    )
    GROUP BY ALL
)
SELECT model_id, doc_id, topic_id, n_terms, coalesce(share, 0) AS share
FROM starts
LEFT JOIN (SELECT * FROM mixes WHERE iteration = 20) USING (model_id, doc_id, topic_id, n_terms)
