WITH top_terms AS (
    SELECT model_id, topic_id, term,
        coalesce(list(doc_id) FILTER (list_contains(terms, term)), []) AS holders
    FROM topic_weights LEFT JOIN model_documents USING (model_id)
    WHERE term_rank <= 10 GROUP BY model_id, topic_id, term
),
pairs AS (
    SELECT model_id, topic_id, len(list_intersect(a.holders, b.holders)) AS n_both,
        n_both / greatest(len(a.holders) + len(b.holders) - n_both, 1) AS overlap
    FROM top_terms AS a JOIN top_terms AS b USING (model_id, topic_id) WHERE a.term < b.term
)
SELECT model_id, topic_id,
    (SELECT count(*) FROM model_documents WHERE model_id = saved_topics.model_id) AS n_docs,
    avg(overlap) AS coherence
FROM saved_topics LEFT JOIN pairs USING (model_id, topic_id)
GROUP BY saved_topics.model_id, topic_id
