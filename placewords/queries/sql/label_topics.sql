WITH RECURSIVE turns AS (
    SELECT model_id, topic_id, row_number() OVER (PARTITION BY model_id ORDER BY topic_id) AS turn,
        list(term ORDER BY term_rank) FILTER (term_rank <= 10) AS candidates
    FROM saved_topics LEFT JOIN topic_weights USING (model_id, topic_id)
    GROUP BY model_id, topic_id
),
choices AS (
    SELECT model_id, topic_id, turn, [candidates[1]] AS taken FROM turns WHERE turn = 1
    UNION ALL
    SELECT model_id, turns.topic_id, turns.turn,
        taken || [list_filter(candidates, lambda term: NOT list_contains(taken, term))[1]]
    FROM choices JOIN turns USING (model_id) WHERE turns.turn = choices.turn + 1
)
SELECT model_id, topic_id, term AS label, term_rank AS label_rank, weight
FROM (SELECT model_id, topic_id, taken[-1] AS term FROM choices)
LEFT JOIN topic_weights USING (model_id, topic_id, term)
