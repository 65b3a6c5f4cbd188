WITH RECURSIVE sets AS (
    SELECT model_id, topic_id, dataset_id, list(term) AS terms,
        row_number() OVER (ORDER BY model_id, topic_id) AS member
    FROM topic_weights JOIN saved_models USING (model_id) WHERE term_rank <= 10
    GROUP BY model_id, topic_id, dataset_id
),
links AS (
    SELECT one.member, other.member AS other FROM sets AS one JOIN sets AS other USING (dataset_id)
    WHERE 3 * len(list_intersect(one.terms, other.terms)) >= len(one.terms) + len(other.terms)
),
reached(member, other) AS (
    SELECT member, other FROM links
    UNION SELECT reached.member, links.other FROM reached JOIN links ON links.member = reached.other
),
themed AS (
    SELECT * FROM sets JOIN (SELECT member, min(other) AS theme FROM reached GROUP BY 1) USING (member)
),
themes AS (
    SELECT theme, arg_min(model_id, member) AS theme_model_id,
        arg_min(topic_id, member) AS theme_topic_id,
        count(*) AS n_topics, count(DISTINCT model_id) AS n_models
    FROM themed GROUP BY theme
),
names AS (
    SELECT theme, term AS theme_label FROM (SELECT theme, unnest(terms) AS term FROM themed)
    GROUP BY theme, term
    QUALIFY row_number() OVER (PARTITION BY theme ORDER BY count(*) DESC, term) = 1
)
SELECT model_id, topic_id, dataset_id, theme_model_id, theme_topic_id, n_topics, n_models, theme_label
FROM themed JOIN themes USING (theme) JOIN names USING (theme)
