WITH RECURSIVE baskets AS (
    SELECT doc_id, list_distinct(terms) AS terms, count(*) OVER () AS all_docs
    FROM documents_with_terms
    WHERE x BETWEEN 25 AND 50 AND y BETWEEN 50 AND 75 AND len(terms) > 0
),
singles AS (
    SELECT term, all_docs, list(doc_id) AS holders
    FROM (SELECT doc_id, all_docs, unnest(terms) AS term FROM baskets)
    GROUP BY ALL HAVING count(*) >= 10 AND count(*) * 50 >= all_docs
),
sets AS (
    SELECT [term] AS members, all_docs, holders FROM singles
    UNION ALL
    SELECT members || [term], sets.all_docs, list_intersect(sets.holders, singles.holders) AS common
    FROM sets JOIN singles ON term > members[-1]
    WHERE len(members) < 4 AND len(common) >= 10 AND len(common) * 50 >= sets.all_docs
)
SELECT array_to_string(members, ' ') AS terms, len(members) AS n_terms, len(holders) AS n_docs,
    n_docs / all_docs AS support
FROM sets
