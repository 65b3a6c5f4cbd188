SELECT cell_id, count(*) AS n_rows, count(*) FILTER (len(terms) > 0) AS n_docs,
    sum(len(terms))::bigint AS n_terms, len(list_distinct(flatten(list(terms)))) AS vocabulary_size,
    max(len(terms)) AS longest_doc
FROM placed WHERE side = 12.5 GROUP BY cell_id
