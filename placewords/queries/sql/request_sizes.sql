SELECT request_id, count(doc_id) AS n_docs, coalesce(sum(length), 0)::bigint AS n_chars
FROM requests
LEFT JOIN (SELECT doc_id, x, y, length(text) AS length FROM geo_documents)
    ON x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
GROUP BY request_id
