WITH covered AS (
    SELECT DISTINCT doc_id, k FROM geo_documents JOIN runs USING (dataset_id)
    WHERE x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
)
SELECT request_id, count(document.doc_id) AS n_docs, n_docs - count(covered.doc_id) AS n_uncovered,
    count(covered.doc_id) / nullif(n_docs, 0) AS covered_share
FROM requests
LEFT JOIN geo_documents AS document
    ON document.dataset_id = requests.dataset_id
    AND x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
LEFT JOIN covered ON covered.doc_id = document.doc_id AND covered.k = requests.k
GROUP BY request_id
