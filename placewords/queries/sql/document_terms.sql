SELECT doc_id, len(terms) AS n_terms, array_to_string(terms, ' ') AS terms
FROM documents_with_terms WHERE len(terms) > 0
