SELECT doc_id, x, y, text FROM geo_documents WHERE x BETWEEN 25 AND 50 AND y BETWEEN 50 AND 75
