SELECT doc_id, run_id, x = tlx OR x = brx OR y = tly OR y = bry AS on_edge
FROM geo_documents JOIN runs USING (dataset_id)
WHERE x BETWEEN tlx AND brx AND y BETWEEN bry AND tly
