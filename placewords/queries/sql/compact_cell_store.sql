SELECT entry_id, run_id, dataset_id, k, saved_at, n_versions,
    coalesce(array_to_string(labels, '; '), '') AS labels
FROM distinct_cells
