SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'header') AS n_headers,
    count(*) FILTER (verdict IN ('short', 'bad_coordinate')) AS n_bad,
    count(*) FILTER (NOT (x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100)) AS n_outside,
    count(*) FILTER (x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100) AS n_loaded
FROM csv_records WHERE origin = 'corpus' GROUP BY file_name
