SELECT cell_id,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'bad_status'
        WHEN NOT usable THEN 'not_html'
        WHEN glued_text = '' THEN 'empty_text'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_visits, count(DISTINCT url) AS n_urls
FROM visits JOIN map_cells USING (x, y) LEFT JOIN pages USING (url)
WHERE side = 25
GROUP BY ALL
