SELECT cell_id, row_number() OVER (PARTITION BY cell_id ORDER BY count(*) DESC, url) AS page_rank,
    url, count(*) AS n_visits, count(*) / sum(count(*)) OVER (PARTITION BY cell_id) AS visit_share
FROM visits JOIN map_cells USING (x, y) JOIN pages USING (url)
WHERE side = 12.5 AND usable
GROUP BY cell_id, url
QUALIFY page_rank <= 5
