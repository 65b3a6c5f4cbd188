SELECT line_id, url_pos, x, y, glued_text AS text
FROM all_visits JOIN pages USING (url)
WHERE line_id IS NOT NULL AND glued_text <> ''
