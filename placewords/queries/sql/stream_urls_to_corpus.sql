SELECT record_id, url_pos, x, y, glued_text AS text
FROM visits JOIN pages USING (url)
WHERE isfinite(x) AND isfinite(y) AND glued_text <> ''
