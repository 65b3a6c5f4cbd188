SELECT record_id, url_pos, url, x, y, seen_at FROM visits
