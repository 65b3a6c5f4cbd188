SELECT url, fetch_id, fetched_at, status, content_type, html, usable FROM pages
