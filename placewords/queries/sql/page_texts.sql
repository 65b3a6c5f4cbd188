SELECT fetch_id, url, spaced_text AS text FROM fetches WHERE spaced_text <> ''
