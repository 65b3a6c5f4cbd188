WITH first_crawl AS (
    SELECT url, arg_max(glued_text, (fetched_at, fetch_id)) AS old_text
    FROM fetches WHERE fetched_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY url
)
SELECT record_id, url_pos, url,
    CASE
        WHEN coalesce(old_text, '') = '' THEN 'inserted'
        WHEN glued_text = '' THEN 'deleted'
        WHEN glued_text <> old_text THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    nullif(glued_text, '') AS text
FROM visits JOIN pages USING (url) LEFT JOIN first_crawl USING (url)
WHERE isfinite(x) AND isfinite(y) AND (glued_text <> '' OR old_text <> '')
