SELECT url, if(fetch_id IS NULL, 'never_fetched', 'no_answer') AS reason,
    count(*) AS n_visits, min(seen_at) AS first_seen
FROM visits LEFT JOIN pages USING (url)
WHERE status IS NULL
GROUP BY ALL
