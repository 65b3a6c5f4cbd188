SELECT record_id, url_pos, fetch_id, (epoch_us(fetched_at) - epoch_us(loaded_at)) // 1000000 wait_s
FROM visits JOIN fetches USING (url)
WHERE usable AND epoch_us(fetched_at) - epoch_us(loaded_at) BETWEEN 0 AND 86400000000
