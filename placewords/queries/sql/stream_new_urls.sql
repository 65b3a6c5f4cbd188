SELECT url, min(loaded_at) AS first_loaded FROM visits GROUP BY url
