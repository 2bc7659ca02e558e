SELECT id, url, url IS NULL OR id = min(id) OVER (PARTITION BY url) AS kept FROM web_page
