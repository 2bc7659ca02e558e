SELECT url, min(found_at) AS first_found FROM (SELECT regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS url, found_at FROM url_candidate WHERE origin = 'seed')
WHERE url <> '' GROUP BY url
