SELECT page_id, url, CAST(row_number() OVER (ORDER BY page_id) AS INTEGER) AS rank
FROM (SELECT p.id AS page_id, p.url, p.site_id, s.server_id, s.delay, v.last_visit, v.lock
  FROM web_page p JOIN web_site s ON s.id = p.site_id JOIN web_server v ON v.id = s.server_id
  WHERE p.page_type_code = 'FRONTIER') WHERE coalesce(lock = false AND last_visit + to_seconds(delay) < TIMESTAMP '2026-03-16 00:00:00', false) ORDER BY page_id LIMIT 100
