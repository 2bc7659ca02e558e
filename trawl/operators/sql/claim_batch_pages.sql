SELECT id, site_id, CASE WHEN id IN (SELECT page_id FROM (SELECT page_id, server_id FROM (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY page_id) AS rn FROM (SELECT p.id AS page_id, p.url, p.site_id, s.server_id, s.delay, v.last_visit, v.lock
  FROM web_page p JOIN web_site s ON s.id = p.site_id JOIN web_server v ON v.id = s.server_id
  WHERE p.page_type_code = 'FRONTIER') WHERE coalesce(lock = false AND last_visit + to_seconds(delay) < TIMESTAMP '2026-03-16 00:00:00', false)) WHERE rn = 1)) THEN 'PROCESSING' ELSE page_type_code END AS page_type_code,
  url, html_content, html_hash, duplicate_page_id, http_status_code, accessed_time FROM web_page
