WITH rows AS (
  SELECT 'web_server' AS tbl, id, regexp_replace(ip_address, '/32$', '') AS key, 0 AS html, last_visit AS t FROM web_server
  UNION ALL SELECT 'web_site', id, lower(domain), 0, NULL FROM web_site
  UNION ALL SELECT 'web_page', id, url, CASE WHEN page_type_code = 'HTML' THEN 1 ELSE 0 END, accessed_time FROM web_page),
copies AS (
  SELECT tbl, id, min(id) OVER g AS kept_id,
         first_value(id) OVER (PARTITION BY tbl, key ORDER BY html DESC, t DESC NULLS LAST, id) AS state_from
  FROM rows WHERE key IS NOT NULL WINDOW g AS (PARTITION BY tbl, key)),
refs AS (
  SELECT 'web_server' AS tbl, server_id AS id FROM web_site
  UNION ALL SELECT 'web_site', site_id FROM web_page
  UNION ALL SELECT 'web_page', duplicate_page_id FROM web_page
  UNION ALL SELECT 'web_page', from_page FROM web_link
  UNION ALL SELECT 'web_page', to_page FROM web_link
  UNION ALL SELECT 'web_page', page_id FROM web_image)
SELECT DISTINCT c.tbl, c.id, c.kept_id, (SELECT count(*) FROM refs r WHERE r.tbl = c.tbl AND r.id = c.id) AS n_refs, c.state_from
FROM copies c WHERE c.id <> c.kept_id
