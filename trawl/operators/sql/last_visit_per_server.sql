SELECT g.server_id, g.last_fetch, g.n_fetches, s.stored_last_visit,
  s.stored_last_visit IS NULL OR s.stored_last_visit < g.last_fetch AS behind
FROM (SELECT server_id, max(fetched_at) AS last_fetch, count(*) AS n_fetches FROM (SELECT v.page_id, v.fetched_at, s.server_id, s.delay FROM (SELECT DISTINCT page_id, fetched_at FROM fetched_html) v
  JOIN web_page p ON p.id = v.page_id JOIN web_site s ON s.id = p.site_id WHERE s.server_id IS NOT NULL) GROUP BY server_id) g
LEFT JOIN (SELECT id, max(last_visit) AS stored_last_visit FROM web_server GROUP BY id) s ON s.id = g.server_id
