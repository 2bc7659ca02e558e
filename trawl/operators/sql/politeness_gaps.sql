SELECT page_id, server_id, fetched_at, gap_seconds,
  CASE WHEN gap_seconds IS NULL OR delay IS NULL THEN NULL WHEN delay - gap_seconds > 1 THEN delay - gap_seconds ELSE 0.0 END AS wait_seconds
FROM (SELECT page_id, server_id, fetched_at, delay,
   epoch_us(fetched_at) / 1e6 - epoch_us(lag(fetched_at) OVER (PARTITION BY server_id ORDER BY fetched_at, page_id)) / 1e6 AS gap_seconds
 FROM (SELECT v.page_id, v.fetched_at, s.server_id, s.delay FROM (SELECT DISTINCT page_id, fetched_at FROM fetched_html) v
  JOIN web_page p ON p.id = v.page_id JOIN web_site s ON s.id = p.site_id WHERE s.server_id IS NOT NULL))
