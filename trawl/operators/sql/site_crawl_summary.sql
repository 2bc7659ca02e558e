SELECT p.site_id, s.domain,
  count(*) FILTER (WHERE page_type_code = 'FRONTIER') AS frontier,
  count(*) FILTER (WHERE page_type_code = 'PROCESSING') AS processing,
  count(*) FILTER (WHERE page_type_code = 'HTML') AS html,
  count(*) FILTER (WHERE page_type_code = 'DUPLICATE') AS duplicate,
  count(*) FILTER (WHERE page_type_code = 'BINARY') AS binary,
  count(*) FILTER (WHERE page_type_code IS NULL) AS failed,
  count(*) FILTER (WHERE page_type_code NOT IN ('FRONTIER','PROCESSING','HTML','DUPLICATE','BINARY')) AS other,
  count(DISTINCT CASE WHEN page_type_code = 'HTML' THEN html_hash END) AS distinct_hashes
FROM web_page p LEFT JOIN (SELECT id, min(domain) AS domain FROM web_site GROUP BY id) s ON s.id = p.site_id
GROUP BY p.site_id, s.domain
