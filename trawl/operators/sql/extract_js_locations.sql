SELECT DISTINCT page_id, target FROM (
  SELECT page_id, unnest(regexp_extract_all(html, 'location(\.href)?(\s*)=(\s*)"([^\n]+?)"', 4)) AS target FROM (SELECT page_id, url, html, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM fetched_html) WHERE rn = 1))
