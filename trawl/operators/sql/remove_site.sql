WITH gone AS (
  SELECT id, page_type_code FROM web_page
  WHERE site_id IN (SELECT id FROM web_site WHERE lower(domain) = 'www.reelvault.example')),
left_over AS (
  SELECT p.id, g.id AS text_from, g.page_type_code AS type, min(p.id) OVER (PARTITION BY g.id) AS heir
  FROM web_page p JOIN gone g ON g.id = p.duplicate_page_id
  WHERE p.page_type_code = 'DUPLICATE' AND p.id NOT IN (SELECT id FROM gone))
SELECT id AS page_id, 'removed' AS change, NULL::BIGINT AS keeper_id FROM gone
UNION ALL
SELECT id, CASE WHEN type IS DISTINCT FROM 'HTML' THEN 'requeued' WHEN id = heir THEN 'heir' ELSE 'repointed' END,
       CASE WHEN type = 'HTML' AND id <> heir THEN heir END
FROM left_over
