WITH t AS (SELECT * FROM web_page WHERE page_type_code = 'HTML' AND html_content <> '' AND coalesce(http_status_code, 0) <= 310),
served AS (SELECT html_content, accessed_time FROM t
  UNION ALL SELECT t.html_content, d.accessed_time FROM web_page d JOIN t ON d.duplicate_page_id = t.id WHERE d.page_type_code = 'DUPLICATE'),
n AS (SELECT html_content, count(*) AS n_pages, max(accessed_time) AS last_accessed FROM served GROUP BY html_content),
k AS (SELECT html_content, min(id) AS id FROM t GROUP BY html_content)
SELECT t.id AS page_id, t.url, s.domain, t.html_content AS text, n.n_pages, n.last_accessed
FROM k JOIN t ON t.id = k.id JOIN n ON n.html_content = k.html_content LEFT JOIN web_site s ON s.id = t.site_id
