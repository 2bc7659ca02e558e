SELECT s.server_id, min(p.id) AS head_page_id, count(*) AS waiting
FROM web_page p JOIN web_site s ON s.id = p.site_id WHERE p.page_type_code = 'FRONTIER' GROUP BY s.server_id
