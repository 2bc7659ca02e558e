SELECT l.from_page, f.url AS from_url, l.to_page, t.url AS to_url, t.http_status_code
FROM (SELECT DISTINCT from_page, to_page FROM web_link) l
JOIN web_page t ON t.id = l.to_page AND (t.page_type_code IS NULL OR t.http_status_code > 310)
LEFT JOIN web_page f ON f.id = l.from_page
