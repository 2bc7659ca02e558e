SELECT a.site_id AS from_site, b.site_id AS to_site, count(*) AS links
FROM (SELECT DISTINCT from_page, to_page FROM web_link) e
JOIN web_page a ON a.id = e.from_page JOIN web_page b ON b.id = e.to_page
GROUP BY a.site_id, b.site_id
