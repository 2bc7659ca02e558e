SELECT 'web_image.page_id' AS fk, page_id AS child_value, count(*) AS n_rows FROM web_image
WHERE page_id IS NOT NULL AND page_id NOT IN (SELECT id FROM web_page WHERE id IS NOT NULL) GROUP BY page_id
UNION ALL
SELECT 'web_link.from_page' AS fk, from_page AS child_value, count(*) AS n_rows FROM web_link
WHERE from_page IS NOT NULL AND from_page NOT IN (SELECT id FROM web_page WHERE id IS NOT NULL) GROUP BY from_page
UNION ALL
SELECT 'web_link.to_page' AS fk, to_page AS child_value, count(*) AS n_rows FROM web_link
WHERE to_page IS NOT NULL AND to_page NOT IN (SELECT id FROM web_page WHERE id IS NOT NULL) GROUP BY to_page
UNION ALL
SELECT 'web_page.site_id' AS fk, site_id AS child_value, count(*) AS n_rows FROM web_page
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM web_site WHERE id IS NOT NULL) GROUP BY site_id
UNION ALL
SELECT 'web_site.server_id' AS fk, server_id AS child_value, count(*) AS n_rows FROM web_site
WHERE server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM web_server WHERE id IS NOT NULL) GROUP BY server_id
