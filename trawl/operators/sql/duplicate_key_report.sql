SELECT 'web_page.id' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT CAST(id AS VARCHAR) AS k FROM web_page) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_site.id' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT CAST(id AS VARCHAR) AS k FROM web_site) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_server.id' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT CAST(id AS VARCHAR) AS k FROM web_server) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_image.id' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT CAST(id AS VARCHAR) AS k FROM web_image) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_link.pair' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT CAST(from_page AS VARCHAR) || ',' || CAST(to_page AS VARCHAR) AS k FROM web_link) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_page.url' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT url AS k FROM web_page) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_site.domain' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT lower(domain) AS k FROM web_site) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'web_server.ip_address' AS check_name, k AS key_value, count(*) AS n_rows FROM (SELECT regexp_replace(ip_address, '/32$', '') AS k FROM web_server) WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
