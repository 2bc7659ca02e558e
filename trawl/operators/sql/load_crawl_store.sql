WITH site AS (SELECT id, CASE WHEN length(domain) > 500 THEN 'too_long'
    WHEN server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM web_server) THEN 'no_parent' END AS reason FROM web_site),
p AS (SELECT id, url, CASE WHEN length(url) > 3000 OR length(page_type_code) > 100 THEN 'too_long'
    WHEN site_id IS NOT NULL AND site_id NOT IN (SELECT id FROM site WHERE reason IS NULL) THEN 'no_parent' END AS reason FROM web_page),
page AS (SELECT id, CASE WHEN reason IS NULL AND url IS NOT NULL AND id > min(id) OVER (PARTITION BY url, reason IS NULL) THEN 'repeated' ELSE reason END AS reason FROM p),
kept AS (SELECT id FROM page WHERE reason IS NULL),
image AS (SELECT id, CASE WHEN length(filename) > 255 OR length(content_type) > 50 THEN 'too_long'
    WHEN page_id IS NOT NULL AND page_id NOT IN (SELECT id FROM kept) THEN 'no_parent' END AS reason FROM web_image),
link AS (SELECT from_page, to_page, count(*) AS n, from_page NOT IN (SELECT id FROM kept) OR to_page NOT IN (SELECT id FROM kept) AS orphan
    FROM web_link GROUP BY from_page, to_page)
SELECT 'web_site' AS tbl, id, CAST(NULL AS BIGINT) AS to_page, reason, CAST(1 AS BIGINT) AS n_rows FROM site WHERE reason IS NOT NULL
UNION ALL SELECT 'web_page', id, NULL, reason, 1 FROM page WHERE reason IS NOT NULL
UNION ALL SELECT 'web_image', id, NULL, reason, 1 FROM image WHERE reason IS NOT NULL
UNION ALL SELECT 'web_link', from_page, to_page, CASE WHEN orphan THEN 'no_parent' ELSE 'repeated' END, CASE WHEN orphan THEN n ELSE n - 1 END
FROM link WHERE orphan OR n > 1
