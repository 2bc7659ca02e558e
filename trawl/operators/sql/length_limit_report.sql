SELECT 'web_site' AS tbl, 'domain' AS col, id, CAST(length(domain) AS INTEGER) AS length FROM web_site WHERE length(domain) > 500
UNION ALL
SELECT 'web_page' AS tbl, 'page_type_code' AS col, id, CAST(length(page_type_code) AS INTEGER) AS length FROM web_page WHERE length(page_type_code) > 100
UNION ALL
SELECT 'web_page' AS tbl, 'url' AS col, id, CAST(length(url) AS INTEGER) AS length FROM web_page WHERE length(url) > 3000
UNION ALL
SELECT 'web_image' AS tbl, 'filename' AS col, id, CAST(length(filename) AS INTEGER) AS length FROM web_image WHERE length(filename) > 255
UNION ALL
SELECT 'web_image' AS tbl, 'content_type' AS col, id, CAST(length(content_type) AS INTEGER) AS length FROM web_image WHERE length(content_type) > 50
