SELECT 'web_page' AS tbl, id, 'PROCESSING' AS old_value, 'FRONTIER' AS new_value FROM web_page WHERE page_type_code = 'PROCESSING'
AND id NOT IN (SELECT page_id FROM fetched_html) AND id NOT IN (SELECT page_id FROM fetch_response)
UNION ALL
SELECT 'web_server', id, CAST(lock AS VARCHAR), 'false' FROM web_server WHERE lock IS NOT false
