SELECT id, reason FROM (SELECT id, CASE WHEN page_type_code IS NOT NULL AND page_type_code NOT IN ('FRONTIER','PROCESSING','HTML','DUPLICATE','BINARY') THEN 'bad_type'
     WHEN page_type_code = 'DUPLICATE' AND duplicate_page_id IS NULL THEN 'dup_no_target'
     WHEN page_type_code = 'HTML' AND (html_hash IS NULL OR html_content IS NULL) THEN 'html_no_hash'
     WHEN page_type_code IN ('FRONTIER','PROCESSING') AND html_content IS NOT NULL THEN 'queued_with_content' END AS reason FROM web_page) WHERE reason IS NOT NULL
