SELECT id, url, site_id FROM web_page WHERE page_type_code = 'PROCESSING'
AND id NOT IN (SELECT page_id FROM fetched_html) AND id NOT IN (SELECT page_id FROM fetch_response)
