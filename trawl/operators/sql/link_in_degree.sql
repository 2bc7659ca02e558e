SELECT to_page AS page_id, count(DISTINCT from_page) AS linking_pages, count(*) AS edge_rows
FROM web_link GROUP BY to_page
