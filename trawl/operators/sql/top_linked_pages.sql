SELECT CAST(row_number() OVER (ORDER BY linking_pages DESC, page_id) AS INTEGER) AS rank, page_id, url, linking_pages
FROM (SELECT l.to_page AS page_id, p.url, count(DISTINCT l.from_page) AS linking_pages
      FROM web_link l JOIN web_page p ON p.id = l.to_page GROUP BY l.to_page, p.url)
ORDER BY linking_pages DESC, page_id LIMIT 100
