SELECT id, html_hash AS stored, md5(html_content) AS computed, coalesce(html_hash = md5(html_content), false) AS matches
FROM web_page WHERE html_content IS NOT NULL
