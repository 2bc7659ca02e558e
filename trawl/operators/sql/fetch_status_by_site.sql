WITH final AS (
  SELECT p.page_id, r.status_code, r.content_type FROM
    (SELECT page_id FROM fetch_response UNION SELECT page_id FROM fetched_html) p
  LEFT JOIN (
    SELECT page_id, status_code, content_type FROM (
      SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY
        CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN 1 ELSE 0 END,
        CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN seq END ASC NULLS FIRST,
        CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN received_at END ASC NULLS FIRST,
        CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN status_code END ASC NULLS FIRST,
        CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN content_type END ASC NULLS FIRST,
        CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN seq END DESC NULLS LAST,
        CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN received_at END DESC NULLS LAST,
        CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN content_type END DESC NULLS LAST) AS rn
      FROM fetch_response WHERE status_code IS NOT NULL) WHERE rn = 1) r
  ON p.page_id = r.page_id)
SELECT w.site_id, count(*) AS pages,
  count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS ok,
  count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS redirect,
  count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_error,
  count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_error,
  count(*) FILTER (WHERE status_code IS NULL) AS no_answer
FROM final f LEFT JOIN web_page w ON w.id = f.page_id GROUP BY w.site_id
