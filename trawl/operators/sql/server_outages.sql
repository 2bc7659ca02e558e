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
  ON p.page_id = r.page_id),
seen AS (
  SELECT page_id, max(t) AS t FROM (SELECT page_id, received_at AS t FROM fetch_response UNION ALL SELECT page_id, fetched_at FROM fetched_html)
  GROUP BY page_id),
fetches AS (
  SELECT s.server_id, f.page_id, t, f.status_code IS NULL OR f.status_code >= 500 AS bad
  FROM final f JOIN seen USING (page_id) JOIN web_page p ON p.id = f.page_id JOIN web_site s ON s.id = p.site_id
  WHERE s.server_id IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT bad) OVER w AS run, lead(t) OVER w AS next_t
  FROM fetches WINDOW w AS (PARTITION BY server_id ORDER BY t, page_id))
SELECT server_id, first(page_id ORDER BY t, page_id) AS first_page, min(t) AS started, max(t) AS ended, count(*) AS failed,
       last(next_t ORDER BY t, page_id) AS recovered_at
FROM numbered WHERE bad GROUP BY server_id, run
