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
  ON p.page_id = r.page_id), cls AS (
  SELECT page_id,
    CASE WHEN status_code IS NULL THEN NULL WHEN status_code <= 310 THEN 'HTML'
         WHEN mime = 'html' THEN 'HTML' ELSE 'BINARY' END AS page_type_code,
    CASE WHEN status_code IS NULL THEN NULL WHEN status_code <= 310 THEN 200 ELSE status_code END AS http_status_code,
    status_code AS observed_status, mime AS mime_class
  FROM (SELECT *, CASE WHEN starts_with(content_type, 'text/html') THEN 'html'
       WHEN starts_with(content_type, 'application/pdf') THEN 'PDF'
       WHEN starts_with(content_type, 'application/msword') THEN 'DOC'
       WHEN starts_with(content_type, 'application/vnd.openxmlformats-officedocument.wordprocessingml.document') THEN 'DOCX'
       WHEN starts_with(content_type, 'application/vnd.ms-powerpoint') THEN 'PPT'
       WHEN starts_with(content_type, 'application/vnd.openxmlformats-officedocument.presentationml.presentation') THEN 'PPTX'
       ELSE content_type END AS mime FROM final)) SELECT * FROM cls
