WITH d AS (SELECT DISTINCT page_id, seq, status_code, content_type, received_at FROM fetch_response),
fin AS (
  SELECT page_id, seq AS fseq, received_at AS frec FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY
      CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN 1 ELSE 0 END,
      CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN seq END ASC NULLS FIRST,
      CASE WHEN status_code NOT IN (301, 302, 303, 307, 308) THEN received_at END ASC NULLS FIRST,
      CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN seq END DESC NULLS LAST,
      CASE WHEN status_code IN (301, 302, 303, 307, 308) THEN received_at END DESC NULLS LAST) AS rn
    FROM d WHERE status_code IS NOT NULL) WHERE rn = 1)
SELECT d.page_id,
  CAST(count(*) FILTER (WHERE d.status_code IN (301, 302, 303, 307, 308) AND (fin.fseq IS NULL OR (d.seq, d.received_at) < (fin.fseq, fin.frec))) AS INTEGER) AS hops,
  CAST(count(*) FILTER (WHERE d.status_code IS NULL AND (fin.fseq IS NULL OR (d.seq, d.received_at) < (fin.fseq, fin.frec))) AS INTEGER) AS unanswered,
  CAST(count(*) AS INTEGER) AS requests
FROM d LEFT JOIN fin ON d.page_id = fin.page_id GROUP BY d.page_id
