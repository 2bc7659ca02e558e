SELECT domain, status, b AS body, (coalesce(b IS NOT NULL AND NOT contains(b, '<html') AND NOT contains(b, '<body') AND length(b) >= 5, false)) AS valid FROM (
  SELECT lower(domain) AS domain, status, CASE WHEN status = 200 THEN body END AS b,
    row_number() OVER (PARTITION BY lower(domain) ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM robots_response) WHERE rn = 1
