SELECT DISTINCT scheme, host, scheme || '://' || host || '/robots.txt' AS robots_url FROM (
  SELECT lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 1)) AS scheme, lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 3)) AS host FROM url_candidate)
WHERE scheme IN ('http', 'https') AND host <> ''
  AND host IN (SELECT host FROM (SELECT host, ip FROM (SELECT lower(host) AS host, ip, row_number() OVER (PARTITION BY lower(host)
   ORDER BY resolved_at DESC, ip DESC NULLS LAST) AS rn FROM dns_answer) WHERE rn = 1) WHERE ip IS NOT NULL)
  AND host NOT IN (SELECT lower(domain) FROM web_site WHERE domain IS NOT NULL)
