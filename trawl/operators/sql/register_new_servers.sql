SELECT DISTINCT d.ip AS ip_address, TIMESTAMP '1970-01-01 00:00:00' AS last_visit, false AS lock
FROM (SELECT DISTINCT lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 3)) AS host FROM url_candidate) h JOIN (SELECT host, ip FROM (SELECT lower(host) AS host, ip, row_number() OVER (PARTITION BY lower(host)
   ORDER BY resolved_at DESC, ip DESC NULLS LAST) AS rn FROM dns_answer) WHERE rn = 1) d ON d.host = h.host
WHERE h.host <> '' AND d.ip IS NOT NULL
  AND d.ip NOT IN (SELECT regexp_replace(ip_address, '/32$', '') FROM web_server WHERE ip_address IS NOT NULL)
