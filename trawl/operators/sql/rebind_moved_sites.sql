WITH dns AS (
  SELECT lower(host) AS host, first(ip ORDER BY resolved_at DESC, ip DESC NULLS LAST) AS ip
  FROM dns_answer GROUP BY lower(host)),
server AS (SELECT id, regexp_replace(ip_address, '/32$', '') AS ip FROM web_server),
site AS (
  SELECT s.id, s.domain, s.server_id, d.ip,
         d.ip IS NOT NULL AND NOT EXISTS (SELECT 1 FROM server v WHERE v.id = s.server_id AND v.ip = d.ip) AS moved
  FROM web_site s LEFT JOIN dns d ON d.host = lower(s.domain))
SELECT id, domain, ip,
       CASE WHEN moved THEN (SELECT min(v.id) FROM server v WHERE v.ip = site.ip) ELSE server_id END AS server_id, moved
FROM site
