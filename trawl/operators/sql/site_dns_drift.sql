SELECT s.id AS site_id, s.domain, regexp_replace(v.ip_address, '/32$', '') AS stored, d.ip AS dns
FROM web_site s JOIN (SELECT id, min(ip_address) AS ip_address FROM web_server GROUP BY id) v ON v.id = s.server_id
JOIN (SELECT host, ip FROM (SELECT lower(host) AS host, ip, row_number() OVER (PARTITION BY lower(host)
   ORDER BY resolved_at DESC, ip DESC NULLS LAST) AS rn FROM dns_answer) WHERE rn = 1) d ON d.host = lower(s.domain)
WHERE d.ip IS NOT NULL AND d.ip <> regexp_replace(v.ip_address, '/32$', '')
