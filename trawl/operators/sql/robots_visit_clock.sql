WITH visit AS (SELECT lower(domain) AS host, max(fetched_at) AS seen FROM robots_response GROUP BY lower(domain)),
site AS (SELECT lower(domain) AS host, server_id FROM web_site WHERE domain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(domain) ORDER BY id) = 1),
dns AS (SELECT lower(host) AS host, ip FROM dns_answer
  QUALIFY row_number() OVER (PARTITION BY lower(host) ORDER BY resolved_at DESC, ip DESC NULLS LAST) = 1),
server AS (SELECT replace(ip_address, '/32', '') AS ip, min(id) AS id FROM web_server GROUP BY 1),
seen AS (SELECT CASE WHEN site.host IS NOT NULL THEN site.server_id ELSE server.id END AS id, max(seen) AS seen
  FROM visit LEFT JOIN site ON site.host = visit.host LEFT JOIN dns ON dns.host = visit.host LEFT JOIN server ON server.ip = dns.ip GROUP BY 1)
SELECT w.id, w.ip_address, greatest(w.last_visit, seen.seen) AS last_visit, w.lock FROM web_server w LEFT JOIN seen ON seen.id = w.id
