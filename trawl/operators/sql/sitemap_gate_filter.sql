SELECT c.url, s.id AS site_id, s.sitemap_content IS NOT NULL AS gated FROM (
  SELECT DISTINCT regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS url, lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 1)) AS scheme,
    lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 3)) AS host FROM url_candidate) c
JOIN (SELECT lower(domain) AS host, id, sitemap_content FROM (SELECT *, row_number() OVER (PARTITION BY lower(domain) ORDER BY id) AS rn FROM web_site) WHERE rn = 1) s
ON s.host = c.host WHERE c.scheme IN ('http', 'https')
