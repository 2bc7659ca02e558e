SELECT url, contains(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 4), 'sitemap.xml') AS is_sitemap FROM (
  SELECT DISTINCT url FROM (SELECT unnest(sitemap_content) AS url FROM web_site UNION ALL SELECT url FROM sitemap_response) WHERE url IS NOT NULL)
