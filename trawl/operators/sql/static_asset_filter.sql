SELECT url, (ends_with(url, '.js') OR ends_with(url, '.css') OR ends_with(url, '.ico')) AS is_asset
FROM (SELECT DISTINCT regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS url FROM url_candidate)
