SELECT url, host FROM (SELECT DISTINCT regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS url, lower(regexp_extract(regexp_replace(url, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$', 3)) AS host FROM url_candidate)
WHERE host <> '' AND (starts_with(host, 'reelvault.example') OR starts_with(host, 'www.reelvault.example'))
