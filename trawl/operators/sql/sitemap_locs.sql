SELECT url, CAST(pos AS INTEGER) AS pos, replace(replace(replace(replace(replace(regexp_replace(loc, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS loc FROM (
  SELECT url, unnest(locs) AS loc, unnest(generate_series(1, len(locs))) AS pos FROM (
    SELECT url, regexp_extract_all(body, '(?is)<loc(?:\s[^>]*)?>(.*?)</loc>', 1) AS locs FROM (
      SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn FROM sitemap_response)
    WHERE rn = 1 AND status = 200 AND body IS NOT NULL))
