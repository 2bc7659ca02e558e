SELECT page_id, text FROM (SELECT page_id, trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(body_text, '</?[a-zA-Z!][^>]*>', '', 'g'), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS text FROM (SELECT page_id, replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(html, ''), '(?is)<body[^>]*>(.*)</body>', 1), '(?s)<!--.*?-->', '', 'g'), '(?is)<script[^>]*>.*?</script>|<style[^>]*>.*?</style>|<noscript[^>]*>.*?</noscript>', '', 'g'), '(?i)</?(p|div|br|li|ul|nav|article|h[1-6]|tr|td|table|section)[^>]*>', ' ', 'g'), '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS body_text FROM (SELECT page_id, url, html, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM fetched_html) WHERE rn = 1)))
