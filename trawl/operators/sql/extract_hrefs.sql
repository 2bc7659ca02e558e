SELECT DISTINCT page_id, replace(replace(replace(replace(CASE WHEN starts_with(v, '"') OR starts_with(v, '''') THEN substr(v, 2, length(v) - 2) ELSE v END, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS href FROM (
  SELECT page_id, unnest(regexp_extract_all(regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script[^>]*>.*?</script>', '', 'g'), '(?is)<style[^>]*>.*?</style>', '', 'g'), '(?i)<[^>]*\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>"''][^\s>]*|)', 1)) AS v FROM (SELECT page_id, url, html, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM fetched_html) WHERE rn = 1))
