SELECT page_id, src FROM (SELECT DISTINCT page_id, src FROM (
  SELECT page_id, CASE WHEN starts_with(v, '"') OR starts_with(v, '''') THEN substr(v, 2, length(v) - 2) ELSE v END AS src FROM (
    SELECT page_id, unnest(regexp_extract_all(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<script[^>]*>.*?</script>', '', 'g'), '(?i)<img(?:\s[^>]*)?\ssrc\s*=\s*("[^"]*"|''[^'']*''|[^\s>"''][^\s>]*|)', 1)) AS v FROM (SELECT page_id, url, html, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM fetched_html) WHERE rn = 1)))
  WHERE NOT contains(src, ','))
