WITH j AS (SELECT coalesce(a.id, b.id) AS id, a, b FROM web_page a FULL JOIN web_page_next b ON a.id = b.id
  WHERE a IS DISTINCT FROM b),
c AS (SELECT *, CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change FROM j)
SELECT id, change, a.page_type_code AS old_type, b.page_type_code AS new_type, a.html_content IS DISTINCT FROM b.html_content AS content_changed,
  change = 'added' OR coalesce(change = 'changed' AND a.site_id IS NOT DISTINCT FROM b.site_id AND a.url IS NOT DISTINCT FROM b.url AND (
    (a.page_type_code = 'FRONTIER' AND coalesce(b.page_type_code, '') = 'PROCESSING')
    OR (a.page_type_code IN ('FRONTIER', 'PROCESSING') AND coalesce(b.page_type_code, 'HTML') IN ('HTML', 'DUPLICATE', 'BINARY'))), false) AS expected
FROM c
