SELECT d.target_id, d.n_duplicates,
  coalesce(t.page_type_code = 'HTML', false) AND d.target_id < d.min_src AS target_ok
FROM (SELECT duplicate_page_id AS target_id, count(*) AS n_duplicates, min(id) AS min_src FROM web_page
      WHERE page_type_code = 'DUPLICATE' AND duplicate_page_id IS NOT NULL GROUP BY duplicate_page_id) d
LEFT JOIN web_page t ON t.id = d.target_id
