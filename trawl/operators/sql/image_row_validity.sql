SELECT id, reason IS NULL AS valid, reason FROM (SELECT id,
  CASE WHEN filename IS NULL THEN 'null_name' WHEN length(filename) > 255 THEN 'long_name'
       WHEN contains(filename, '?') THEN 'query_in_name'
       WHEN content_type IS NOT NULL AND length(content_type) > 50 THEN 'long_type' END AS reason FROM web_image)
