SELECT id, (coalesce(robots_content IS NOT NULL AND NOT contains(robots_content, '<html') AND NOT contains(robots_content, '<body') AND length(robots_content) >= 5, false)) AS valid FROM web_site
