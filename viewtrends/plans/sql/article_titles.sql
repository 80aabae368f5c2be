SELECT name, (NOT contains(name, ':') AND NOT contains(lower(name), 'wiki') AND length(name) > 3) AS is_article FROM (SELECT DISTINCT name FROM daily_trends)
